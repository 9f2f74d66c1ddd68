"""End-to-end jobs: each reads a folder of the shop's tables and returns the
result DataFrame of one workload step."""
