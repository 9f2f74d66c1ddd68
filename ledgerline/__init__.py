"""ledgerline: the data jobs of an online shop, written as Spark DataFrame jobs.

Workloads:

* live order analytics over the order topic (cleaned orders, running GMV,
  best-selling categories),
* a daily order warehouse (database extract -> raw layer -> detail layer ->
  daily GMV),
* log pipelines (fan-in, multi-line event merging, noise filtering, dated
  archives, word counts),
* keyed and versioned records (wide-column cells, JSON documents, key-value
  writes),
* article ingest and ranked, paged, highlighted full-text search,
* the batch and streaming dataflow operators beneath them.

Sub-packages: ``sources`` (readers and writers), ``functions`` (column
expressions), ``operators`` (DataFrame -> DataFrame transformations),
``streaming`` (Structured Streaming jobs) and ``plans`` (end-to-end jobs that
read a folder of tables and return a DataFrame).
"""

__all__ = ["session"]
