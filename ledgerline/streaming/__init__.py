"""Structured Streaming jobs: the live order analytics, log pipelines and
the article indexing queue, with checkpointed, restartable queries."""
