"""Running streaming queries and their sinks.

Every query has a checkpoint folder, so a restart resumes from the recorded
position and state.  Sinks are idempotent per micro-batch: ``foreachBatch``
output goes to a folder named by the batch id and is replaced when a batch
is retried, so a restart neither loses nor repeats output.

:func:`run` starts a query and, with ``available_now`` (the default), drains
what is available and stops; pass ``available_now=False`` and a
``processing_time`` for a long-running job.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources.files import remove_folder

BatchWriter = Callable[[DataFrame, int], None]


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None,
           query_name: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer


def run(stream: DataFrame, checkpoint: str, *, sink: str | None = None, fmt: str = "parquet",
        output_mode: str = "append", foreach_batch: BatchWriter | None = None,
        partition_by: list[str] | None = None, options: dict | None = None,
        available_now: bool = True, processing_time: str | None = None,
        query_name: str | None = None, wait: bool = True, drop_late: bool = True,
        state_partitions: int = 0) -> StreamingQuery:
    """Start ``stream`` with a checkpoint and either a file sink (``sink``,
    ``fmt``) or a ``foreach_batch`` writer; wait for a drained run to end.

    With ``drop_late=False`` a drained run fails if rows came too late for its
    watermark (:func:`late_rows`).  A new query deals its state to at least ``state_partitions``
    tasks; one that starts again keeps the number it has."""
    if not drop_late:
        # The counts of all batches are looked at, not only the last hundred.
        stream.sparkSession.conf.set("spark.sql.streaming.numRecentProgressUpdates", "100000")
    writer = stream.writeStream.outputMode(output_mode)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt)
        if sink is not None:
            writer = writer.option("path", sink)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    conf, partitions = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(partitions)
    conf.set(partitions, str(max(int(before), state_partitions)))
    try:  # the query keeps the settings that it starts with
        query = _start(writer, checkpoint, available_now, processing_time, query_name).start()
    finally:
        conf.set(partitions, before)
    if wait and available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        if not drop_late and (late := late_rows(query)):
            raise LateRowsError(f"{late} rows came after their window was closed; allow a longer delay")
    return query


class LateRowsError(RuntimeError):
    """Rows were left out because they came later than the watermark allows."""


def late_rows(query: StreamingQuery) -> int:
    """Rows that the query has dropped because they came later than its watermark
    allows.  Rows that were summed before they met the watermark count as one."""
    return sum(state["numRowsDroppedByWatermark"] for progress in query.recentProgress
               for state in json.loads(progress.json)["stateOperators"])


class Snapshots:
    """A whole result stored anew by each batch under ``folder/batch_id=N``.

    A retried batch starts again from the one before it and replaces its own
    folder, so nothing counts twice.  Of the folders written by this run only the last
    ``keep`` stay; readers take the newest."""

    def __init__(self, spark: SparkSession, folder: str, keep: int = 3):
        self.spark, self.folder, self.keep = spark, folder, keep
        self.made: list[str] = []

    def store(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the result of a batch and return it as stored."""
        path = f"{self.folder}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        if path not in self.made:
            self.made.append(path)
        while len(self.made) > self.keep:
            remove_folder(self.spark, self.made.pop(0))
        return self.spark.read.schema(rows.schema).parquet(path)

    def add(self, rows: DataFrame, batch_id: int, keys: list[str]) -> DataFrame:
        """Add the sums of ``rows`` per ``keys`` to the result of the batch before."""
        values = [c for c in rows.columns if c not in keys]
        sums = [F.sum(c).alias(c) for c in values]
        new = rows.groupBy(*keys).agg(*sums)
        if batch_id > 0:
            before = self.spark.read.schema(new.schema).parquet(f"{self.folder}/batch_id={batch_id - 1}")
            new = before.unionByName(new).groupBy(*keys).agg(*sums)
        return self.store(new, batch_id)


def batch_folder_writer(folder: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                        fmt: str = "parquet") -> BatchWriter:
    """``foreachBatch`` writer storing each batch under ``folder/batch_id=N``,
    replacing it when the batch is retried."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").format(fmt).save(f"{folder}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """All rows written by :func:`batch_folder_writer`, with ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode output stored per batch: the row of each key from the
    latest batch that emitted it."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return batches.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """For complete-mode output stored per batch: the rows of the last batch."""
    df = spark.read.parquet(folder)
    last = df.agg(F.max("batch_id")).first()[0]
    return df.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
