"""Streaming jobs over the order topic.

The topic is read as a stream of records ``(topic, topic_partition,
msg_offset, payload, produced_at, ...)``.  A record repeated at the same
offset counts once, however late the repeat or the record arrives: the query's
state holds the ranges of offsets seen (:mod:`ledgerline.streaming.seen`).  A
redelivery at another offset is a new record.

Running totals (GMV, category units, the ranking) are stored whole by each
micro-batch, which adds its own items to what the batch before it stored.
Windowed results run in update mode with a watermark and are stored per
batch; the latest row per window and key is the answer.

The functions that keep a result current (:func:`keep_order_totals`,
:func:`keep_gmv`, :func:`keep_ranking`, :func:`keep_day_board`, :func:`relay`,
:func:`clean_orders`) take any stream of records, such as a Kafka topic
(:func:`kafka_records`) or Parquet files landed from it (:func:`file_records`),
and the trigger options of :func:`ledgerline.streaming.runner.run`: by default
they drain the input, with ``available_now=False`` they run until stopped.
The ``*_job`` functions drain the landed files and return the result.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import orders as O
from ledgerline.plans.orders import (_PARSED_ORDERS_CTE, CATEGORY_SALES_SQL, CLEAN_ORDER_MESSAGES_SQL,
                                       ITEM_AMOUNTS_SQL)
from ledgerline.session import run_folder, to_uri
from ledgerline.sources.files import qualified
from ledgerline.sources.tables import stream_table
from ledgerline.streaming import runner as R
from ledgerline.streaming.seen import first_of_each

#: How long the state of windows of arrival time is kept; rows can't be late there.
ARRIVAL_DELAY = "1 day"
#: How much later than newer records a record may come and still count in its window.
RECORD_DELAY = "2 days"

TOP_N = 10
CATEGORY_WINDOW = "1 second"


# --- sources and sinks --------------------------------------------------------

def kafka_records(spark: SparkSession, servers: str, topics: str,
                  starting_offsets: str = "latest") -> DataFrame:
    """Records of Kafka topics in the column layout of the landed topic."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics).option("startingOffsets", starting_offsets).load())
    return raw.select("topic", F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("msg_offset"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("payload"),
                      F.col("timestamp").alias("produced_at"), F.current_timestamp().alias("received_at"))


def file_records(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records landed from the topic as Parquet files (``order_messages*``)."""
    return stream_table(spark, data_dir, "order_messages", max_files_per_trigger)


def distinct_records(records: DataFrame) -> DataFrame:
    """Records without repeats at the same offset, whenever they come.  The
    message key, which order records don't have, is left out."""
    return first_of_each(records.drop("msg_key"), ["topic", "topic_partition"], "msg_offset")


def topic_sink_rows(values: DataFrame) -> DataFrame:
    """Rows as published to a topic: no key, the value text."""
    return values.select(F.lit(None).cast("string").alias("key"), "*")


def publish_to_kafka(values: DataFrame, checkpoint: str, servers: str, topic: str, **trigger) -> StreamingQuery:
    """Publish ``value`` rows to a Kafka topic without a key (at least once)."""
    return R.run(values.select(F.col("value").cast("string").alias("value")), checkpoint, fmt="kafka",
                 options={"kafka.bootstrap.servers": servers, "topic": topic}, **trigger)


# --- item streams -----------------------------------------------------------------

def item_amounts(records: DataFrame) -> DataFrame:
    """Valid items with their 64-bit amount and record time."""
    return O.item_amount(O.valid_items(O.explode_order_items(records, dedupe=False,
                                                             carry=["produced_at"])))


def _folder(spark, name, root):
    return root or run_folder(spark, name)


def topic_source_job(spark: SparkSession, data_dir: str, root: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the topic from the earliest offset as records with topic,
    partition, offset, value and record time; returns what was read."""
    root = _folder(spark, "topic-source", root)
    recs = distinct_records(file_records(spark, data_dir, max_files_per_trigger)).select(
        "topic", "topic_partition", "msg_offset", F.col("payload").alias("value"),
        F.col("produced_at").alias("record_time"))
    R.run(recs, f"{root}/checkpoint", sink=f"{root}/out")
    return spark.read.parquet(f"{root}/out")


def relay(records: DataFrame, root: str, kafka_servers: str | None = None, kafka_topic: str = "order_relay",
          **trigger) -> StreamingQuery:
    """Copy every record's value to another topic without a key: to a Kafka
    topic with ``kafka_servers``, otherwise to the folder ``root/topic``."""
    values = distinct_records(records).select(F.col("payload").alias("value"))
    if kafka_servers:
        return publish_to_kafka(values, f"{root}/checkpoint", kafka_servers, kafka_topic, **trigger)
    return R.run(topic_sink_rows(values), f"{root}/checkpoint", sink=f"{root}/topic", **trigger)


def relay_job(spark: SparkSession, data_dir: str, root: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Copy the records landed so far to a topic folder; returns the published values."""
    root = _folder(spark, "relay", root)
    relay(file_records(spark, data_dir, max_files_per_trigger), root)
    return spark.read.parquet(f"{root}/topic").select("value")


def clean_orders(records: DataFrame, root: str, **trigger) -> StreamingQuery:
    """Clean orders into ``order_id,price`` lines published without a key to
    ``root/topic``; unreadable records go to ``root/rejects`` with the reason."""
    lines = O.clean_order_lines(distinct_records(records), dedupe=False)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.where(F.col("reason").isNull())
            topic_sink_rows(good.select("topic_partition", "msg_offset", F.col("line").alias("value"))) \
                .write.mode("overwrite").parquet(f"{root}/topic/batch_id={batch_id}")
            batch.where(F.col("reason").isNotNull()).select(*O.RECORD_KEY, "payload", "reason") \
                .write.mode("overwrite").parquet(f"{root}/rejects/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return R.run(lines, f"{root}/checkpoint", foreach_batch=publish, **trigger)


def order_etl_job(spark: SparkSession, data_dir: str, root: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The cleaned lines of all records landed so far."""
    root = _folder(spark, "order-etl", root)
    clean_orders(file_records(spark, data_dir, max_files_per_trigger), root)
    return spark.read.parquet(f"{root}/topic").select("topic_partition", "msg_offset",
                                                       F.col("value").alias("line"))


def keep_gmv(records: DataFrame, root: str, **trigger) -> StreamingQuery:
    """Keep the all-time GMV as one stored value, updated as batches arrive."""
    gmv = R.Snapshots(records.sparkSession, f"{root}/gmv")

    def store(batch: DataFrame, batch_id: int) -> None:
        gmv.add(item_amounts(batch).select(F.col("amount").alias("gmv")), batch_id, [])

    return R.run(distinct_records(records), f"{root}/checkpoint", foreach_batch=store, **trigger)


def running_gmv_job(spark: SparkSession, data_dir: str, root: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The all-time GMV of all records landed so far."""
    root = _folder(spark, "gmv", root)
    keep_gmv(file_records(spark, data_dir, max_files_per_trigger), root)
    return R.latest_batch(spark, f"{root}/gmv")


def rank_categories(totals: DataFrame, n: int) -> DataFrame:
    """The ``n`` categories with most units (ties: category descending by
    bytes), ranked 1..n.  ``totals`` is small: one row per category."""
    w = Window.orderBy(F.col("units").desc(), F.col("goods_type").desc())
    return (totals.where(F.col("goods_type").isNotNull()).orderBy(F.col("units").desc(),
                                                                   F.col("goods_type").desc()).limit(n)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "goods_type", "units"))


def keep_ranking(records: DataFrame, root: str, n: int = TOP_N, **trigger) -> StreamingQuery:
    """Keep the ranking of the ``n`` best-selling categories by units current."""
    spark = records.sparkSession
    units, ranking = R.Snapshots(spark, f"{root}/units"), R.Snapshots(spark, f"{root}/ranking")

    def store(batch: DataFrame, batch_id: int) -> None:
        sold = item_amounts(batch).select("goods_type", F.col("goods_count").alias("units"))
        ranking.store(rank_categories(units.add(sold, batch_id, ["goods_type"]), n), batch_id)

    return R.run(distinct_records(records), f"{root}/checkpoint", foreach_batch=store, **trigger)


def top_categories_job(spark: SparkSession, data_dir: str, n: int = TOP_N, root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The ranking after all records landed so far."""
    root = _folder(spark, "top-categories", root)
    keep_ranking(file_records(spark, data_dir, max_files_per_trigger), root, n)
    return R.latest_batch(spark, f"{root}/ranking")


def _window_units(items: DataFrame, time_col: str, size: str) -> DataFrame:
    return (items.where(F.col("goods_type").isNotNull())
            .groupBy(F.window(time_col, size).alias("w"), "goods_type")
            .agg(F.sum("goods_count").alias("units"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "goods_type", "units"))


def category_window_job(spark: SparkSession, data_dir: str, size: str = CATEGORY_WINDOW,
                        root: str | None = None, max_files_per_trigger: int | None = None,
                        delay: str = RECORD_DELAY, drop_late: bool = False) -> DataFrame:
    """Units per category per tumbling window of record time.

    Late records count in their own window.  State older than the newest record time less
    ``delay`` is given up; if records come later than that, the run fails, unless
    ``drop_late`` allows it to leave them out."""
    root = _folder(spark, "category-window", root)
    # Copies of a record have its time, so one watermark bounds both states.
    records = (file_records(spark, data_dir, max_files_per_trigger).withWatermark("produced_at", delay)
               .dropDuplicates([*O.RECORD_KEY, "produced_at"]))
    windows = _window_units(item_amounts(records), "produced_at", size)
    R.run(windows, f"{root}/checkpoint", output_mode="update", drop_late=drop_late,
          foreach_batch=R.batch_folder_writer(f"{root}/windows"))
    return R.latest_per_key(R.read_batches(spark, f"{root}/windows"), ["window_start", "goods_type"])


def arrival_category_window_job(spark: SparkSession, data_dir: str, size: str = CATEGORY_WINDOW,
                                root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Units per category per window of processing time, as a job with no
    event time runs: each record counts in the window it arrived in."""
    root = _folder(spark, "arrival-window", root)
    # One watermark, on arrival time: it bounds both the deduplication of
    # repeated records and the window state.
    arrived = (file_records(spark, data_dir, max_files_per_trigger)
               .withColumn("arrival", F.current_timestamp())
               .withWatermark("arrival", ARRIVAL_DELAY)
               .dropDuplicatesWithinWatermark(O.RECORD_KEY))
    arrived = O.item_amount(O.valid_items(O.explode_order_items(arrived, dedupe=False, carry=["arrival"])))
    R.run(_window_units(arrived, "arrival", size), f"{root}/checkpoint", output_mode="update",
          foreach_batch=R.batch_folder_writer(f"{root}/windows"))
    return R.latest_per_key(R.read_batches(spark, f"{root}/windows"), ["window_start", "goods_type"])


def keep_order_totals(records: DataFrame, root: str, n: int = TOP_N, **trigger) -> StreamingQuery:
    """The whole live job as one query over the deduplicated records.

    Each micro-batch stores its rejected records with the reason, folds its
    items' units and money per category into the totals stored by the
    previous batch, and stores the new totals, the all-time GMV as one value
    and the category ranking under its batch id.  A retried batch starts
    again from the previous batch's totals, so nothing is counted twice; the
    running state is a few rows per category.
    """
    spark = records.sparkSession
    categories, gmv, ranking = (R.Snapshots(spark, f"{root}/{name}") for name in ("categories", "gmv", "ranking"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            O.order_rejects(batch, dedupe=False).write.mode("overwrite").parquet(
                f"{root}/rejects/batch_id={batch_id}")
            totals = categories.add(item_amounts(batch).select(
                "goods_type", F.col("goods_count").alias("units"), "amount"), batch_id, ["goods_type"])
            gmv.store(totals.agg(F.sum("amount").alias("gmv")), batch_id)
            ranking.store(rank_categories(totals, n), batch_id)
        finally:
            batch.unpersist()

    return R.run(distinct_records(records), f"{root}/checkpoint", foreach_batch=store, **trigger)


def live_order_analytics_job(spark: SparkSession, data_dir: str, n: int = TOP_N, root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Units and money per category over all records landed so far, as the
    live job stores them."""
    root = _folder(spark, "live-orders", root)
    keep_order_totals(file_records(spark, data_dir, max_files_per_trigger), root, n)
    return R.latest_batch(spark, f"{root}/categories")


# --- user output code ----------------------------------------------------------------

class JsonLinesWriter:
    """A ``foreach`` writer: each partition of each epoch writes one JSON
    lines file, opened in ``open``, filled in ``process`` and published in
    ``close`` by an atomic rename.  A retried epoch rewrites the same file,
    so every row is stored exactly once.  Works on any file system Arrow
    supports (local, HDFS, S3)."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def open(self, partition_id: int, epoch_id: int) -> bool:
        from pyarrow import fs as pafs
        self._fs, base = pafs.FileSystem.from_uri(to_uri(self.folder))
        self._dir = f"{base}/epoch={epoch_id}"
        self._final = f"{self._dir}/part-{partition_id:05d}.jsonl"
        self._tmp = f"{self._dir}/.part-{partition_id:05d}-{uuid.uuid4().hex}.inprogress"
        self._fs.create_dir(self._dir, recursive=True)
        self._out = self._fs.open_output_stream(self._tmp)
        return True

    def process(self, row) -> None:
        self._out.write((json.dumps(row.asDict(), default=str) + "\n").encode("utf-8"))

    def close(self, error) -> None:
        self._out.close()
        if error is None:
            self._fs.move(self._tmp, self._final)
        else:
            self._fs.delete_file(self._tmp)


_AMOUNT_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
    T.StructField("item_pos", T.IntegerType()), T.StructField("amount", T.LongType())])


def foreach_write_job(spark: SparkSession, data_dir: str, root: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Hand every item amount to user output code on the workers; returns
    what the writer stored."""
    root = _folder(spark, "foreach", root)
    amounts = item_amounts(distinct_records(file_records(spark, data_dir, max_files_per_trigger))).select(
        "topic_partition", "msg_offset", "item_pos", "amount")
    query = (amounts.writeStream.foreach(JsonLinesWriter(qualified(spark, f"{root}/written")))
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    written = spark.read.schema(_AMOUNT_SCHEMA).json(f"{root}/written")
    return written.select(*_AMOUNT_SCHEMA.fieldNames())


# --- the shopping day's board -----------------------------------------------------

def day_board(totals: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per day: rank 0 with the units and money of all items, then the ``n``
    categories with most units (ties: category descending by bytes).
    ``totals`` has one row per day and category, NULL for items without one."""
    whole = totals.groupBy("day").agg(F.sum("units").alias("units"), F.sum("amount").alias("amount")).select(
        "day", F.lit(0).alias("rank"), F.lit(None).cast("string").alias("goods_type"), "units", "amount")
    best = Window.partitionBy("day").orderBy(F.col("units").desc(), F.col("goods_type").desc())
    ranked = (totals.where(F.col("goods_type").isNotNull()).withColumn("rank", F.row_number().over(best))
              .where(F.col("rank") <= n).select("day", "rank", "goods_type", "units", "amount"))
    return whole.unionByName(ranked)


def keep_day_board(records: DataFrame, root: str, n: int = TOP_N, **trigger) -> StreamingQuery:
    """Keep the board of every day current from any stream of topic records.

    Each micro-batch stores its rejected records with the reason, adds its
    items to the totals of the batch before it and stores the new totals and
    the board under its batch id, so a retried or restarted batch counts
    nothing twice.  A late record counts for its own day.  ``trigger`` goes to
    :func:`ledgerline.streaming.runner.run`: by default the input is drained,
    with ``available_now=False`` the job runs until it is stopped.
    """
    spark = records.sparkSession
    days, board = R.Snapshots(spark, f"{root}/totals"), R.Snapshots(spark, f"{root}/board")

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            O.order_rejects(batch, dedupe=False).write.mode("overwrite").parquet(
                f"{root}/rejects/batch_id={batch_id}")
            sold = item_amounts(batch).select(
                F.to_date("produced_at").alias("day"), "goods_type", F.col("goods_count").alias("units"), "amount")
            board.store(day_board(days.add(sold, batch_id, ["day", "goods_type"]), n), batch_id)
        finally:
            batch.unpersist()

    return R.run(distinct_records(records), f"{root}/checkpoint", foreach_batch=store, **trigger)


def live_day_board_job(spark: SparkSession, data_dir: str, n: int = TOP_N, root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Each day's money so far and its best-selling categories, after all
    records landed from the topic."""
    root = _folder(spark, "day-board", root)
    keep_day_board(file_records(spark, data_dir, max_files_per_trigger), root, n)
    return R.latest_batch(spark, f"{root}/board")


# --- SQL statements of the same results (DuckDB dialect) -------------------


ORDER_TOPIC_SOURCE_SQL = """
SELECT DISTINCT ON (topic, topic_partition, msg_offset)
       topic, topic_partition, msg_offset, payload AS value, produced_at AS record_time
FROM order_messages"""

ORDER_TOPIC_RELAY_SQL = """
SELECT value FROM (
    SELECT DISTINCT ON (topic, topic_partition, msg_offset) payload AS value FROM order_messages)"""

STREAM_ORDER_ETL_SQL = CLEAN_ORDER_MESSAGES_SQL

RUNNING_GMV_SQL = "WITH " + _PARSED_ORDERS_CTE + """
SELECT CAST(sum(goods_count * goods_price) AS BIGINT) AS gmv FROM items WHERE goods_count > 0"""

TOP_CATEGORIES_SQL = "WITH " + _PARSED_ORDERS_CTE + """
SELECT CAST(rank AS INTEGER) AS rank, goods_type, units FROM (
    SELECT goods_type, units, row_number() OVER (ORDER BY units DESC, goods_type DESC) AS rank FROM (
        SELECT goods_type, CAST(sum(goods_count) AS BIGINT) AS units FROM items
        WHERE goods_count > 0 AND goods_type IS NOT NULL GROUP BY goods_type))
WHERE rank <= 10"""

CATEGORY_WINDOW_UNITS_SQL = "WITH " + _PARSED_ORDERS_CTE + """
SELECT date_trunc('second', produced_at) AS window_start,
       date_trunc('second', produced_at) + INTERVAL 1 SECOND AS window_end,
       goods_type, CAST(sum(goods_count) AS BIGINT) AS units
FROM items WHERE goods_count > 0 AND goods_type IS NOT NULL GROUP BY ALL"""

LIVE_ORDER_ANALYTICS_SQL = CATEGORY_SALES_SQL

FOREACH_WRITE_SQL = "SELECT topic_partition, msg_offset, item_pos, amount FROM (" + ITEM_AMOUNTS_SQL + ")"

LIVE_DAY_BOARD_SQL = "WITH " + _PARSED_ORDERS_CTE + """,
t AS (
    SELECT CAST(produced_at AS DATE) AS day, goods_type, CAST(sum(goods_count) AS BIGINT) AS units,
           CAST(sum(goods_count * goods_price) AS BIGINT) AS amount
    FROM items WHERE goods_count > 0 GROUP BY ALL
)
SELECT day, 0 AS rank, NULL AS goods_type, CAST(sum(units) AS BIGINT) AS units, CAST(sum(amount) AS BIGINT) AS amount
FROM t GROUP BY day
UNION ALL
SELECT day, CAST(r AS INTEGER), goods_type, units, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY units DESC, goods_type DESC) AS r
    FROM t WHERE goods_type IS NOT NULL) WHERE r <= 10"""
