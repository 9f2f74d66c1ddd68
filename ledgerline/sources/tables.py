"""Load the shop's tables from a folder of Parquet files.

Each table is ``<data_dir>/<name>.parquet``.  Readers declare the schema up
front (no inference pass over 100 TB) so that projections and filters are
pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.session import apply_job_conf

_TS = T.TimestampType()

_LOG_LINES = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("collected_at", _TS),
])

SCHEMAS: dict[str, T.StructType] = {
    "log_lines": _LOG_LINES,
    "service_logs": _LOG_LINES,
    "order_messages": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("produced_at", _TS),
        T.StructField("received_at", _TS),
    ]),
    "user_order": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", _TS),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_money", T.DecimalType(18, 2)),
        T.StructField("order_type", T.IntegerType()),
        T.StructField("order_status", T.IntegerType()),
        T.StructField("pay_id", T.LongType()),
        T.StructField("update_time", _TS),
    ]),
    "api_responses": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", _TS),
        T.StructField("body", T.StringType()),
    ]),
    "index_queue": T.StructType([
        T.StructField("push_seq", T.LongType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("pushed_at", _TS),
    ]),
    "cell_mutations": T.StructType([
        T.StructField("mutation_seq", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "column_families": T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("max_versions", T.IntegerType()),
    ]),
    "doc_changes": T.StructType([
        T.StructField("change_seq", T.LongType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("changed_at", _TS),
    ]),
    "kv_writes": T.StructType([
        T.StructField("write_seq", T.LongType()),
        T.StructField("kv_key", T.StringType()),
        T.StructField("kv_value", T.StringType()),
        T.StructField("written_at", _TS),
    ]),
    "search_requests": T.StructType([
        T.StructField("query_id", T.LongType()),
        T.StructField("search_key", T.StringType()),
        T.StructField("page_start", T.IntegerType()),
        T.StructField("page_rows", T.IntegerType()),
        T.StructField("requested_at", _TS),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (session switched to UTC)."""
    apply_job_conf(spark)
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet`` as a stream of new files.

    The table is a folder, to which each new file becomes part of a
    micro-batch, or a single file.
    """
    apply_job_conf(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern the path may name a file as well as a folder.
    return reader.parquet(f"{data_dir}/{name}.parque[t]")
