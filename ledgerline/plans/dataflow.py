"""Core dataflow jobs over the order extract and the collected logs: maps,
filters, folds, lists, distinct values, counts, sorts, word counts and the
user-code hooks."""

from __future__ import annotations

import decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.words import split_words_py
from ledgerline.operators import dataflow as D
from ledgerline.operators import user_code as U
from ledgerline.session import run_folder
from ledgerline.sources import text as TX
from ledgerline.sources.tables import read_table


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "user_order")


def _logs(spark, data_dir):
    return read_table(spark, data_dir, "log_lines")


# --- words of the collected log lines --------------------------------------

def split_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated word of each log line, with its position."""
    return D.words(_logs(spark, data_dir), "message", keep=["host", "file", "line_no"])


def word_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence as the pair (word, 1)."""
    return D.word_pairs(D.words(_logs(spark, data_dir), "message"))


def word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count every word of the log lines and write the counts as text lines.

    The counts are stored once as Parquet (cutting the lineage, so the scan of
    the logs is not repeated), the text lines are written from that table to a
    new folder, and the stored counts are returned.
    """
    run = out_dir or run_folder(spark, "word-count")
    counts = D.word_count(_logs(spark, data_dir), "message")
    counts.write.parquet(f"{run}/counts")
    stored = spark.read.parquet(f"{run}/counts")
    TX.text_sink(TX.tuple_lines(stored, ["word", "count"]), f"{run}/text")
    return stored


def write_text_lines_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write word counts as ``(word,count)`` lines to a folder that must not
    exist yet, and read the written lines back."""
    target = target or f"{run_folder(spark, 'word-lines')}/out"
    counts = D.word_count(_logs(spark, data_dir), "message")
    TX.text_sink(TX.tuple_lines(counts, ["word", "count"]), target)
    return spark.read.text(target, lineSep="\n").select(F.col("value").alias("line"))


def user_flat_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """User code that emits the words of each log line (same result as
    ``split_words_job``)."""
    schema = T.StructType([
        T.StructField("host", T.StringType()), T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()), T.StructField("pos", T.IntegerType()),
        T.StructField("word", T.StringType())])
    return U.user_flat_map(_logs(spark, data_dir), lambda m: enumerate(split_words_py(m)),
                           "message", ["host", "file", "line_no"], schema)


# --- log counts ------------------------------------------------------------

def count_log_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of collected log rows, repeats included."""
    return D.count_rows(_logs(spark, data_dir))


def lines_per_host_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of log rows per host."""
    return D.count_by_key(_logs(spark, data_dir), "host")


# --- maps, filters and folds over the order extract -------------------------

def double_order_money_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order row mapped to its money times two (exact decimals)."""
    return _orders(spark, data_dir).select(
        "order_id", (F.col("order_money") * 2).cast("decimal(19,2)").alias("doubled"))


def user_scalar_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function doubling order money, run over Arrow batches."""
    return U.user_map(_orders(spark, data_dir), lambda m: m * 2, "order_money", "doubled",
                      T.DecimalType(19, 2), keep=["order_id"])


def even_order_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows whose id is even."""
    return _orders(spark, data_dir).where(F.col("order_id") % 2 == 0)


def money_by_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order money summed per user."""
    return D.sum_by_key(_orders(spark, data_dir), "user_id", "order_money")


def _sum_decimals(values: pd.Series):
    present = [v for v in values if v is not None and not (isinstance(v, float) and pd.isna(v))]
    return sum(present, decimal.Decimal(0)) if present else None


def user_fold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user fold summing money per user (same result as ``money_by_user_job``)."""
    return U.user_fold(_orders(spark, data_dir), "user_id", "order_money", _sum_decimals,
                       T.DecimalType(28, 2), "total")


def order_ids_by_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All non-null order ids of each user, repeats kept, ascending."""
    return D.list_by_key(_orders(spark, data_dir), "user_id", "order_id", "order_ids")


def order_records_by_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All (order_id, order_money) records of each user, sorted."""
    return D.records_by_key(_orders(spark, data_dir), "user_id", ["order_id", "order_money"], "orders")


def distinct_order_kinds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (order_type, order_status) pairs."""
    return D.distinct_values(_orders(spark, data_dir), ["order_type", "order_status"])


def total_order_money_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sum of all order money."""
    return D.sum_all(_orders(spark, data_dir), "order_money")


def orders_by_money_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order rows ranked by money, largest first."""
    order = [F.col("order_money").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ["order_id", "update_time", "pay_id", "order_date", "user_id"]]
    ranked = D.ranked_sort(_orders(spark, data_dir), order)
    return ranked.select("rank", "order_id", "order_money", "user_id", "update_time")


def first_orders_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` orders by date, id and update time."""
    order = [F.col("order_date").asc(), F.col("order_id").asc_nulls_last(), F.col("update_time").asc()]
    head = D.top_n(_orders(spark, data_dir), n, order)
    return head.select("rank", "order_id", "order_date", "order_money", "update_time")


# --- SQL statements of the same results (DuckDB dialect) -------------------

_WORDS_CTE = """
w AS (
    SELECT host, file, line_no,
           CASE WHEN message = '' THEN ['']
                WHEN rtrim(message, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(message, ' '), ' ') END AS ws
    FROM log_lines
),
words AS (
    SELECT host, file, line_no, CAST(i.p - 1 AS INTEGER) AS pos, ws[i.p] AS word
    FROM w, unnest(range(1, len(ws) + 1)) AS i(p)
)
"""

SPLIT_WORDS_SQL = "WITH " + _WORDS_CTE + "SELECT host, file, line_no, pos, word FROM words"
USER_FLAT_MAP_SQL = SPLIT_WORDS_SQL
WORD_PAIRS_SQL = "WITH " + _WORDS_CTE + "SELECT word, CAST(1 AS BIGINT) AS one FROM words"
WORD_COUNT_SQL = "WITH " + _WORDS_CTE + "SELECT word, count(*) AS count FROM words GROUP BY word"
WRITE_TEXT_LINES_SQL = "WITH " + _WORDS_CTE + """
SELECT '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS line FROM words GROUP BY word"""

COUNT_LOG_LINES_SQL = "SELECT count(*) AS n FROM log_lines"
LINES_PER_HOST_SQL = "SELECT host, count(*) AS n FROM log_lines GROUP BY host"

DOUBLE_ORDER_MONEY_SQL = """
SELECT order_id, CAST(order_money * 2 AS DECIMAL(19,2)) AS doubled FROM user_order"""
USER_SCALAR_MAP_SQL = DOUBLE_ORDER_MONEY_SQL
EVEN_ORDER_IDS_SQL = "SELECT * FROM user_order WHERE order_id % 2 = 0"
MONEY_BY_USER_SQL = """
SELECT user_id, CAST(sum(order_money) AS DECIMAL(28,2)) AS total FROM user_order GROUP BY user_id"""
USER_FOLD_SQL = MONEY_BY_USER_SQL
ORDER_IDS_BY_USER_SQL = """
SELECT user_id,
       COALESCE(list_sort(list(order_id) FILTER (WHERE order_id IS NOT NULL)), []::BIGINT[]) AS order_ids
FROM user_order GROUP BY user_id"""
ORDER_RECORDS_BY_USER_SQL = """
SELECT user_id,
       list(struct_pack(order_id := order_id, order_money := order_money)
            ORDER BY order_id ASC NULLS FIRST, order_money ASC NULLS FIRST) AS orders
FROM user_order GROUP BY user_id"""
DISTINCT_ORDER_KINDS_SQL = "SELECT DISTINCT order_type, order_status FROM user_order"
TOTAL_ORDER_MONEY_SQL = "SELECT CAST(sum(order_money) AS DECIMAL(28,2)) AS total FROM user_order"
ORDERS_BY_MONEY_SQL = """
SELECT row_number() OVER (ORDER BY order_money DESC NULLS LAST, order_id ASC NULLS LAST,
                          update_time ASC NULLS LAST, pay_id ASC NULLS LAST,
                          order_date ASC NULLS LAST, user_id ASC NULLS LAST) AS rank,
       order_id, order_money, user_id, update_time
FROM user_order"""
FIRST_ORDERS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, order_id, order_date, order_money, update_time FROM (
    SELECT row_number() OVER (ORDER BY order_date, order_id ASC NULLS LAST, update_time) AS rank, *
    FROM user_order) WHERE rank <= 10"""
