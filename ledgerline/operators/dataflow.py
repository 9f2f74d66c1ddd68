"""General dataflow operators: word splitting and counting, folds per key,
lists per key, distinct projections, total sorts with ranks and unions.

All are plain DataFrame transformations.  Aggregations run partial (map-side)
then final, so a hot key costs one partial row per task, not one row per
record, before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.words import split_words


def words(df: DataFrame, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per space-separated word of ``text_col`` with its 0-based ``pos``."""
    return df.select(*keep, F.posexplode(split_words(F.col(text_col))).alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("int"))


def word_pairs(words_df: DataFrame) -> DataFrame:
    """Each word occurrence as the pair ``(word, 1)``, nothing summed."""
    return words_df.select("word", F.lit(1).cast("bigint").alias("one"))


def word_count(df: DataFrame, text_col: str) -> DataFrame:
    """Occurrences of every word of ``text_col``; case and punctuation kept."""
    return (df.select(F.explode(split_words(F.col(text_col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def count_by_key(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Number of rows per key value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    """Fold values per key by summing; NULLs add nothing, all-NULL gives NULL."""
    return df.groupBy(key).agg(F.sum(value).alias(name))


def sum_all(df: DataFrame, value: str, name: str = "total") -> DataFrame:
    """Fold a whole column into one sum (NULL for empty input)."""
    return df.agg(F.sum(value).alias(name))


def list_by_key(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """All non-null values per key, repeats kept, ascending."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name))


def records_by_key(df: DataFrame, key: str, fields: Sequence[str], name: str) -> DataFrame:
    """All records ``struct(fields)`` per key, repeats kept, ascending with
    NULL fields first."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols`` after projection."""
    return df.select(*cols).distinct()


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank",
          rank_type: str = "int") -> DataFrame:
    """The first ``n`` rows in ``order`` with ranks 1..n.

    The limit runs as a distributed top-k (each task keeps n rows); only the
    final n rows are ranked in one partition.
    """
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast(rank_type))


def ranked_sort(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Total sort of all rows with a 1-based rank, computed without pulling
    the data into one partition.

    The rows are range-partitioned and sorted, materialised once with
    ``checkpoint`` (so partition contents are fixed), then each row's rank is
    the number of rows in earlier partitions plus its position within its own
    partition.  Only the per-partition counts (one row per partition) travel
    to every task.
    """
    spark = df.sparkSession
    from ledgerline.session import scratch_root
    scratch_root(spark)
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    tagged = (sorted_df.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))).select("_pid", "_offset")
    # One row per partition of the sorted data: bounded by the partition count.
    ranked = tagged.join(F.broadcast(offsets), "_pid")
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ranked.withColumn(rank_col, F.col("_offset") + pos + 1).drop("_pid", "_mid", "_offset")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames of the same shape by column name, duplicates kept."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out
