"""Records that belong together because they share values, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import scratch_root


def star_links(values: DataFrame, record: str, value: str) -> DataFrame:
    """Each record linked to the smallest one with the same value, as ``(a, b)`` with a > b.
    So a value that n records share gives n - 1 links, not all pairs."""
    shared = values.select(F.col(record).alias("a"), F.col(value).alias("_value")).where("_value IS NOT NULL").distinct()
    smallest = shared.groupBy("_value").agg(F.min("a").alias("b"))
    return shared.join(smallest, "_value").where("a > b").select("a", "b").distinct()


def _link_larger(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node it knows, itself included."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("_least"))
    moved = links.join(least, "a").where("b > _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("_least", "b")).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """``(record, group_id, group_size)`` of every linked record; a group's id is its smallest record.

    Links are rewired in rounds until each record points at the smallest one of its
    group, which takes a number of rounds near the logarithm of the longest chain.  No task holds a
    group, and each round is checkpointed, so a lost executor costs one round at most."""
    scratch_root(links.sparkSession)
    links, before = links.checkpoint(), None
    while True:
        # Equal counts and checksums: the round has changed no link.
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        links, before = _link_smaller(_link_larger(links)).checkpoint(), now
    sizes = links.groupBy("b").agg((F.count(F.lit(1)) + 1).alias("group_size"))
    members = links.unionByName(sizes.select(F.col("b").alias("a"), "b"))
    return members.join(sizes, "b").select(F.col("a").alias("record"), F.col("b").alias("group_id"), "group_size")
