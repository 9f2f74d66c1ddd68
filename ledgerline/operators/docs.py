"""JSON documents keyed by id, replayed from a change log, and key-value
writes.

A change is ``index`` (insert or replace the whole document), ``update``
(set the fields present in the body; an explicit null sets null) or
``delete``.  Replays are expressed as one grouped aggregation per document:
for each field, the value of the latest change that sets it, where an index
sets every field (absent ones to null) and an update only those present.
Because an index carries a higher sequence number than every change it
supersedes, no per-document ordering pass is needed, and the aggregation is
partial before the shuffle: a document changed millions of times costs one
partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.numbers import lenient_decimal

#: Fields of the user documents and how they are read.
DOC_FIELDS = ["name", "age", "tag", "city"]

_BODY_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in DOC_FIELDS])


def parse_changes(changes: DataFrame) -> DataFrame:
    """Add one struct per field: ``present`` (the key is in the body) and its
    typed ``value`` (``age`` as a whole number from a number or numeric text)."""
    keys = F.json_object_keys("body")
    parsed = changes.withColumn("_b", F.from_json("body", _BODY_SCHEMA)).withColumn("_keys", keys)
    cols = []
    for f in DOC_FIELDS:
        raw = F.col(f"_b.{f}")
        value = lenient_decimal(raw).cast("bigint") if f == "age" else raw
        cols.append(F.struct(F.coalesce(F.array_contains("_keys", f), F.lit(False)).alias("present"),
                             value.alias("value")).alias(f"_{f}"))
    return parsed.select("*", *cols).drop("_b", "_keys")


def _latest_setting(field: str, sets: Column) -> Column:
    """Value of ``field`` from the latest change (by ``change_seq``) for
    which ``sets`` is true; NULL struct when no change sets it."""
    return F.max_by(F.struct(F.col(f"_{field}.value").alias("v")),
                    F.when(sets, F.col("change_seq")))


def upsert(changes: DataFrame) -> DataFrame:
    """Documents from index actions only: the latest body per id, whole."""
    idx = parse_changes(changes.where(F.col("action") == "index"))
    agg = idx.groupBy("doc_id").agg(
        F.max("change_seq").alias("change_seq"),
        *[_latest_setting(f, F.lit(True)).alias(f) for f in DOC_FIELDS])
    return agg.select("doc_id", *[F.col(f"{f}.v").alias(f) for f in DOC_FIELDS], "change_seq")


def patch(changes: DataFrame) -> DataFrame:
    """Documents of :func:`upsert` with later updates applied field by field
    (deletes ignored).  Updates of ids never indexed produce no row."""
    events = parse_changes(changes.where(F.col("action").isin("index", "update")))
    is_index = F.col("action") == "index"
    agg = events.groupBy("doc_id").agg(
        F.max(F.when(is_index, F.col("change_seq"))).alias("_indexed"),
        *[_latest_setting(f, is_index | F.col(f"_{f}.present")).alias(f) for f in DOC_FIELDS])
    return (agg.where(F.col("_indexed").isNotNull())
            .select("doc_id", *[F.col(f"{f}.v").alias(f) for f in DOC_FIELDS]))


def unknown_updates(changes: DataFrame) -> DataFrame:
    """Update rows whose id was never indexed."""
    indexed = changes.where(F.col("action") == "index").select("doc_id").distinct()
    return (changes.where(F.col("action") == "update").join(indexed, "doc_id", "left_anti")
            .withColumn("reason", F.lit("unknown_id")))


def delete(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Drop documents that have a delete later than their own change."""
    deletes = (changes.where(F.col("action") == "delete").groupBy("doc_id")
               .agg(F.max("change_seq").alias("_deleted")))
    kept = docs.join(deletes, "doc_id", "left")
    return kept.where(F.col("_deleted").isNull() | (F.col("_deleted") < F.col("change_seq"))).drop("_deleted")


def replay(changes: DataFrame) -> DataFrame:
    """Live documents after the whole log, with ``last_seq``.

    A document is live when its latest index is later than its latest
    delete.  From that index on nothing deletes it, so every later update
    applies and ``last_seq`` is its latest change overall.
    """
    events = parse_changes(changes)
    is_index = F.col("action") == "index"
    agg = events.groupBy("doc_id").agg(
        F.max(F.when(is_index, F.col("change_seq"))).alias("_indexed"),
        F.max(F.when(F.col("action") == "delete", F.col("change_seq"))).alias("_deleted"),
        F.max("change_seq").alias("last_seq"),
        *[_latest_setting(f, is_index | ((F.col("action") == "update") & F.col(f"_{f}.present")))
          .alias(f) for f in DOC_FIELDS])
    live = agg.where(F.col("_indexed").isNotNull()
                     & (F.col("_deleted").isNull() | (F.col("_deleted") < F.col("_indexed"))))
    return live.select("doc_id", *[F.col(f"{f}.v").alias(f) for f in DOC_FIELDS], "last_seq")


#: A document's state: its latest index, delete and change, and for each field the
#: latest change that sets it.
STATE_SCHEMA = "doc_id string, indexed long, deleted long, last_seq long, " + ", ".join(
    f"{f} struct<seq: long, v: {'long' if f == 'age' else 'string'}>" for f in DOC_FIELDS)


def document_states(changes: DataFrame) -> DataFrame:
    """What a set of changes says about each document it names.

    States of several sets merge in any order, and merging one twice changes nothing,
    so changes may arrive late or again."""
    is_index = F.col("action") == "index"
    return parse_changes(changes).groupBy("doc_id").agg(
        F.max(F.when(is_index, F.col("change_seq"))).alias("indexed"),
        F.max(F.when(F.col("action") == "delete", F.col("change_seq"))).alias("deleted"),
        F.max("change_seq").alias("last_seq"),
        *[F.max(F.when(is_index | ((F.col("action") == "update") & F.col(f"_{f}.present")),
                       F.struct(F.col("change_seq").alias("seq"), F.col(f"_{f}.value").alias("v")))).alias(f)
          for f in DOC_FIELDS])


def merge_states(states: DataFrame) -> DataFrame:
    """One state per document from several."""
    return states.groupBy("doc_id").agg(*[F.max(c).alias(c) for c in states.columns if c != "doc_id"])


def live_states(states: DataFrame) -> DataFrame:
    """The live documents of :func:`replay`, from their states."""
    live = F.col("indexed").isNotNull() & (F.col("deleted").isNull() | (F.col("deleted") < F.col("indexed")))
    return states.where(live).select("doc_id", *[F.col(f"{f}.v").alias(f) for f in DOC_FIELDS], "last_seq")


#: Sequence numbers per chunk when placing updates among lifecycle actions.
CHUNK_SEQS = 50_000


def rejected_updates(changes: DataFrame, chunk_seqs: int = CHUNK_SEQS) -> DataFrame:
    """Updates that found no live document when they were applied.

    Each update needs the last index or delete of its document before it.
    Sequence numbers are unique, so a chunk of ``chunk_seqs`` consecutive
    numbers holds at most that many changes: the last action is found by a
    window within (document, chunk), and the last action of earlier chunks
    comes from a per-chunk summary, so a document with a large share of the
    log never lands in one task.
    """
    lifecycle = F.when(F.col("action").isin("index", "delete"), F.col("action"))
    chunked = changes.select("change_seq", "doc_id", "action").withColumn(
        "_chunk", F.floor(F.col("change_seq") / F.lit(chunk_seqs))).withColumn("_life", lifecycle)
    key = ["doc_id", "_chunk"]
    before = (Window.partitionBy(*key).orderBy("change_seq")
              .rowsBetween(Window.unboundedPreceding, -1))
    within = chunked.withColumn("_state", F.last("_life", ignorenulls=True).over(before))
    summary = chunked.groupBy(*key).agg(
        F.max_by("_life", F.when(F.col("_life").isNotNull(), F.col("change_seq"))).alias("_last"))
    earlier = (Window.partitionBy("doc_id").orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*key, F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    updates = within.where(F.col("action") == "update").join(carry, key, "left")
    state = F.coalesce(F.col("_state"), F.col("_carry"))
    rejected = updates.withColumn("_st", state).where(F.col("_st").isNull() | (F.col("_st") == "delete"))
    reason = F.when(F.col("_st").isNull(), F.lit("never_indexed")).otherwise(F.lit("deleted"))
    return rejected.select("change_seq", "doc_id", "action", reason.alias("reason"))


def get_docs(docs: DataFrame, ids: DataFrame, include: list[str]) -> DataFrame:
    """Fetch documents by id: ``found`` and only the ``include`` fields."""
    picked = docs.select("doc_id", *include, F.lit(True).alias("_found"))
    got = ids.select("doc_id").distinct().join(picked, "doc_id", "left")
    return got.select("doc_id", F.coalesce("_found", F.lit(False)).alias("found"), *include)


def latest_values(writes: DataFrame, keys: DataFrame) -> DataFrame:
    """The value a GET returns for each requested key after all SETs: the
    last write to exactly that key, NULL when never written."""
    last = writes.groupBy("kv_key").agg(F.max_by("kv_value", "write_seq").alias("kv_value"))
    return keys.select("kv_key").distinct().join(last, "kv_key", "left")


@dataclass(frozen=True)
class Range:
    """A named range of numbers; a bound left as None is open."""
    name: str
    low: int | None = None
    high: int | None = None
    include_low: bool = True
    include_high: bool = True

    def holds(self, value: Column) -> Column:
        inside = value.isNotNull()
        if self.low is not None:
            inside = inside & (value >= self.low if self.include_low else value > self.low)
        if self.high is not None:
            inside = inside & (value <= self.high if self.include_high else value < self.high)
        return inside


def match_ranges(docs: DataFrame, field: str, ranges: Sequence[Range]) -> DataFrame:
    """One row per range and document whose ``field`` lies in it, in one pass
    over the documents.  A document without a value matches no range."""
    names = F.array(*[F.when(r.holds(F.col(field)), F.lit(r.name)) for r in ranges])
    return docs.select(F.explode(F.array_compact(names)).alias("range_name"), "doc_id",
                       F.lit(1.0).alias("score"))
