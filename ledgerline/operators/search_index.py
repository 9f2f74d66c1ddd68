"""A search index that changes while it is searched.

The index is a row of parts.  A load indexes new and changed documents as one new part
and marks the ids whose rows in older parts no longer count, so it neither reads nor
rewrites what is already indexed.  Readers leave marked rows out.  :meth:`SearchIndex.merge`
rewrites small parts as one and drops their dead rows, which keeps the number of parts
near the logarithm of the number of loads.

A part's number is that of the load that made it; a mark hides its id in all parts with
a lower number.  All tables of a load become visible together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import search as S
from ledgerline.sources.versions import PART, Load, VersionedTables

#: Parts of like size that are rewritten as one.
MERGE_PARTS = 4


def parts_to_merge(sizes: Mapping[int, int], at_least: int = MERGE_PARTS) -> list[int]:
    """The newest parts, going back until one is over twice as large as all newer ones
    together; none if these are fewer than ``at_least``."""
    chosen, total = [], 0
    for part in sorted(sizes, reverse=True):
        if chosen and sizes[part] > 2 * total:
            break
        chosen.append(part)
        total += sizes[part]
    return chosen if len(chosen) >= at_least else []


class SearchIndex:
    """Postings and field lengths of documents, with stored fields to show as hits.

    ``fields`` are searchable, ``stored`` are kept as they are (as text)."""

    def __init__(self, tables: VersionedTables, fields: Sequence[str], stored: Sequence[str] = ()):
        self.tables, self.fields, self.stored = tables, list(fields), list(stored)
        self.schemas = {"postings": "field string, term string, id string, tf long, positions array<int>",
                        "lengths": "id string, field string, dl long"}
        if stored:
            self.schemas["documents"] = "id string, " + ", ".join(f"`{f}` string" for f in stored)

    def put(self, load: Load, docs: DataFrame, replaced: DataFrame) -> None:
        """Index ``docs`` (one row per ``id``) as a part of ``load``; the earlier rows of
        the ids in ``replaced`` no longer count.  A document in ``replaced`` alone is deleted."""
        part = str(load.number)
        if any(table in ("postings", "lengths") for table, _ in load.folders):
            self._write(load, "replaced", replaced.select("id").distinct(), part, [part])
        postings = self._write(load, "postings", S.document_postings(docs, self.fields).drop("dl", "first_field"), part, [part])
        self._write(load, "lengths", S.field_lengths(docs, postings, self.fields), part, [part])
        if self.stored:
            self._write(load, "documents", docs.select("id", *self.stored), part, [part])

    def rows(self, name: str, parts: Sequence[str] | None = None) -> DataFrame:
        """The rows of ``postings``, ``lengths`` or ``documents`` that count now."""
        now = self.tables.snapshot()
        marks = now.read_with_part("replaced", "id string").groupBy("id").agg(
            F.max(F.col(PART).cast("long")).alias("_hidden_before"))
        rows = now.read_with_part(name, self.schemas[name], parts)
        return (rows.join(marks, "id", "left")
                .where(F.col("_hidden_before").isNull() | (F.col(PART).cast("long") >= F.col("_hidden_before")))
                .select(*rows.drop(PART).columns))

    def merge(self, at_least: int = MERGE_PARTS) -> list[int]:
        """Rewrite the newest parts of like size as one; returns the parts merged."""
        now = self.tables.snapshot()
        sized = now.read_with_part("lengths", "id string").unionByName(now.read_with_part("replaced", "id string"))
        sizes = {int(r[PART]): r["count"] for r in sized.groupBy(PART).count().collect()}
        chosen = parts_to_merge(sizes, at_least)
        if not chosen:
            return []
        load, newest, names = Load(self.tables), str(max(chosen)), [str(p) for p in chosen]
        for name in self.schemas:
            self._write(load, name, self.rows(name, names), newest, names)
        # Marks are needed as long as there are older parts for them to hide rows in.
        marks = now.read("replaced", "id string", names if min(sizes) < min(chosen) else [])
        self._write(load, "replaced", marks.distinct(), newest, names)
        load.commit()
        return chosen

    @staticmethod
    def _write(load: Load, name: str, rows: DataFrame, part: str, replaces: list[str]) -> DataFrame:
        order = ["field", "term", "id"] if name == "postings" else ["id"]
        return load.write(name, rows.withColumn(PART, F.lit(part)), replaces, spread_by=["id"], sort_by=order)
