"""Audit of sources: how far the word use of a source is from that of the other
sources of its language, and which terms make the difference.

Terms are counted in numpy.  A term of up to 8 bytes is packed into one unsigned
64-bit word and one of up to 16 bytes into two; packed terms are sorted by radix, 16 bits
at a time, and their runs counted.  Longer terms are sorted as bytes.  Spark sums
the counts of all tasks and drops rare terms; distances are then summed over blocks of terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import nsmallest
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import ready_for_python, saved, table

#: Terms in fewer documents of their language are left out.
MIN_DOCS = 30
#: Terms listed for each source.
TOP_TERMS = 50
#: Added to every count, so that no share is zero.
SMOOTHING = 5
#: Text that a task counts at once.
BLOCK_BYTES = 16 << 20

#: Letters and everything outside ASCII make up terms; only A-Z is lower-cased.
_FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0 for b in range(256))


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The order that sorts by the given columns, the first one being the most
    significant; equal rows keep their order."""
    order = np.arange(len(words[0]))
    for column in reversed(words):
        top = int(column.max(initial=0))
        for shift in range(0, max(top.bit_length(), 1), 16):
            digit = (column >> np.uint64(shift)).astype("u2")
            order = order[np.argsort(digit[order], kind="stable")]
    return order


def count_runs(columns: list[np.ndarray], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of sorted rows: the start of each run of equal rows, its length, and its number
    of different documents."""
    new = np.ones(len(doc), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    start = np.flatnonzero(new)
    other = new.copy()
    other[1:] |= doc[1:] != doc[:-1]
    return start, np.diff(start, append=len(doc)), np.add.reduceat(other, start, dtype="i8")


def count_terms(texts: list[bytes], group: list[int]) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]]:
    """Terms of texts by group, as (groups, terms, occurrences, texts holding the term)."""
    text = (b"\0".join(texts) + b"\0").translate(_FOLD)
    held = np.frombuffer(b"\0" + text, "u1") != 0
    edges = np.flatnonzero(held[1:] != held[:-1])
    start, length = edges[::2], edges[1::2] - edges[::2]
    ends = np.cumsum([len(x) + 1 for x in texts])
    doc = np.searchsorted(ends, start, "right")
    owner = np.array(group, "u8")[doc]
    # The eight bytes at any place of the text as one big-endian word.
    eight = np.ndarray(len(text), ">u8", text + bytes(16), strides=(1,))
    for low, high in ((1, 8), (9, 16)):
        at = np.flatnonzero((length >= low) & (length <= high))
        if not len(at):
            continue
        unused = np.uint64(8) * (high - length[at]).astype("u8")
        packed = [eight[start[at] + k].astype("u8") for k in range(0, high, 8)]
        packed[-1] = packed[-1] >> unused << unused
        columns = [owner[at], *packed]
        order = radix_order(columns)
        columns = [c[order] for c in columns]
        first, n, docs = count_runs(columns, doc[at][order])
        terms = np.stack([c[first] for c in columns[1:]], axis=1).astype(">u8").view(f"S{high}").ravel()
        yield columns[0][first], terms.tolist(), n, docs
    at = np.flatnonzero(length > 16)
    terms = (text[i:i + n] for i, n in zip(start[at].tolist(), length[at].tolist()))
    runs = [(*key, [x[2] for x in run]) for key, run in groupby(
        sorted(zip(owner[at].tolist(), terms, doc[at].tolist())), itemgetter(0, 1))]
    yield (np.array([r[0] for r in runs], "u8"), [r[1] for r in runs],
           np.array([len(r[2]) for r in runs], "i8"), np.array([len(set(r[2])) for r in runs], "i8"))


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents with the term), in
    parts: a task counts a block of texts at once."""
    names = ["lang", "source", "term", "n", "docs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, group, groups, size = [], [], {}, 0

        def counted() -> Iterator[pa.RecordBatch]:
            lang, source = (np.array(x, object) for x in zip(*groups))
            for owner, terms, n, docs in count_terms(texts, group):
                at = owner.astype("i8")
                for i in range(0, len(terms), 100_000):
                    part = slice(i, i + 100_000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(lang[at[part]], pa.string()), pa.array(source[at[part]], pa.string()),
                         pa.array(terms[part], pa.binary()).cast(pa.string()), pa.array(n[part]), pa.array(docs[part])], names)

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                texts.append(text)
                group.append(groups.setdefault((lang, source), len(groups)))
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield from counted()
                    texts, group, groups, size = [], [], {}, 0
        if texts:
            yield from counted()

    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "lang string, source string, term string, n long, docs long")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * counts / totals), exact for totals up to 9 * 10^15."""
    share, rest = np.divmod(counts, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + digits
    return share + 1


def compare(kept: DataFrame, top: int) -> DataFrame:
    """For each row (lang, term, sources, counts) of a kept term with its language's
    ``totals``: rows lang, part, source, other, item, value.

    ``source`` and ``other`` are places in the language's list of sources.  Part
    ``pair`` has the summed differences of each two sources over the rows that a task
    saw, part ``term`` the terms that a source uses more than its language does, of which
    a task returns the first ``top``."""
    names = ["lang", "part", "source", "other", "item", "value"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: dict[str, np.ndarray] = {}
        best: dict[tuple[str, int], list[tuple[int, bytes]]] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in dict.fromkeys(langs.tolist()):
                rows = batch.filter(pa.array(langs == lang))
                total = np.array(rows.column("totals")[0].as_py(), "i8")
                places = rows.column("places")
                row = np.repeat(np.arange(len(rows)), np.diff(places.offsets.to_numpy()))
                at = places.flatten().to_numpy()
                counts = np.zeros((len(rows), len(total)), "i8")
                counts[row, at] = rows.column("counts").flatten().to_numpy()
                # The last place is the language itself.
                counts[:, -1] = counts.sum(axis=1)
                share = shares(counts + SMOOTHING, total)
                sums = pairs.setdefault(lang, np.zeros((len(total) - 1, len(total) - 1), "i8"))
                for i in range(len(sums)):
                    sums[i] += np.abs(share[:, :-1] - share[:, i:i + 1]).sum(axis=0)
                more = share[row, at] - share[row, -1]
                terms = [x.encode() for x in rows.column("term").to_pylist()]
                for k in np.flatnonzero(more > 0).tolist():
                    best.setdefault((lang, int(at[k])), []).append((-int(more[k]), terms[row[k]]))
            for key, found in best.items():
                if len(found) > 10 * top:
                    best[key] = nsmallest(top, found)
        out = [(lang, "pair", i, k, None, int(sums[i, k])) for lang, sums in pairs.items()
               for i in range(len(sums)) for k in range(len(sums)) if i != k]
        out += [(lang, "term", i, None, item.decode(), -value) for (lang, i), found in best.items()
                for value, item in nsmallest(top, found)]
        types = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names)

    return kept.mapInArrow(run, "lang string, part string, source int, other int, item string, value long")


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """How each source (lang, source, text; further columns are ignored) differs from
    others: lang, source, part, item, value, rank.

    The terms of a language are those in at least ``min_docs`` of its documents.
    A source's share of a term is 1 + floor(10^9 (count + 5) / (all its counts + 5 terms)).
    Part ``pair`` has a row for each other source of the language: the summed
    differences of their shares over all terms.  Part ``term`` has the ``top`` terms that the
    source uses more than the whole language, with the difference of the shares.
    Ranks count from 1 by falling value, ties by item.  Null columns count as empty
    texts; a source without terms is compared like all others.
    """
    ready_for_python(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    by_name = Window.partitionBy("lang").orderBy("source")
    sources = saved(docs.select("lang", "source").distinct()
                    .withColumn("place", F.row_number().over(by_name) - 1), "sources")
    by_term = (term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source")
               .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = saved(by_term.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("found"))
        .where(F.col("docs") >= min_docs).select("lang", "term", "found"), "terms")
    found = kept.select("lang", "term", F.explode("found").alias("f")).select("lang", "term", "f.source", "f.n")
    sizes = sources.join(found.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    # One row for each language: the totals of its sources in their order, then its own.
    listed = sizes.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "source", F.coalesce("n", F.lit(0)).alias("n")))).alias("s"))
    totals = listed.join(terms, "lang").select(
        "lang", F.map_from_entries(F.transform("s", lambda s: F.struct(s.source, s.place))).alias("place_of"),
        F.transform(F.concat(F.transform("s", lambda s: s.n), F.array(F.aggregate("s", F.lit(0).cast("long"), lambda a, s: a + s.n))),
                    lambda n: n + SMOOTHING * F.col("terms")).alias("totals"))
    # Languages differ in size, so each one's terms are dealt over all tasks.
    copies = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ready = kept.withColumn("copy", F.pmod(F.xxhash64("term"), F.lit(copies)).cast("int")).join(
        totals.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))), ["lang", "copy"]).select(
        "lang", "term", "totals", F.transform("found", lambda f: F.col("place_of")[f.source]).alias("places"),
        F.transform("found", lambda f: f.n).alias("counts"))
    compared = saved(compare(ready, top), "compared")
    one = sources.select("lang", F.col("source").alias("name"), F.col("place").alias("source"))
    two = sources.select("lang", F.col("source").alias("other_name"), F.col("place").alias("other"))
    sums = compared.where("part = 'pair'").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    pairs = (one.join(two, "lang").where(F.col("source") != F.col("other")).join(sums, ["lang", "source", "other"], "left")
             .select("lang", F.col("name").alias("source"), F.lit("pair").alias("part"), F.col("other_name").alias("item"),
                     F.coalesce("value", F.lit(0)).alias("value")))
    # Every task returns its first terms: only the first of all get their source's name.
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    special = compared.where("part = 'term'").withColumn("rank", F.row_number().over(first)).where(
        F.col("rank") <= top).join(one, ["lang", "source"]).select(
        "lang", F.col("name").alias("source"), "part", "item", "value")
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (pairs.unionByName(special).withColumn("rank", F.row_number().over(ranked))
            .where((F.col("part") == "pair") | (F.col("rank") <= top)))


def audit_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the word use of every source of ``documents`` differs from others."""
    return audit_sources(table(spark, data_dir, "documents"))
