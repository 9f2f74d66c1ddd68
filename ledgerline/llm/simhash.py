"""Near-duplicate documents by SimHash: fingerprints, BK-trees over shards of them,
and grouping of linked documents.

Two fingerprints that differ in at most ``radius`` bits agree wholly in one of
``radius + 1`` parts, so each fingerprint is searched only in the shards that hold
its own parts.  A shard that is still too large is cut by parts of the remaining bits,
until at most :data:`SHARD` fingerprints are left; no link is lost by it.  Each shard has
a BK-tree: a node's children are keyed by their number of differing bits, and a search
follows only keys within the radius of its own distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import ready_for_python, saved, table
from ledgerline.llm.near_duplicates import group_linked

SHINGLE_WORDS = 5
#: Fingerprints that differ in at most this many bits are linked.
RADIUS = 2
#: Fingerprints in one tree at most.
SHARD = 20_000
#: Fingerprints whose trees one task builds and searches together.
TOGETHER = 200_000
SEED = 42


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half the hashes of the
    text's shingles, repeats included.  A-Z is lower-cased; words are runs of
    anything but ASCII white space; a text with fewer words than a shingle is one
    shingle, and a text without words has fingerprint 0."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), "i8", len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(found) - words + 1, 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in zip(
        starts[:last].tolist(), ends[min(words, len(found)) - 1:].tolist())), "u8", last)
    set_in = np.zeros(64, "i8")
    for at in range(0, last, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].astype(">u8").view("u1").reshape(-1, 8), axis=1)
        set_in += bits.sum(axis=0, dtype="i8")
    return int.from_bytes(np.packbits(2 * set_in > last).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and code (the fingerprint's bits as a signed integer) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(text or b"", words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(codes, "u8").view("i8"))], ["doc_id", "code"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, code long")


class Forest:
    """One BK-tree for each shard of a list of fingerprints, built level by level.

    ``codes`` are sorted by ``shard``.  The first fingerprint of a shard is its
    root; of the fingerprints that reach a node over the same distance, the first
    becomes the child and the others go on below it."""

    def __init__(self, codes: np.ndarray, shard: np.ndarray):
        self.codes = codes
        first = np.flatnonzero(np.concatenate(([True], shard[1:] != shard[:-1])))
        self.root = first[np.cumsum(np.isin(np.arange(len(codes)), first)) - 1]
        parents, edges, children = [], [], []
        waiting = np.setdiff1d(np.arange(len(codes)), first)
        node = self.root[waiting]
        while len(waiting):
            edge = np.bitwise_count(codes[waiting] ^ codes[node]).astype("i8")
            order = np.lexsort((waiting, edge, node))
            waiting, node, edge = waiting[order], node[order], edge[order]
            new = np.concatenate(([True], (node[1:] != node[:-1]) | (edge[1:] != edge[:-1])))
            child = waiting[new]
            parents.append(node[new])
            edges.append(edge[new])
            children.append(child)
            waiting, node = waiting[~new], child[np.cumsum(new) - 1][~new]
        parent, edge, child = (np.concatenate(x) if x else np.zeros(0, "i8") for x in (parents, edges, children))
        place = parent * 65 + edge
        order = np.argsort(place)
        self.place, self.child = place[order], child[order]

    def links(self, radius: int, at_once: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions in one shard whose fingerprints are within the radius."""
        for start in range(0, len(self.codes), at_once):
            query = np.arange(start, min(start + at_once, len(self.codes)))
            node = self.root[query]
            while len(query):
                distance = np.bitwise_count(self.codes[query] ^ self.codes[node]).astype("i8")
                near = (distance <= radius) & (query < node)
                yield query[near], node[near]
                low = np.searchsorted(self.place, node * 65 + np.maximum(distance - radius, 0), "left")
                high = np.searchsorted(self.place, node * 65 + np.minimum(distance + radius, 64), "right")
                many = high - low
                query = np.repeat(query, many)
                node = self.child[np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)]


def parts(free: int, radius: int) -> list[int]:
    """``radius + 1`` masks that share out the bits of ``free``."""
    bits = [1 << i for i in range(64) if free >> i & 1]
    return [sum(bits[i::radius + 1]) for i in range(radius + 1)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def shards(codes: DataFrame, radius: int, limit: int) -> DataFrame:
    """mask, value (the bits under it) and code, for all shards of two or more codes.

    Shards of over ``limit`` codes are cut by further bits.  Codes are all
    different, so a shard whose mask leaves few bits free is small.  ``limit`` is 16 at least."""
    done = None
    masks = {0: parts((1 << 64) - 1, radius)}
    todo = codes.select(F.lit(0).cast("long").alias("mask"), "code")
    while True:
        finer = F.create_map(*[F.lit(x) for mask, cut in masks.items() for x in (signed(mask), [signed(mask | m) for m in cut])])
        keyed = todo.select(F.explode(finer[F.col("mask")]).alias("mask"), "code").select(
            "mask", F.col("mask").bitwiseAND(F.col("code")).alias("value"), "code")
        sizes = keyed.groupBy("mask", "value").agg(F.count("*").alias("n")).where("n > 1")
        found = saved(keyed.join(sizes, ["mask", "value"]), "shards")
        small = found.where(F.col("n") <= limit).drop("n")
        done = small if done is None else done.unionByName(small)
        todo = found.where(F.col("n") > limit)
        if todo.isEmpty():
            return done
        masks = {mask | m: parts(~(mask | m) & ((1 << 64) - 1), radius) for mask, cut in masks.items() for m in cut}


def near_codes(codes: DataFrame, radius: int = RADIUS, limit: int = SHARD) -> DataFrame:
    """Every two different codes (a, b) that differ in at most ``radius`` bits."""
    keyed = shards(codes, radius, limit)
    tasks = keyed.count() // TOGETHER + 1

    def search(rows: pa.Table) -> pa.Table:
        mask, value, code = (rows.column(c).to_numpy() for c in ("mask", "value", "code"))
        order = np.lexsort((code, value, mask))
        mask, value, code = mask[order], value[order], code[order]
        new = np.concatenate(([False], (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])))
        found = list(Forest(code.view("u8"), np.cumsum(new)).links(radius))
        a, b = (np.concatenate([pair[i] for pair in found]) for i in (0, 1))
        return pa.table({"a": code[a], "b": code[b]})

    bucket = F.pmod(F.xxhash64("mask", "value"), F.lit(tasks))
    return keyed.groupBy(bucket.alias("bucket")).applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS, limit: int = SHARD) -> DataFrame:
    """The group of every row of ``docs`` (doc_id, text; further columns are ignored):
    doc_id, fingerprint (16 hex digits), component_id.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    component_id is the smallest doc_id that links lead to.  Texts that are null or have no
    words have fingerprint 0 and are linked like all others.  Rows without a doc_id
    get their fingerprint's group; it is null if no row of the group has a doc_id."""
    ready_for_python(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = saved(fingerprints(docs, words), "fingerprints")
    nodes = described.groupBy("code").agg(F.min("doc_id").alias("first"))
    roots = group_linked(near_codes(nodes.select("code"), radius, limit))
    grouped = nodes.join(roots, F.col("code") == F.col("node"), "left").select(
        "code", "first", F.coalesce("root", "code").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    component = grouped.join(smallest, "root").select("code", "component_id")
    return described.join(component, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over 3-word shingles differ in at most two bits."""
    return near_duplicates(table(spark, data_dir, "documents"), words=3)
