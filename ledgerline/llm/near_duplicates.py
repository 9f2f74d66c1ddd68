"""Near-duplicate documents: SuperMinHash signatures, banding, exact checks on
whole shingle sets, and grouping of linked documents.

Documents with equal shingle sets are one node, so exact copies cost nothing
further.  Nodes that share a band of their signature form a bucket.  Every member
is checked against the bucket's first node, which joins most groups with one check
for each member, however large the bucket.  Buckets that still hold several groups
are then checked between those groups, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import saved, ready_for_python, table

#: Two documents are linked if their sets have at least this percentage in common.
MIN_PERCENT = 80
SHINGLE_WORDS = 5
#: A pair at 85 % misses all 24 bands of 5 values in one of a million cases, a pair
#: at 80 % in one of 14,000.
BANDS, ROWS = 24, 5
#: Nodes of a bucket that one task compares with as many others.
BLOCK = 1_000
#: Words whose hash a task remembers before it starts afresh.
REMEMBERED = 500_000

_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str, words: int, hashes: WordHashes) -> np.ndarray:
    """The sorted hashes of the different shingles of a text.  A-Z is lower-cased;
    words are runs of anything but ASCII white space; a text with fewer words than
    a shingle is one shingle."""
    found = text.encode().lower().split()
    if not found:
        return np.zeros(0, "u8")
    w = np.fromiter(map(hashes.__getitem__, found), "u8", len(found))
    if len(w) < words:
        return np.array([xxhash.xxh3_64_intdigest(w.tobytes())], "u8")
    total = w[:len(w) - words + 1].copy()
    for k in range(1, words):
        total = mix(total + _GAMMA) + w[k:len(w) - words + 1 + k]
    return np.unique(mix(total))


def super_min_hash(elements: np.ndarray, size: int) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit hashes.

    In step j each element offers rank j (and a random fraction) to the j-th place
    of its own random permutation.  Once every place has a rank, later steps can't
    lower any, so large sets are done after a step or two."""
    signature = np.full(size, np.iinfo("u8").max, "u8")
    rows, places = np.arange(len(elements)), None
    for j in range(size):
        random = mix(elements + np.uint64(j + 1) * _GAMMA)
        pick = j + (mix(random) >> np.uint64(32)).astype("i8") % (size - j)
        if j == 0:
            place = pick
        else:
            if places is None:
                places = np.tile(np.arange(size, dtype="i4"), (len(elements), 1))
                places[rows, first], places[rows, 0] = 0, first
            place = places[rows, pick]
            places[rows, pick] = places[:, j]
        np.minimum.at(signature, place, (random >> np.uint64(8)) | np.uint64(j << 56))
        if j == 0:
            first = pick
        if signature.max() < np.uint64((j + 1) << 56):
            break
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature."""
    bands = signature.reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype="u8")
    for k in range(ROWS):
        key = mix(key + _GAMMA) + bands[:, k]
    return mix(key).view("i8")


def similar(common: np.ndarray, a: np.ndarray, b: np.ndarray, min_percent: int) -> np.ndarray:
    return 100 * common >= min_percent * (a + b - common)


def describe(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, node (a digest of the set, null if empty), bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, nodes, bands = [], [], []
            for text in batch.column("text").to_pylist():
                found = shingles(text or "", words, hashes)
                sizes.append(len(found))
                nodes.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                bands.append(band_keys(super_min_hash(found, BANDS * ROWS)) if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, node binary, bands array<long>")


def shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """node and set (sorted hashes as bytes) of rows (node, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = [(node, found) for node, text in zip(batch.column("node").to_pylist(), batch.column("text").to_pylist())
                    # Of several texts under one doc_id, only the node's own counts.
                    if blake2b(found := shingles(text or "", words, hashes).tobytes(), digest_size=16).digest() == node]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)], ["node", "set"])

    return texts.select("node", "text").mapInArrow(run, "node binary, set binary").dropDuplicates(["node"])


def confirm(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_buffer(), "u8"), np.frombuffer(y.as_buffer(), "u8")
                common = len(x) + len(y) - len(np.unique(np.concatenate((x, y))))
                keep.append(bool(similar(common, len(x), len(y), min_percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b")
            .select("a", "b", "set_a", "set_b").mapInArrow(run, "a binary, b binary"))


def group_linked(links: DataFrame) -> DataFrame:
    """The group of every linked node: node, root (the group's smallest node).

    Union-find over a table: each node points to the smallest node known in its
    group; roots are hooked below smaller neighbours and paths are halved until
    nothing changes.  Each round is saved, and the number of rounds grows with the
    logarithm of the longest chain."""
    links = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .where("a != b").distinct(), "links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")), "roots")
    while True:
        root_of = roots.select(F.col("node").alias("at"), F.col("root").alias("above"))
        # The smallest root among a node's neighbours, offered to the node's own root.
        seen = (both.join(root_of, F.col("b") == F.col("at")).groupBy("a").agg(F.min("above").alias("seen"))
                .join(roots, F.col("a") == F.col("node")).where("seen < root"))
        hooks = seen.groupBy(F.col("root").alias("at")).agg(F.min("seen").alias("hook"))
        hooked = (roots.join(hooks, F.col("node") == F.col("at"), "left")
                  .select("node", F.least("root", "hook").alias("root")))
        hooked = saved(hooked, "roots")
        above = hooked.select(F.col("node").alias("at"), F.col("root").alias("above"))
        after = saved(hooked.join(above, F.col("root") == F.col("at"))
                      .select("node", F.col("above").alias("root")), "roots")
        changed = after.join(roots.withColumnRenamed("root", "before"), "node").where("root != before").limit(1).count()
        roots = after
        if not changed:
            return roots


def link_groups(sets: list[np.ndarray], roots: list[bytes], min_percent: int) -> list[tuple[int, int]]:
    """Links between members of different groups, enough to join every two groups
    that have a similar pair.  Each member outside the largest group is counted
    against all others at once, through the list of sets that hold a shingle."""
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    sizes = np.array([len(x) for x in sets])
    _, group = np.unique(np.array(roots, "S16").view("V16"), return_inverse=True)
    largest, links = np.bincount(group).argmax(), []
    for i in np.flatnonzero(group != largest):
        start = np.searchsorted(elements, sets[i], "left")
        counts = np.searchsorted(elements, sets[i], "right") - start
        at = np.repeat(start - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(owner[at], minlength=len(sets))
        for k in np.flatnonzero(similar(common, sizes[i], sizes, min_percent)):
            if group[k] != group[i]:
                links.append((int(i), int(k)))
                group[group == group[i]] = group[k]
    return links


def link_rest(shared: DataFrame, roots: DataFrame, sets: DataFrame, min_percent: int, block: int) -> DataFrame:
    """Links (a, b) between different groups that meet in a bucket.

    ``shared`` has key, n (nodes in the bucket) and node.  Large buckets are cut
    into blocks, and every two blocks meet in one task."""
    members = (shared.where("n > 2").join(roots, "node", "left")
               .select("key", "n", "node", F.coalesce("root", "node").alias("root")))
    mixed = members.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y").select("key")
    blocks = F.ceil(F.col("n") / block).cast("int")
    dealt = (members.join(mixed, "key")
             .withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "root")
             .join(sets, "node"))

    def link(rows: pa.Table) -> pa.Table:
        nodes = rows.column("node").to_pylist()
        found = [np.frombuffer(x, "u8") for x in rows.column("set").to_pylist()]
        links = link_groups(found, rows.column("root").to_pylist(), min_percent)
        return pa.table({"a": pa.array([nodes[i] for i, _ in links], pa.binary()),
                         "b": pa.array([nodes[k] for _, k in links], pa.binary())})

    return dealt.groupBy("key", "i", "j").applyInArrow(link, "a binary, b binary").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                    block: int = BLOCK) -> DataFrame:
    """The group of every row of ``docs`` (doc_id, text; further columns are
    ignored): doc_id, n_shingles, component_id, kept.

    Two documents are linked if their sets of ``words``-word shingles have at least
    ``min_percent`` of all their shingles in common.  component_id is the smallest
    doc_id that links lead to, and only that document is kept.  Documents without
    words are linked with nothing.  Rows without a doc_id are linked with nothing
    and kept; their component_id is null.
    """
    ready_for_python(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = saved(describe(docs, words), "shingled")
    nodes = saved(described.where("node is not null and doc_id is not null").groupBy("node")
                  .agg(F.min(F.struct("doc_id", "bands")).alias("first"), F.count("*").alias("copies"))
                  .select("node", "first.*", "copies"), "nodes")
    members = nodes.select("node", F.explode("bands").alias("key"))
    buckets = members.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = saved(members.join(buckets, "key"), "buckets")
    wanted = shared.select("node").distinct().join(nodes, "node").select("doc_id", "node")
    sets = saved(shingle_sets(docs.join(wanted, "doc_id"), words), "shingle-sets")
    pairs = shared.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    roots = group_linked(confirm(pairs, sets, min_percent))
    rest = link_rest(shared, roots, sets, min_percent, block)
    roots = group_linked(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(rest))
    # Most documents have neither copies nor links and need no group.
    grouped = (nodes.join(roots, "node", "left").where("copies > 1 or root is not null")
               .select("node", "doc_id", F.coalesce("root", "node").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = grouped.join(smallest, "root").select("node", "component_id")
    return (described.join(component, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 3-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), words=3, min_percent=85)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, all columns kept; of repeated
    rows one stays."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)
