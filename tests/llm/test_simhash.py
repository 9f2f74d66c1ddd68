"""SimHash groups against all pairs of fingerprints."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import types as T

from ledgerline.llm import simhash


def plain_fingerprint(text: str | None, words: int) -> int:
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = [b" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(codes: dict) -> dict:
    """The smallest key that links of two bits or fewer lead to."""
    group = {k: k for k in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\r\n", "One", "one", "É a", "é a", "x\x1cy z", "a b", "A  B", "a\tb"]
    for _ in range(12):
        base = rng.choices(words, k=400)
        texts.append(" ".join(base))
        for _ in range(5):
            base = list(base)
            base[rng.randrange(400)] = "new"
            texts.append(" ".join(base))
    texts.append("long " * 70_000)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, code string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs.repartition(3), words=3).collect()}
    codes = {i: plain_fingerprint(t, 3) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{c:016x}" for i, c in codes.items()}
    groups = plain_groups(codes)
    assert {i: r.component_id for i, r in got.items()} == groups
    assert len(set(groups.values())) < len(texts) - 8


@pytest.mark.parametrize("limit", [16, 20_000])
def test_large_shards_lose_no_link(spark, limit):
    """Many fingerprints that agree in most bits are cut into small shards."""
    rng = np.random.default_rng(1)
    near = {int(x) for x in rng.integers(0, 1 << 12, 500)} | {int(x) << 52 | 5 for x in rng.integers(0, 1 << 12, 300)}
    far = {int(x) for x in rng.integers(0, 1 << 63, 500)}
    codes = sorted(near | far)
    signed = [(int(np.uint64(c).view("i8")),) for c in codes]
    got = {tuple(sorted((r.a, r.b))) for r in simhash.near_codes(
        spark.createDataFrame(signed, "code long"), limit=limit).collect()}
    expected = {tuple(sorted((a[0], b[0]))) for i, a in enumerate(signed) for k, b in enumerate(signed[:i])
                if (codes[i] ^ codes[k]).bit_count() <= 2}
    assert got == expected


def test_odd_rows(spark):
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(5, "a b"), (5, "a b"), (None, "a b"), (None, "only here"), (7, "")]
    got = sorted(map(tuple, simhash.near_duplicates(spark.createDataFrame(rows, schema)).select("doc_id", "component_id").collect()),
                 key=str)
    assert got == [(5, 5), (5, 5), (7, 7), (None, 5), (None, None)]
