"""The audit of sources against a plain count of every term."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ledgerline.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def fold(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def plain_audit(rows: list, min_docs: int, top: int) -> set:
    counts, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = [fold(t) for t in TERM.findall(text)]
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = {t for t, n in held[lang].items() if n >= min_docs}

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // total for t in kept}

        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        each = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pair = [(-sum(abs(each[s][t] - each[o][t]) for t in kept), o.encode()) for o in names if o != s]
            more = [(whole[t] - each[s][t], t.encode()) for t in kept if counts[lang, s][t] and each[s][t] > whole[t]]
            for part, found, limit in (("pair", pair, None), ("term", more, top)):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(sorted(found)[:limit])}
    return out


def test_audit_equals_plain_count(spark):
    rng = random.Random(2)
    letters = ["a", "B", "é", "漢", "z", "Ab", "abcdefgh", "É"]
    words = ["".join(rng.choices(letters, k=rng.choice([1, 1, 2, 3, 5]))) for _ in range(60)]
    words += ["12345678", "abcdefgh", "ABCDEFGH", "abcdefghi", "abcdefghijklmnop", "abcdefghijklmnopq", "x" * 40]
    rows = [(rng.choice(["en", "de", None, ""]), rng.choice(["web", "é", "books", None]),
             rng.choice("  \n-_1").join(rng.choices(words, k=rng.randrange(30)))) for _ in range(150)]
    rows += [("fr", "web", None), ("fr", "none", "?! 42"), ("it", "alone", "uno"), ("en", "web", "web\x00site " * 50_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n int").repartition(3)
    got = divergence.audit_sources(docs, min_docs=4, top=7)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in got.collect()} == plain_audit(rows, 4, 7)
    assert divergence.audit_sources(docs.limit(0)).collect() == []


def test_shares_are_exact_for_large_counts():
    rng = np.random.default_rng(3)
    totals = rng.integers(1, 9 * 10**15, 1000)
    counts = np.minimum(rng.integers(1, 9 * 10**15, 1000), totals)
    expected = [1 + 1_000_000_000 * int(c) // int(t) for c, t in zip(counts, totals)]
    assert divergence.shares(counts, totals).tolist() == expected
