import random

from ledgerline.operators import search as S
from ledgerline.operators.spelling import suggest


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain(tokens, words):
    """Every token against every term."""
    found = []
    for t in {t for t in tokens if t and len(t) >= 3}:
        near = [(_distance(t, w), -n, w.encode(), w) for w, n in words.items()
                if n >= max(1, 10 * words.get(t, 0)) and abs(len(w) - len(t)) <= 2]
        near = sorted(x for x in near if 1 <= x[0] <= (1 if len(t) <= 5 else 2))
        found += [(t, rank, w, d, -n) for rank, (d, n, _, w) in enumerate(near[:3], 1)]
    return sorted(found)


def test_all_near_terms_are_found(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("ab𝒳é", k=rng.randint(1, 9))): rng.choice([1, 5, 40, 400]) for _ in range(700)}
    words["x" * 3000] = 50
    tokens = [*rng.sample(sorted(words), 40), *["".join(rng.choices("ab𝒳é", k=n)) for n in range(10) for _ in range(6)],
              "x" * 2999, "x" * 2999, None]
    got = suggest(spark.createDataFrame([(t,) for t in tokens], "token string"),
                  spark.createDataFrame(list(words.items()), "term string, articles long"))
    expected = _plain(tokens, words)
    assert len(expected) > 60
    assert sorted(map(tuple, got.collect())) == expected
