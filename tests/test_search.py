import pytest
import regex
from pyspark.sql import functions as F


_TOKEN = regex.compile(r"\p{Han}|[[\p{L}\p{N}]--\p{Han}]+", flags=regex.V1)
PRE, POST = "<font color='red'>", "</font>"


def _highlight(text, terms):
    if text is None or not terms:
        return text
    out, last = [], 0
    for m in _TOKEN.finditer(text):
        if m.group(0).lower() in terms:
            out.append(text[last:m.start()] + PRE + m.group(0) + POST)
            last = m.end()
    out.append(text[last:])
    return "".join(out)


def test_wildcards_anywhere_in_the_key(spark):
    from ledgerline.operators import search
    postings = spark.createDataFrame(
        [("title", t, i) for t, i in [("spark", "1"), ("park", "2"), ("a", "3"), ("spa", "4"), ("数", "5")]],
        "field string, term string, id string")
    keys = ["spa*", "*ark*", "?park*", "*", "*a", "??*", "s?a*", "数*", "zz*", "spa*", None]
    queries = spark.createDataFrame(list(enumerate(keys)), "query_id long, search_key string")
    found = {}
    for row in search.wildcard(queries, postings, "title").collect():
        found.setdefault(row.query_id, []).append(row.id)
    assert {k: sorted(v) for k, v in found.items()} == {
        0: ["1", "4"], 1: ["1", "2"], 2: ["1"], 3: ["1", "2", "3", "4", "5"], 5: ["1", "2", "4"],
        6: ["1", "4"], 7: ["5"], 9: ["1", "4"]}


def test_scores_leave_out_articles_with_an_empty_field(spark):
    """Two titles of 1 and 3 tokens and one without any: N = 2 and a mean length of 2."""
    from math import log

    from ledgerline.operators import search
    docs = spark.createDataFrame([("1", "spark"), ("2", "a spark b"), ("3", "!!!")], "id string, title string")
    postings = search.build_postings(search.tokenize(docs, ["title"]))
    lengths = search.field_lengths(docs, postings, ["title"])
    stats = search.field_stats(lengths)
    assert [tuple(r) for r in stats.collect()] == [("title", 2, 2.0)]
    terms = spark.createDataFrame([(1, "a")], "query_id long, term string")
    scored = search.field_scores(terms, search.scoring_postings(postings, lengths, search.term_stats(postings)), stats)
    expected = log(1 + 1.5 / 1.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 3 / 2))
    assert [(r.id, round(r.score, 9)) for r in scored.collect()] == [("2", round(expected, 9))]


def test_highlight_marks_equal_tokens_only(spark):
    from pyspark.sql import functions as F

    from ledgerline.operators import search
    rows = spark.createDataFrame([
        ("kız KIZ kiz, kizz\n-kiz", ["kiz"]), ("数据数", ["数"]), ("a\\E.b $1", ["e", "1"]), ("x", None), ("none", ["x"]),
        ("", ["x"]), (None, ["x"])], "text string, terms array<string>")
    got = [r[0] for r in rows.select(search.highlight(F.col("text"), F.col("terms"))).collect()]

    def red(token):
        return PRE + token + POST

    assert got == [f"kız {red('KIZ')} {red('kiz')}, kizz\n-{red('kiz')}", f"{red('数')}据{red('数')}",
                   f"a\\{red('E')}.b ${red('1')}", "x", "none", "", None]


def test_hopeless_hits_are_left_out_of_the_ranking(spark):
    """A common word beside rarer ones, in made-up articles of changing length."""
    import random

    from pyspark.sql import functions as F

    from ledgerline.operators import search
    chance = random.Random(3)
    docs = spark.createDataFrame([
        (f"{i:04}", " ".join(["the"] * chance.randint(1, 4) + chance.choices(["a", "b", "c", "d"], [1, 5, 20, 60], k=chance.randint(0, 9))),
         " ".join(chance.choices(["the", "a", "e"], [50, 1, 9], k=chance.randint(0, 30)))) for i in range(3000)],
        "id string, title string, describe string")
    fields = ["title", "describe"]
    postings = search.build_postings(search.tokenize(docs, fields))
    lengths = search.field_lengths(docs, postings, fields)
    stats = search.field_stats(lengths)
    scoring = search.scoring_postings(postings, lengths, search.term_stats(postings)).persist()
    queries = spark.createDataFrame(list(enumerate(["the", "the a", "b the c", "e d", "a", "none", "none the", "!", None])),
                                    "query_id long, search_key string")
    terms = search.query_terms(queries)
    parts = search.hopeful_parts(terms, scoring, stats, search.score_bounds(scoring, stats, 10)).persist()
    few = parts.groupBy("query_id", "id", "field").agg(F.sum("part").alias("score"))
    every = search.field_scores(terms, scoring, stats, fields)

    def best(scores):
        ranked = search.rank_within(search.best_field(scores), limit=10)
        return sorted((r.query_id, r["rank"], r.id, round(r.score, 5)) for r in ranked.collect())

    assert best(few) == best(every)
    common = parts.where("query_id = 0").count()
    assert 10 <= common < 300 < terms.where("query_id = 0").join(scoring, "term").count() / 10
    scoring.unpersist(), parts.unpersist()


def test_requests_for_the_same_tokens_are_answered_once(spark):
    from ledgerline.operators import search
    asked = [(4, "Spark sql"), (2, "sql, spark"), (3, "sql"), (5, " "), (6, None), (7, "spark SQL spark")]
    queries = spark.createDataFrame(asked, "query_id long, search_key string")
    assert {r.query_id: r.asked_as for r in search.same_tokens(queries).collect()} == {
        2: 2, 4: 2, 7: 2, 3: 3, 5: None, 6: None}
