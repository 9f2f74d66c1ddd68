"""Searches answered in blocks of articles: same hits, and no shuffle of them."""

import random

import pyarrow as pa
import pytest

from ledgerline.operators import search as S


def test_phrases_repeat_terms_and_stay_inside_an_article(spark):
    docs = spark.createDataFrame([("1", "a b a b a"), ("2", "b a"), ("3", "a")], "id string, content string")
    postings = S.build_postings(S.tokenize(docs, ["content"]))
    queries = spark.createDataFrame(list(enumerate(["a b a", "b a", "a", "a a", "b z"])), "query_id long, search_key string")
    found = S.phrase(S.query_positions(queries), postings, S.term_stats(postings), "content")
    assert {tuple(r) for r in found.collect()} == {
        (0, "1", 2), (1, "1", 2), (1, "2", 1), (2, "1", 3), (2, "2", 1), (2, "3", 1)}


def test_tokens_of_documents_are_grouped_without_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(S, "DOCUMENTS_AT_ONCE", 2)
    docs = spark.createDataFrame([("1", "a b A 汆卑 a", "b x"), ("2", None, ""), ("3", "b", "b b"), ("4", "!", None), ("5", "", "q")],
                                 "id string, title string, describe string")
    fields = ["title", "describe"]
    postings, plain = S.document_postings(docs, fields), S.build_postings(S.tokenize(docs, fields))
    expected = plain.join(S.field_lengths(docs, plain, fields), ["id", "field"]).select("field", "term", "id", "tf", "positions", "dl")
    assert sorted(postings.drop("first_field").collect()) == sorted(expected.collect())
    assert sorted(S.term_articles(postings).collect()) == sorted(S.term_articles(plain).collect())
    assert "Exchange" not in postings._jdf.queryExecution().executedPlan().toString()
    counted = S.term_articles(postings)._jdf.queryExecution().executedPlan().toString()
    assert counted.count("Exchange") == 1
