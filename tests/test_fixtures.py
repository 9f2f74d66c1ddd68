"""Small hand-built inputs for each operator family, edge cases included.
All rows below are made up for the tests."""

import datetime as dt
import decimal

from pyspark.sql import functions as F
from ledgerline.operators import cells as C
from ledgerline.operators import dataflow as D
from ledgerline.operators import docs as K
from ledgerline.operators import orders as O
from ledgerline.operators import search as S


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "message string")


def test_word_count_stated_example(spark):
    counts = {r.word: r["count"] for r in D.word_count(_lines(spark, ["hello you", "hello me"]), "message")
              .collect()}
    assert counts == {"hello": 2, "you": 1, "me": 1}


def test_word_pairs_not_summed(spark):
    pairs = D.word_pairs(D.words(_lines(spark, ["hello", "you", "hello", "me"]), "message")).collect()
    assert sorted((r.word, r.one) for r in pairs) == [("hello", 1), ("hello", 1), ("me", 1), ("you", 1)]


def test_fold_group_distinct_sort(spark):
    rows = [(150001, "US", "male", 400), (150002, "CN", "female", 200),
            (150003, "CN", "male", 300), (150004, "IN", "female", 100)]
    df = spark.createDataFrame(rows, "uid int, area string, sex string, gold int")
    assert {r.area: r.n for r in D.count_by_key(df, "area").collect()} == {"CN": 2, "IN": 1, "US": 1}
    assert {r.area: r.uids for r in D.list_by_key(df, "area", "uid", "uids").collect()}["CN"] == [150002, 150003]
    assert sorted(r.area for r in D.distinct_values(df, ["area"]).collect()) == ["CN", "IN", "US"]
    ranked = D.ranked_sort(df, [F.col("gold").desc(), F.col("uid")]).orderBy("rank").collect()
    assert [r.uid for r in ranked] == [150001, 150003, 150002, 150004]
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4]


def _orders(spark, payloads):
    rows = [("t", 0, i, None, p, dt.datetime(2026, 3, 1, 0, 0, i), dt.datetime(2026, 3, 1, 0, 0, i))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "topic string, topic_partition int, msg_offset long, msg_key string, "
                                       "payload string, produced_at timestamp, received_at timestamp")


def test_flat_orders_to_lines(spark):
    payloads = ['{"order_id":"o1","price":30,"x":1}', '{"order_id":"o2","price":"12"}',
                '{"order_id":"o3"}', '{"price":12.9}', '{bad', '{"order_id":"o4","price":"abc"}']
    out = O.clean_order_lines(_orders(spark, payloads)).orderBy("msg_offset").collect()
    assert [r.line for r in out] == ["o1,30", "o2,12", "o3,0", "null,12", None, None]
    assert [r.reason for r in out][-2:] == ["bad_json", "bad_price"]


def test_nested_orders_items_gmv_ranking(spark):
    payloads = [
        '{"detal":[{"goodsCount":2,"goodsPrice":100,"goodsType":"book"},'
        '{"goodsCount":0,"goodsPrice":50,"goodsType":"toy"}]}',
        '{"detal":[{"goodsCount":"3","goodsPrice":10,"goodsType":"food"},{"goodsCount":1,"goodsType":"food"}]}',
        '{"detal":[]}',
        '{"detail":[]}',
        '{"detal":[{"goodsCount":"x"}]}',
    ]
    recs = _orders(spark, payloads)
    items = O.explode_order_items(recs)
    assert items.count() == 4
    rejects = {r.msg_offset: r.reason for r in O.order_rejects(recs).collect()}
    assert rejects == {3: "no_items", 4: "bad_number"}
    valid = O.item_amount(O.valid_items(items))
    assert valid.count() == 3
    assert valid.agg(F.sum("amount")).first()[0] == 230
    totals = {r.goods_type: r.units for r in O.category_totals(valid).collect()}
    assert totals == {"food": 4, "book": 2}


def _cells(spark, rows):
    return spark.createDataFrame(rows, "mutation_seq long, table_name string, row_key string, family string, "
                                       "qualifier string, ts long, kind string, value string")


def test_cell_versions(spark):
    puts = [(1, "t", "laowang", "info", "age", 1, "put", "18"), (2, "t", "laowang", "info", "sex", 1, "put", "man"),
            (3, "t", "laowang", "level", "class", 1, "put", "A"), (4, "t", "laowang", "info", "age", 2, "put", "19"),
            (5, "t", "laowang", "info", "age", 3, "put", "20")]
    fams = spark.createDataFrame([("t", "info", 3), ("t", "level", 2)], "table_name string, family string, "
                                                                          "max_versions int")
    m = _cells(spark, puts)
    latest = {(r.qualifier, r.value) for r in C.latest_cells(C.replay(m, fams)).collect()}
    assert latest == {("age", "20"), ("sex", "man"), ("class", "A")}
    hist = C.cell_history(C.replay(m, fams), 3).where("qualifier = 'age'").orderBy("version_rank").collect()
    assert [r.value for r in hist] == ["20", "19", "18"]
    # A column delete without ts removes the newest version, uncovering 19.
    m2 = _cells(spark, puts + [(6, "t", "laowang", "info", "age", None, "delete_latest", None)])
    after = C.latest_cells(C.replay(m2, fams)).where("qualifier = 'age'").first()
    assert after.value == "19"
    # A row delete at time 3 removes every cell of the row.
    m3 = _cells(spark, puts + [(7, "t", "laowang", None, None, 3, "delete_row", None)])
    assert C.replay(m3, fams).count() == 0
    # Order of column deletes matters: newest first, then ts 3 (already gone).
    m4 = _cells(spark, puts + [(8, "t", "laowang", "info", "age", None, "delete_latest", None),
                               (9, "t", "laowang", "info", "age", 3, "delete_latest", None)])
    assert sorted(r.ts for r in C.replay(m4, fams).where("qualifier = 'age'").collect()) == [1, 2]


def _changes(spark, rows):
    return spark.createDataFrame(
        [(i + 1, "user", d, a, b, dt.datetime(2026, 3, 1)) for i, (d, a, b) in enumerate(rows)],
        "change_seq long, index_name string, doc_id string, action string, body string, changed_at timestamp")


def test_document_changes(spark):
    ch = _changes(spark, [
        ("10", "index", '{"name": "jessic", "age": 20}'),
        ("11", "index", '{"name": "tom", "age": "17", "tag": "x"}'),
        ("10", "update", '{"age": 23}'),
        ("11", "update", '{"tag": null}'),
        ("99", "update", '{"age": 1}'),
        ("12", "index", '{"name": "gone"}'),
        ("12", "delete", None),
        ("12", "update", '{"name": "late"}'),
    ])
    docs = {r.doc_id: (r.name, r.age, r.tag) for r in K.replay(ch).collect()}
    assert docs == {"10": ("jessic", 23, None), "11": ("tom", 17, None)}
    rejected = {(r.doc_id, r.reason) for r in K.rejected_updates(ch).collect()}
    assert rejected == {("99", "never_indexed"), ("12", "deleted")}


def _mini_index(spark, rows):
    docs = spark.createDataFrame(rows, "id string, name string")
    postings = S.build_postings(S.tokenize(docs, ["name"]))
    lengths = S.field_lengths(docs, postings, ["name"])
    return docs, postings, lengths, S.field_stats(lengths), S.term_stats(postings)


def test_han_name_searches(spark):
    _, postings, lengths, stats, dictionary = _mini_index(
        spark, [("10", "jessic"), ("11", "tom"), ("12", "刘德华"), ("13", "刘华")])
    q = spark.createDataFrame([(1, "刘德华"), (2, "tom")], "query_id long, search_key string")
    terms = S.query_terms(q)
    scores = S.field_scores(terms, S.scoring_postings(postings, lengths, dictionary), stats, ["name"])
    any_hits = {(r.query_id, r.id) for r in S.any_term(scores, "name").collect()}
    assert any_hits == {(1, "12"), (1, "13"), (2, "11")}
    every = {(r.query_id, r.id) for r in S.every_term(scores, terms, "name").collect()}
    assert every == {(1, "12"), (2, "11")}
    # An unanalysed three-character term matches no single-character token.
    assert {(r.query_id, r.id) for r in S.exact_term(q, postings, "name").collect()} == {(2, "11")}
    phrase = {(r.query_id, r.id) for r in S.phrase(S.query_positions(q), postings, dictionary, "name").collect()}
    assert phrase == {(1, "12"), (2, "11")}
    q2 = spark.createDataFrame([(6, "刘华"), (7, "华刘"), (8, "德 德")], "query_id long, search_key string")
    got = {(r.query_id, r.id, r.occurrences)
           for r in S.phrase(S.query_positions(q2), postings, dictionary, "name").collect()}
    assert got == {(6, "13", 1)}
    wild = spark.createDataFrame([(3, "t*"), (4, "*m"), (5, "?om*")], "query_id long, search_key string")
    assert {(r.query_id, r.id) for r in S.wildcard(wild, postings, "name").collect()} == {(3, "11"), (5, "11")}


def test_highlight_tags(spark):
    df = spark.createDataFrame([("Tom met TOMMY and tom, 刘德华!", ["tom", "德"])], "t string, terms array<string>")
    out = df.select(S.highlight(F.col("t"), F.col("terms")).alias("h")).first().h
    pre, post = S.HIGHLIGHT_PRE, S.HIGHLIGHT_POST
    assert out == f"{pre}Tom{post} met TOMMY and {pre}tom{post}, 刘{pre}德{post}华!"
