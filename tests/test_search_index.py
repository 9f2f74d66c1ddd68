import random

from ledgerline.operators import docs as K
from ledgerline.operators.search_index import SearchIndex, parts_to_merge
from ledgerline.sources.tables import SCHEMAS, read_table
from ledgerline.sources.versions import Load, VersionedTables
from ledgerline.streaming import users as U
from tests.oracle import assert_same


def test_parts_to_merge():
    assert parts_to_merge({}) == []
    assert parts_to_merge({1: 5, 2: 5, 3: 5}) == []
    assert parts_to_merge({1: 5, 2: 5, 3: 5, 4: 5}) == [4, 3, 2, 1]
    assert parts_to_merge({1: 100, 4: 5, 5: 5, 6: 5, 9: 5}) == [9, 6, 5, 4]
    assert parts_to_merge({1: 100, 4: 5, 5: 5, 6: 5}) == []


def _postings(index):
    return sorted((r.field, r.term, r.id, r.tf, tuple(r.positions)) for r in index.rows("postings").collect())


def test_changed_deleted_and_merged_documents_leave_a_fresh_index(spark, tmp_path):
    """Random loads, compared after each one with the texts that should be indexed."""
    index = SearchIndex(VersionedTables(spark, str(tmp_path / "index")), ["title"], ["title"])
    rng, texts, merges = random.Random(5), {}, 0
    for _ in range(7):
        changed = {str(i): rng.choice(["a b a", "b", "!!!", None]) for i in rng.sample(range(12), 4)}
        gone = [i for i in rng.sample(sorted(texts), min(len(texts), 2)) if i not in changed]
        load = Load(index.tables)
        index.put(load, spark.createDataFrame(list(changed.items()), "id string, title string"),
                  spark.createDataFrame([(i,) for i in [*changed, *gone]], "id string"))
        load.commit()
        texts = {i: t for i, t in {**texts, **changed}.items() if i not in gone}
        merges += bool(index.merge(at_least=3))
        expected = {"a b a": [("a", 2, (0, 2)), ("b", 1, (1,))], "b": [("b", 1, (0,))]}
        assert _postings(index) == sorted(("title", term, i, tf, at) for i, t in texts.items()
                                          for term, tf, at in expected.get(t, []))
    assert merges >= 2
    assert {r.id: r.title for r in index.rows("documents").collect()} == texts
    assert {r.id: r.dl for r in index.rows("lengths").collect()} == {
        i: {"a b a": 3, "b": 1}.get(t, 0) for i, t in texts.items()}


def test_documents_are_indexed_without_a_shuffle_of_their_tokens(spark, tmp_path, monkeypatch):
    plans, write = {}, Load.write

    def noted(load, table, rows, *args, **kwargs):
        plans[table] = rows._jdf.queryExecution().executedPlan().toString()
        return write(load, table, rows, *args, **kwargs)

    monkeypatch.setattr(Load, "write", noted)
    index = SearchIndex(VersionedTables(spark, str(tmp_path / "index")), ["title"])
    docs = spark.createDataFrame([("1", "a b a")], "id string, title string")
    index.put(Load(index.tables), docs, docs)
    assert "Exchange" not in plans["postings"]


def test_a_load_not_committed_is_not_seen(spark, tmp_path):
    index = SearchIndex(VersionedTables(spark, str(tmp_path / "index")), ["title"])
    for title, commit in (("old", True), ("new", False)):
        load = Load(index.tables)
        docs = spark.createDataFrame([("1", title)], "id string, title string")
        index.put(load, docs, docs)
        if commit:
            load.commit()
    assert [p[1] for p in _postings(index)] == ["old"]


def test_live_user_index_matches_sql(spark, data_dir, duck_sf):
    assert_same(U.live_user_index_job(spark, data_dir), duck_sf, U.LIVE_USER_INDEX_SQL)


def test_order_of_arrival_repeats_and_restarts_change_nothing(spark, data_root, duck_sf, data_dir, tmp_path):
    """Changes arrive shuffled, some twice, and the job stops between two runs."""
    changes = read_table(spark, data_dir, "doc_changes").toPandas().sample(frac=1, random_state=3)
    feed, n = tmp_path / "doc_changes.parquet", len(changes)
    feed.mkdir()

    def land(i):
        some = changes.iloc[max(0, i * n // 6 - 5):(i + 1) * n // 6]
        spark.createDataFrame(some, SCHEMAS["doc_changes"]).coalesce(1).write.mode("append").parquet(str(feed))

    root = str(tmp_path / "index")
    for i in range(3):
        land(i)
    U.live_user_index_job(spark, str(tmp_path), root, 1)
    for i in range(3, 6):
        land(i)
    got = U.live_user_index_job(spark, str(tmp_path), root, 1)
    assert_same(got, duck_sf, U.LIVE_USER_INDEX_SQL)
    whole = read_table(spark, data_dir, "doc_changes")
    assert sorted(U.user_documents(spark, root).collect(), key=str) == sorted(K.replay(whole).collect(), key=str)
    assert (sorted(spark.read.parquet(f"{root}/rejected_updates").collect())
            == sorted(K.rejected_updates(whole).collect()))


def test_rows_by_hand(spark, tmp_path):
    """A late index revives an update, a delete that arrives before it hides nothing newer."""
    feed = tmp_path / "doc_changes.parquet"
    rows = [[(3, "update", "1", '{"city": "Rome Rome"}')], [(2, "delete", "1", None), (9, "delete", "2", None)],
            [(1, "index", "1", '{"name": "Old"}'), (8, "index", "2", '{"name": "Bo"}')],
            [(4, "index", "1", '{"name": "Ann Lee", "tag": null}')]]
    found = []
    for some in rows:
        landed = spark.createDataFrame(some, "change_seq long, action string, doc_id string, body string")
        landed.coalesce(1).write.mode("append").parquet(str(feed))
        got = U.live_user_index_job(spark, str(tmp_path), str(tmp_path / "index")).collect()
        found.append(sorted((r.field, r.term, r.doc_id, r.tf, r.positions) for r in got))
    assert found == [[], [], [], [("name", "ann", "1", 1, [0]), ("name", "lee", "1", 1, [1])]]
    rejected = spark.read.parquet(str(tmp_path / "index" / "rejected_updates")).collect()
    assert [(r.change_seq, r.reason) for r in rejected] == [(3, "deleted")]
