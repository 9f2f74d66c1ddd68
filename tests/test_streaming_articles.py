import os

import pyarrow.parquet as pq
import pytest

from ledgerline.streaming import articles as SA
from tests.oracle import assert_same, duck

CASES = [
    (SA.index_queued_articles_job, SA.INDEX_QUEUED_ARTICLES_SQL),
    (SA.article_ingest_job, SA.ARTICLE_INGEST_JOB_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, duck_sf, job, sql):
    assert_same(job(spark, data_dir), duck_sf, sql)


def test_queue_in_batches_and_rerun(spark, data_root, tmp_path):
    """The queue drained over several batches, then run again: same index."""
    src = os.path.join(data_root, "sf0.01")
    feed = tmp_path / "feed"
    landed = feed / "index_queue.parquet"
    landed.mkdir(parents=True)
    for name in ("api_responses",):
        pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")), str(feed / f"{name}.parquet"))
    queue = pq.read_table(os.path.join(src, "index_queue.parquet")).sort_by("push_seq")
    n = queue.num_rows
    for i in range(3):
        pq.write_table(queue.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3),
                       str(landed / f"part-{i:04d}.parquet"))
    root = str(tmp_path / "idx")
    first = SA.index_queued_articles_job(spark, str(feed), root=root, max_files_per_trigger=1)
    assert_same(first, duck(src), SA.INDEX_QUEUED_ARTICLES_SQL)
    again = SA.index_queued_articles_job(spark, str(feed), root=root, max_files_per_trigger=1)
    assert_same(again, duck(src), SA.INDEX_QUEUED_ARTICLES_SQL)


def test_indexing_again_leaves_no_old_posting(spark, tmp_path):
    """An article whose new text has no token, and one that isn't stored."""
    from ledgerline.sources.tables import SCHEMAS
    queue = str(tmp_path / "queue")

    def push(n, title):
        spark.createDataFrame([(n, "1", None), (n, "absent", None)], SCHEMAS["index_queue"]).coalesce(1).write.mode("append").parquet(queue)
        stored = spark.createDataFrame([("1", title, "me", "", "", "now")],
                                       "id string, title string, author string, describe string, content string, time string")
        pushes = spark.readStream.schema(SCHEMAS["index_queue"]).parquet(queue)
        queued = SA.queue_stored(pushes, stored, str(tmp_path / "ingest"))
        SA.index_queue_job(spark, queued, stored, str(tmp_path / "index"))
        return [r.term for r in SA.indexed_postings(spark, str(tmp_path / "index")).collect()]

    assert push(1, "Blue") == ["blue"]
    assert push(2, "!!!") == []
    assert [r.article_id for r in spark.read.parquet(str(tmp_path / "ingest" / "not_queued")).collect()] == ["absent", "absent"]
    assert {r.article_id for r in spark.read.parquet(str(tmp_path / "ingest" / "queue")).collect()} == {"1"}


def test_ingest_checks_each_response_once(spark, data_root, monkeypatch):
    calls, check = [], SA.A.checked_elements
    monkeypatch.setattr(SA.A, "checked_elements", lambda responses: calls.append(1) or check(responses))
    assert SA.article_ingest_job(spark, f"{data_root}/sf0.001").count() and len(calls) == 1
