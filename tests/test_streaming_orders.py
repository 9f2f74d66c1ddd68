import os
import shutil

import pyarrow.parquet as pq
import pytest

from ledgerline.streaming import orders as SO
from tests.oracle import assert_same

CASES = [
    (SO.topic_source_job, SO.ORDER_TOPIC_SOURCE_SQL),
    (SO.relay_job, SO.ORDER_TOPIC_RELAY_SQL),
    (SO.order_etl_job, SO.STREAM_ORDER_ETL_SQL),
    (SO.running_gmv_job, SO.RUNNING_GMV_SQL),
    (SO.top_categories_job, SO.TOP_CATEGORIES_SQL),
    (SO.category_window_job, SO.CATEGORY_WINDOW_UNITS_SQL),
    (SO.live_order_analytics_job, SO.LIVE_ORDER_ANALYTICS_SQL),
    (SO.foreach_write_job, SO.FOREACH_WRITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, data_dir, duck_sf, job, sql):
    assert_same(job(spark, data_dir), duck_sf, sql)


def _split_table(src_dir, name, dst_dir, parts, order_by=None):
    """Cut a table into files in arrival order, as they would land."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if order_by:
        table = table.sort_by(order_by)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dst_dir, f"{name}-{i:04d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("job,sql", [
    (SO.live_order_analytics_job, SO.LIVE_ORDER_ANALYTICS_SQL),
    (SO.running_gmv_job, SO.RUNNING_GMV_SQL),
    (SO.top_categories_job, SO.TOP_CATEGORIES_SQL),
    (SO.category_window_job, SO.CATEGORY_WINDOW_UNITS_SQL),
    (SO.order_etl_job, SO.STREAM_ORDER_ETL_SQL),
    (SO.topic_source_job, SO.ORDER_TOPIC_SOURCE_SQL),
    (SO.foreach_write_job, SO.FOREACH_WRITE_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_stream_restart_equals_batch(spark, data_root, tmp_path, job, sql):
    """Several micro-batches, newest records first, a stop and a restart give the
    batch answer."""
    from tests.oracle import duck
    src = os.path.join(data_root, "odd")
    staged, feed = tmp_path / "staged", tmp_path / "feed" / "order_messages.parquet"
    staged.mkdir()
    feed.mkdir(parents=True)
    parts = _split_table(src, "order_messages", str(staged), 4, [("received_at", "descending")])
    root = str(tmp_path / "job")
    for p in parts[:2]:
        shutil.copy(p, feed)
    # The records span a month, newest first.
    delay = {"delay": "40 days"} if job is SO.category_window_job else {}
    job(spark, str(feed.parent), root=root, max_files_per_trigger=1, **delay)
    for p in parts[2:]:
        shutil.copy(p, feed)
    result = job(spark, str(feed.parent), root=root, max_files_per_trigger=1, **delay)
    assert_same(result, duck(src), sql)


def test_arrival_windows_conserve_units(spark, data_dir, duck_sf):
    """Windows of arrival time have no fixed layout, but every unit counts once."""
    got = SO.arrival_category_window_job(spark, data_dir)
    total = got.agg({"units": "sum"}).first()[0]
    expected = duck_sf.execute(
        "SELECT sum(units) FROM (" + SO.CATEGORY_WINDOW_UNITS_SQL + ")").fetchone()[0]
    assert total == expected


def test_long_running_trigger(spark, data_dir, duck_sf, tmp_path):
    """The same query run with a processing-time trigger, stopped once it has
    caught up, stores the same running total."""
    from ledgerline.streaming import runner as R
    query = SO.keep_gmv(SO.file_records(spark, data_dir), str(tmp_path), available_now=False, processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same(R.latest_batch(spark, str(tmp_path / "gmv")), duck_sf, SO.RUNNING_GMV_SQL)


def test_ranges_of_seen_numbers():
    """Against a plain set, with repeats, gaps and any order."""
    import numpy as np

    from ledgerline.streaming.seen import take_new
    rng = np.random.default_rng(5)
    ranges, seen = np.zeros((0, 2), "i8"), set()
    for _ in range(50):
        numbers = rng.integers(0, 300, rng.integers(0, 20))
        new, ranges = take_new(ranges, numbers)
        expected = [i for i, x in enumerate(numbers.tolist()) if x not in seen and x not in numbers[:i].tolist()]
        assert new.tolist() == expected
        seen |= set(numbers.tolist())
        assert [x for first, last in ranges.tolist() for x in range(first, last + 1)] == sorted(seen)
        assert (ranges[1:, 0] > ranges[:-1, 1] + 1).all()


def test_state_of_seen_offsets_stays_small(spark, tmp_path):
    """Twenty batches with repeats of every age leave a handful of state rows."""
    feed = str(tmp_path / "feed" / "order_messages.parquet")
    columns = ["'t' AS topic", "CAST(id % 2 AS INT) AS topic_partition", "id DIV 2 AS msg_offset",
               "CAST(NULL AS STRING) AS msg_key", "'{}' AS payload",
               "TIMESTAMP '2026-03-01 00:00:00' AS produced_at", "TIMESTAMP '2026-03-01 00:00:00' AS received_at"]
    batches = 5
    for n in range(batches):
        rows = spark.range(n * 20_000, (n + 1) * 20_000).union(spark.range(0, n * 20_000, 7))
        rows.selectExpr(*columns).coalesce(1).write.mode("append").parquet(feed)
    records = SO.distinct_records(SO.file_records(spark, str(tmp_path / "feed"), 1))
    from ledgerline.streaming import runner as R
    query = R.run(records, str(tmp_path / "check"), sink=str(tmp_path / "out"))
    out = spark.read.parquet(str(tmp_path / "out"))
    assert out.count() == out.select("topic_partition", "msg_offset").distinct().count() == batches * 20_000
    assert query.lastProgress.stateOperators[0].numRowsTotal == 8
