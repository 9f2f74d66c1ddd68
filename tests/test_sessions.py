"""Buyer sessions: against SQL over the tables, and on small made-up order streams."""

import datetime as dt
import json

import pytest

from ledgerline.sources.tables import SCHEMAS
from ledgerline.streaming import sessions as L
from ledgerline.streaming.orders import file_records
from tests.oracle import assert_same

START = dt.datetime(2026, 3, 1, 23, 0, tzinfo=dt.timezone.utc)


def test_matches_sql(spark, data_dir, duck_sf):
    assert_same(L.live_buyer_sessions_job(spark, data_dir), duck_sf, L.LIVE_BUYER_SESSIONS_SQL)


def _land(spark, folder, offset, orders):
    """Add a file of (user, order, minutes after the start) records to the topic."""
    rows = [("orders", 0, offset + i, None, payload if isinstance(payload := order[0], str) else json.dumps(
        {"user_id": order[0], "order_id": order[1]}), START + dt.timedelta(minutes=order[2]), START)
        for i, order in enumerate(orders)]
    spark.createDataFrame(rows, SCHEMAS["order_messages"]).coalesce(1).write.mode("append").parquet(f"{folder}/order_messages.parquet")


def _found(spark, root):
    return sorted((r.user_id, r.session_start.astimezone(dt.timezone.utc), r.orders, (r.session_end - r.session_start).seconds // 60)
                  for r in L.current_sessions(spark, root).collect())


def _session(user, minute, orders, length):
    return user, START + dt.timedelta(minutes=minute), orders, length


def test_sessions_across_batches_and_restarts(spark, tmp_path):
    """A late order joins two sessions over midnight; a redelivery changes nothing."""
    data, root = str(tmp_path / "data"), str(tmp_path / "live")
    hour = dt.timedelta(hours=1)
    _land(spark, data, 0, [(7, "a", 40), (7, "b", 90), (8, "a", 0), (8, "b", 30), (8, "c", 61), ("[1]", None, 0),
                           ('{"user_id": "x", "order_id": 1}', None, 0), ('{"user_id": 7}', None, 0)])
    L.keep_sessions(file_records(spark, data), root, delay=hour)
    assert _found(spark, root) == [_session(7, 40, 1, 0), _session(7, 90, 1, 0), _session(8, 0, 2, 30), _session(8, 61, 1, 0)]
    assert sorted(r.reason for r in spark.read.parquet(f"{root}/rejects").collect()) == ["bad_json", "bad_user_id", "no_order_id"]
    _land(spark, data, 10, [(7, "late", 65), (7, "b", 95), (9, "z", 400)])
    L.keep_sessions(file_records(spark, data), root, delay=hour)
    expected = [_session(7, 40, 3, 50), _session(8, 0, 2, 30), _session(8, 61, 1, 0), _session(9, 400, 1, 0)]
    assert _found(spark, root) == expected
    kept = L.VersionedTables(spark, f"{root}/tables").read("orders", L.S.ORDER_SCHEMA)
    assert [r.user_id for r in kept.collect()] == [9]
    _land(spark, data, 20, [(7, "too late", 100), (9, "y", 410)])
    with pytest.raises(Exception, match="longer delay"):
        L.keep_sessions(file_records(spark, data), root, delay=hour)
    assert _found(spark, root) == expected
    L.keep_sessions(file_records(spark, data), root, delay=hour, drop_late=True)
    assert _found(spark, root) == expected[:-1] + [_session(9, 400, 2, 10)]
