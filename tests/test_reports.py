"""Reports over logs and orders, chosen reads of the keyed stores, the day's
board and the article queue: against SQL over the tables, and against values
worked out by hand on small rows made up for the test."""

import datetime as dt
import json

import pytest

from ledgerline.operators import cells as C
from ledgerline.operators import docs as K
from ledgerline.operators import logs as L
from ledgerline.operators import orders as O
from ledgerline.plans import keyed, logs
from ledgerline.sources.tables import SCHEMAS, read_table
from ledgerline.sources.text import numbered_lines
from ledgerline.streaming import articles as SA
from ledgerline.streaming import orders as SO
from ledgerline.streaming import runner as R


def _lines(spark, rows):
    at = dt.datetime(2026, 3, 9)
    return spark.createDataFrame([(h, "app.log", n, m, at) for h, n, m in rows], SCHEMAS["log_lines"])


def test_error_alert_needs_more_than_three_deviations(spark):
    # Usual share 1/2 over 100 events; 36 events then allow a share of exactly 3/4.
    def day(host, first, date, events, errors):
        return [(host, first + i, f"{date} 10:00:00 {'ERROR' if i < errors else 'WARN'} ERROR in the text")
                for i in range(events)]
    rows = (day("even", 1, "2026-03-01", 100, 50) + day("even", 200, "2026-03-02", 36, 27)
            + day("over", 1, "2026-03-01", 100, 50) + day("over", 200, "2026-03-02", 36, 28)
            + day("new", 1, "2026-03-01", 5, 5)
            + [("over", 300, "ERROR on a line of its own"), ("over", 301, "2026-02-30 10:00:00 ERROR no such day")])
    lines = _lines(spark, rows)
    got = L.error_alerts(L.daily_error_shares(lines.union(lines))).collect()
    assert [tuple(r) for r in got] == [("over", dt.date(2026, 3, 2), 36, 28, 28 / 36, 0.5)]


def test_exception_is_named_by_first_line_and_first_frame_after_it(spark):
    lines = _lines(spark, [
        ("a", 1, "2026-03-02 10:00:00 ERROR failed"), ("a", 2, "\tat com.x.Early.run(Early.java:1)"),
        ("a", 3, "com.x.BadException: oops"), ("a", 4, "\tat com.x.Job.run(Job.java:2)"),
        ("a", 5, "com.x.OtherError"), ("a", 6, "2026-03-01 10:00:00 ERROR again"), ("a", 7, "com.x.BadException"),
        ("b", 1, "com.x.BadException: before any event"), ("b", 2, "\tat com.x.Job.stop(Job.java:9)"),
        ("b", 3, "2026-03-03 10:00:00 WARN com.x.BadException: not at the start of a line")])
    got = {tuple(r) for r in L.exception_report(L.event_exceptions(L.merge_multiline(lines))).collect()}
    assert got == {("com.x.BadException", "com.x.Job", 2, 2, dt.date(2026, 3, 2), dt.date(2026, 3, 2)),
                   ("com.x.BadException", None, 1, 1, dt.date(2026, 3, 1), dt.date(2026, 3, 1))}


def test_bought_together_counts_each_order_once(spark):
    items = spark.createDataFrame([("1", "a"), ("1", "b"), ("1", "a"), ("2", "a"), ("3", "b"), ("4", "a"), ("4", "b"),
                                   (None, "c"), ("4", None)], "order_id STRING, goods_type STRING")
    got = {tuple(r) for r in O.bought_together(O.baskets(items), 4).collect()}
    assert got == {("a", "b", 2, 0.5, 2 / 3, 8 / 9), ("b", "a", 2, 0.5, 2 / 3, 8 / 9)}


def test_read_columns_of_keys(spark):
    rows = [("t", "1", "info", "age", 1, "30"), ("t", "1", "info", "age", 2, "31"), ("t", "1", "x", "age", 3, "no"),
            ("t", "2", "info", "age", 1, "40")]
    cells = spark.createDataFrame(rows, "table_name STRING, row_key STRING, family STRING, qualifier STRING, "
                                        "ts LONG, value STRING")
    mine = C.for_keys(cells, spark.createDataFrame([("1",), ("1",), ("9",)], "row_key STRING"))
    assert [r.value for r in C.read_columns(mine, [("info", "age")]).collect()] == ["31"]
    assert sorted(r.value for r in C.read_columns(mine, [("info", "age")], n=2).collect()) == ["30", "31"]
    assert C.read_columns(mine).count() == 2


def test_range_bounds(spark):
    people = spark.createDataFrame([("a", 0), ("b", 20), ("c", 7), ("d", None), ("e", -1)], "doc_id STRING, age LONG")
    found = {}
    for r in K.match_ranges(people, "age", keyed.AGE_RANGES).collect():
        found.setdefault(r.range_name, set()).add(r.doc_id)
    assert found == {"from_0": {"a", "b", "c"}, "below_20": {"a", "c", "e"}, "between": {"c"},
                     "unbounded": {"a", "b", "c", "e"}}


def test_day_board_is_kept_over_restarts(spark, tmp_path):
    def land(offset, day, kind, count):
        payload = json.dumps({"order_id": "1", "detal": [{"goodsCount": count, "goodsPrice": 10, "goodsType": kind}]})
        at = dt.datetime(2026, 3, day, 12)
        spark.createDataFrame([("orders", 0, offset, None, payload, at, at)], SCHEMAS["order_messages"]) \
            .write.mode("append").parquet(f"{tmp_path}/order_messages.parquet")
    root = f"{tmp_path}/board"
    land(1, 2, "a", 1)
    SO.live_day_board_job(spark, str(tmp_path), root=root).collect()
    land(2, 1, None, 5)
    land(1, 2, "a", 1)
    land(3, 2, "b", 1)
    got = {tuple(r) for r in SO.live_day_board_job(spark, str(tmp_path), root=root).collect()}
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert got == {(first, 0, None, 5, 50), (second, 0, None, 2, 20), (second, 1, "b", 1, 10), (second, 2, "a", 1, 10)}


def test_live_job_runs_on_any_stream_until_stopped(spark, data_root, tmp_path):
    """Records from another source than the landed table, with a trigger of the caller's."""
    landed = SO.file_records(spark, f"{data_root}/sf0.001").where("topic_partition = 0")
    query = SO.keep_order_totals(landed, f"{tmp_path}/live", available_now=False, processing_time="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    got = R.latest_batch(spark, f"{tmp_path}/live/gmv").first().gmv
    records = read_table(spark, f"{data_root}/sf0.001", "order_messages").where("topic_partition = 0")
    assert got == O.item_amount(O.valid_items(O.explode_order_items(records))).groupBy().sum("amount").first()[0]


def test_lines_of_a_split_file_are_numbered(spark):
    rows = [("f", 0, 5, "a"), ("f", 0, 6, "b"), ("f", 100, 2, "c"), ("g", 0, 7, "d"), ("f", 200, 0, "")]
    read = spark.createDataFrame(rows, "path STRING, block LONG, at LONG, value STRING")
    assert {tuple(r) for r in numbered_lines(read).collect()} == {
        ("f", 1, "a"), ("f", 2, "b"), ("f", 3, "c"), ("f", 4, ""), ("g", 1, "d")}


def test_only_whole_articles_are_queued(spark, tmp_path):
    whole = {"id": "x", "title": "", "author": "b", "describe": "c", "content": "d", "time": "no date", "tags": 1}
    bodies = [{"data": [whole, {**whole, "id": ""}, {**whole, "author": None}, 5]}, {"error": "busy", "data": [whole]},
              {"data": [{**whole, "title": "new"}]}]
    rows = [(i, dt.datetime(2026, 3, 1), json.dumps(b)) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, SCHEMAS["api_responses"]).write.parquet(f"{tmp_path}/api_responses.parquet")
    queue = SA.queue_stored_articles_job(spark, str(tmp_path), root=f"{tmp_path}/out")
    assert {tuple(r) for r in queue.collect()} == {(1, "x", 0, 0), (2, "x", 2, 0)}
    cells = spark.read.parquet(f"{tmp_path}/out/cells").collect()
    assert len(cells) == 5 and {r.value for r in cells if r.qualifier == "title"} == {"new"}
    assert spark.read.parquet(f"{tmp_path}/out/not_stored").count() == 3


def test_lost_lines_across_chunks(spark):
    seen = [("a", n) for n in (3, 4, 9, 9, 10, 11, 35, 36)] + [("b", 1), ("b", 2), ("c", 1), ("c", 40)]
    lines = spark.createDataFrame([("h", f, n) for f, n in seen], "host string, file string, line_no long")
    for chunk in (1, 5, 10, 1000):
        found = sorted(tuple(r)[1:] for r in L.lost_lines(lines, chunk).collect())
        assert found == [("a", 1, 2, 2), ("a", 5, 8, 4), ("a", 12, 34, 23), ("c", 2, 39, 38)]


def test_linked_groups_of_chains_and_stars(spark):
    """A long chain in mixed order, a hub, a pair and records that share nothing."""
    import random

    from ledgerline.operators.linked import linked_groups, star_links
    names = [f"n{i:03}" for i in range(60)]
    random.Random(1).shuffle(names)
    rows = [(name, f"v{i + step}") for i, name in enumerate(names) for step in (0, 1)]
    rows += [(f"hub{i:02}", "hub") for i in range(40)] + [("p", "x"), ("q", "x"), ("q", "x"), ("alone", "y"), ("none", None)]
    values = spark.createDataFrame(rows, "record string, value string")
    found = {r.record: (r.group_id, r.group_size) for r in linked_groups(star_links(values, "record", "value")).collect()}
    assert found == {**{n: ("n000", 60) for n in names}, **{f"hub{i:02}": ("hub00", 40) for i in range(40)},
                     "p": ("p", 2), "q": ("p", 2)}
    assert linked_groups(star_links(values.limit(0), "record", "value")).count() == 0


def test_customer_scores_of_few_and_equal_customers(spark):
    from ledgerline.operators.customers import customer_totals, score_customers
    day = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    orders = spark.createDataFrame([(i, day, user, None, 1, 0, None, day) for i, user in enumerate([7, 7, 7, 8, 9, 9])],
                                   SCHEMAS["user_order"])
    totals = customer_totals(orders)
    assert {r.user_id: tuple(r)[2:] for r in score_customers(totals).collect()} == {
        7: (3, 0, 1, 4, 1), 8: (1, 0, 1, 1, 1), 9: (2, 0, 1, 2, 1)}
    assert score_customers(totals.limit(0)).count() == 0
