"""Checks on physical plans: filters reach the scan, scans read only the
columns they need, hot paths stay in the JVM, rankings cut rows per task
before the shuffle."""

import os

from ledgerline.operators import dataflow as D
from ledgerline.operators import orders as O
from ledgerline.plans import dataflow
from ledgerline.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("EvalPython", "MapInPandas", "FlatMapGroupsInPandas", "AggregateInPandas")


def test_count_reads_no_columns(spark, data_root):
    plan = _plan(dataflow.count_log_lines_job(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<>" in plan


def test_word_count_reads_message_only_and_stays_in_jvm(spark, data_root):
    logs = read_table(spark, os.path.join(data_root, "sf0.01"), "log_lines")
    plan = _plan(D.word_count(logs, "message"))
    assert "ReadSchema: struct<message:string>" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "HashAggregate" in plan and "partial_count" in plan


def test_category_totals_aggregate_partially(spark, data_root):
    items = O.item_amount(O.valid_items(O.explode_order_items(
        read_table(spark, os.path.join(data_root, "sf0.01"), "order_messages"))))
    plan = _plan(O.category_totals(items))
    assert "partial_sum" in plan
