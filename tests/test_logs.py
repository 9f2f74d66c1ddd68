import inspect
import os

import pyarrow.parquet as pq
import pytest

from ledgerline.plans import logs as P
from tests.oracle import assert_same


def test_merge_small_fixture(spark):
    rows = [  # made-up log lines for the test
        ("h", "/f", 1, "orphan line"),
        ("h", "/f", 2, "2026-01-01 10:00:00 INFO started"),
        ("h", "/f", 3, "2026-01-01 10:00:01 ERROR failed"),
        ("h", "/f", 4, "    at a.B.run"),
        ("h", "/f", 4, "    at a.B.run"),
        ("h", "/f", 5, "2026-01-01 10:00:02 ERROR lookup"),
        ("h", "/f", 6, "    at a.USER_INFO.get"),
        ("h", "/f", 7, "2026-01-01T10:00:03 WARN slow"),
        ("h", "/f", 8, ""),
    ]
    df = spark.createDataFrame(rows, "host string, file string, line_no long, message string")
    from ledgerline.operators import logs as L
    merged = sorted(tuple(r) for r in L.merge_multiline(df).collect())
    assert [(r[2], r[3]) for r in merged] == [(1, 1), (2, 1), (3, 2), (5, 2), (7, 2)]
    kept = sorted(r.start_line for r in L.drop_noise(L.merge_multiline(df)).collect())
    assert kept == [1, 3, 7]


def test_merge_with_tiny_chunks(spark, data_dir, duck_sf):
    """Chunks of seven lines: events spanning chunks are stitched exactly."""
    from ledgerline.operators import logs as L
    from ledgerline.sources.tables import read_table
    df = L.merge_multiline(read_table(spark, data_dir, "log_lines"), chunk_lines=7)
    assert_same(df, duck_sf, P.MERGE_MULTILINE_EVENTS_SQL)
