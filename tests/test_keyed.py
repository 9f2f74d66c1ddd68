import pytest

from ledgerline.plans import keyed as P
from tests.oracle import assert_same

CASES = [
    (P.cell_store_hot_rows_job, P.CELL_STORE_HOT_ROWS_SQL),
    (P.rejected_doc_updates_job, P.REJECTED_DOC_UPDATES_SQL),
    (P.apply_cell_puts_job, P.APPLY_CELL_PUTS_SQL),
    (P.delete_rows_job, P.DELETE_ROWS_SQL),
    (P.delete_latest_cells_job, P.DELETE_LATEST_CELLS_SQL),
    (P.retain_versions_job, P.RETAIN_VERSIONS_SQL),
    (P.cell_store_replay_job, P.CELL_STORE_REPLAY_SQL),
    (P.cell_store_in_parts_job, P.CELL_STORE_REPLAY_SQL),
    (P.latest_cells_job, P.LATEST_CELLS_SQL),
    (P.cells_to_rows_job, P.CELLS_TO_ROWS_SQL),
    (P.cell_history_job, P.CELL_HISTORY_SQL),
    (P.keyed_table_round_trip_job, P.KEYED_TABLE_ROUND_TRIP_SQL),
    (P.orders_join_profile_job, P.ORDERS_JOIN_PROFILE_SQL),
    (P.kv_latest_values_job, P.KV_LATEST_VALUES_SQL),
    (P.upsert_docs_job, P.UPSERT_DOCS_SQL),
    (P.patch_docs_job, P.PATCH_DOCS_SQL),
    (P.delete_docs_job, P.DELETE_DOCS_SQL),
    (P.apply_doc_changes_job, P.APPLY_DOC_CHANGES_SQL),
    (P.get_docs_job, P.GET_DOCS_SQL),
    (P.match_all_users_job, P.MATCH_ALL_USERS_SQL),
    (P.match_number_age_job, P.MATCH_NUMBER_AGE_SQL),
    (P.match_range_age_job, P.MATCH_RANGE_AGE_SQL),
    (P.match_keyword_name_job, P.MATCH_KEYWORD_NAME_SQL),
    (P.sort_user_hits_job, P.SORT_USER_HITS_SQL),
    (P.sql_oldest_users_job, P.SQL_OLDEST_USERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, duck_sf, job, sql):
    assert_same(job(spark, data_dir), duck_sf, sql)


def test_rejected_updates_with_tiny_chunks(spark, data_dir, duck_sf):
    """Chunks of three sequence numbers: the carry across chunks decides."""
    from ledgerline.operators import docs as K
    from ledgerline.sources.tables import read_table
    df = K.rejected_updates(read_table(spark, data_dir, "doc_changes"), chunk_seqs=3)
    assert_same(df.select("change_seq", "doc_id", "reason"), duck_sf, P.REJECTED_DOC_UPDATES_SQL)


def test_row_delete_spares_versions_without_a_time(spark):
    """A row delete removes versions up to its ts; one without a ts stays."""
    from ledgerline.operators import cells
    columns = ("mutation_seq long, table_name string, row_key string, family string, qualifier string, "
               "ts long, kind string, value string")
    log = spark.createDataFrame([
        (1, "t", "r", "f", "a", 5, "put", "old"),
        (2, "t", "r", "f", "b", 9, "put", "new"),
        (3, "t", "r", "f", "c", None, "put", "timeless"),
        (4, "t", "r", None, None, 5, "delete_row", None),
    ], columns)
    left = cells.apply_row_deletes(cells.apply_puts(log), log)
    assert sorted(r.value for r in left.collect()) == ["new", "timeless"]


def test_column_deletes_follow_the_log(spark):
    """A delete without a ts removes the newest version left at its place in
    the log; one with a ts removes that version alone."""
    from ledgerline.operators import cells
    columns = ("mutation_seq long, table_name string, row_key string, family string, qualifier string, "
               "ts long, kind string, value string")
    puts = [(i, "t", "r", "f", "a", ts, "put", f"v{ts}") for i, ts in enumerate([1, 2, 3, 4, None])]
    log = spark.createDataFrame(puts + [
        (10, "t", "r", "f", "a", 4, "delete_latest", None),
        (11, "t", "r", "f", "a", None, "delete_latest", None),
        (12, "t", "r", "f", "a", 9, "delete_latest", None),
        (13, "t", "r", "f", "b", None, "delete_latest", None),
    ], columns)
    left = cells.apply_column_deletes(cells.apply_puts(log), log)
    assert sorted(r.value for r in left.collect()) == ["v1", "v2", "vNone"]
    assert "InPandas" not in left._jdf.queryExecution().toString()


def test_log_in_ten_parts_equals_the_whole(spark, tmp_path):
    """Random mutations of a few cells; a part touches only its own buckets, and a
    load that isn't finished changes nothing."""
    import random

    from pyspark.sql import functions as F

    from ledgerline.operators import cells
    from ledgerline.sources.tables import SCHEMAS
    from ledgerline.sources.versions import PART, Load, VersionedTables
    rng = random.Random(3)
    rows = []
    for seq in range(600):
        kind = rng.choice(["put"] * 6 + ["delete_latest", "delete_latest", "delete_row"])
        cell = (None, None) if kind == "delete_row" else ("f", rng.choice("ab"))
        ts = rng.choice([None, *range(8)]) if kind == "delete_latest" else rng.randrange(4 if kind == "delete_row" else 8)
        rows.append((seq, "t", f"r{rng.randrange(12)}", *cell, ts, kind, f"v{seq}" if kind == "put" else None))
    log = spark.createDataFrame(rows, SCHEMAS["cell_mutations"])
    families = spark.createDataFrame([("t", "f", 3)], "table_name string, family string, max_versions int")
    store = VersionedTables(spark, str(tmp_path / "store"))
    for i in range(10):
        cells.apply_to_store(store, log.where(F.col("mutation_seq").between(i * 60, i * 60 + 59)), families, buckets=8)
    expected = sorted(map(tuple, cells.replay(log, families).collect()))
    assert len(expected) > 20
    assert sorted(map(tuple, cells.stored_cells(store).collect())) == expected

    before = store.folders()
    cells.apply_to_store(store, log.where("mutation_seq = 5"), families, buckets=8)
    assert len({part for (_, part), folder in store.folders().items() if folder != before[_, part]}) == 1
    Load(store).write("cells", cells.stored_cells(store).limit(1).withColumn(PART, F.lit("0")), ["0"])
    assert sorted(map(tuple, cells.stored_cells(store).collect())) == expected
