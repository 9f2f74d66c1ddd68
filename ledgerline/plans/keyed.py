"""Keyed and versioned record jobs: the wide-column cell store, the user
document index and the key-value store, each rebuilt from its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import cells as C
from ledgerline.operators import dataflow as D
from ledgerline.operators import docs as K
from ledgerline.operators.linked import linked_groups, star_links
from ledgerline.session import run_folder, run_id
from ledgerline.sources.tables import read_table
from ledgerline.sources.versions import VersionedTables

#: Versions per cell returned by the history job.
HISTORY_VERSIONS = 2
#: Buckets of the keyed table written by the round trip.
KEYED_TABLE_BUCKETS = 5


def _mutations(spark, data_dir):
    return read_table(spark, data_dir, "cell_mutations")


def _families(spark, data_dir):
    return read_table(spark, data_dir, "column_families")


def _changes(spark, data_dir):
    return read_table(spark, data_dir, "doc_changes")


def _snapshot(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot folder and read it back, so
    the result never overwrites what is being read and its lineage is cut."""
    path = f"{run_folder(spark, name)}/snapshot"
    df.write.parquet(path)
    return spark.read.parquet(path)


# --- wide-column cells -------------------------------------------------------

def apply_cell_puts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell versions from the put mutations alone."""
    return C.apply_puts(_mutations(spark, data_dir))


def delete_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put versions minus those removed by row deletes."""
    m = _mutations(spark, data_dir)
    return C.apply_row_deletes(C.apply_puts(m), m).select(*C.VERSION, "value")


def delete_latest_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put versions minus those removed by column deletes, in log order."""
    m = _mutations(spark, data_dir)
    return C.apply_column_deletes(C.apply_puts(m), m).select(*C.VERSION, "value")


def retain_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put versions cut to the number of versions each family keeps."""
    m = _mutations(spark, data_dir)
    return C.apply_retention(C.apply_puts(m), _families(spark, data_dir)).select(*C.VERSION, "value")


def _replayed(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.replay(_mutations(spark, data_dir), _families(spark, data_dir),
                    scratch=run_folder(spark, "cell-replay"))


def cell_store_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visible version after the whole log, written as a new snapshot."""
    return _snapshot(spark, _replayed(spark, data_dir), "cells")


def cell_store_in_parts_job(spark: SparkSession, data_dir: str, parts: int = 3,
                            buckets: int = 16) -> DataFrame:
    """Every visible version after the log has come in ``parts`` parts, each merged into
    the stored table."""
    log, families = _mutations(spark, data_dir), _families(spark, data_dir)
    store = VersionedTables(spark, f"{run_folder(spark, 'cell-store')}/tables")
    ends = log.agg(F.percentile_approx("mutation_seq", [(i + 1) / parts for i in range(parts)])).first()[0] or []
    for after, end in zip([None, *ends], ends):
        part = log.where(F.col("mutation_seq") <= end)
        C.apply_to_store(store, part if after is None else part.where(F.col("mutation_seq") > after), families, buckets)
    return C.stored_cells(store)


def linked_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that share or once shared a mail address, so that one person isn't counted
    or rewarded twice."""
    mails = _replayed(spark, data_dir).where("table_name = 'user_profile' AND family = 'info' AND qualifier = 'mail'")
    address = F.nullif(F.lower(F.regexp_replace("value", r"^[ \t\r\n]+|[ \t\r\n]+$", "")), F.lit(""))
    groups = linked_groups(star_links(mails.select("row_key", address.alias("address")), "row_key", "address"))
    return groups.withColumnRenamed("record", "row_key")


def latest_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest value of every column of every row."""
    return C.latest_cells(_replayed(spark, data_dir))


def cells_to_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored row as a map from qualifier to newest value."""
    return C.cells_to_rows(C.latest_cells(_replayed(spark, data_dir)))


def cell_history_job(spark: SparkSession, data_dir: str, n: int = HISTORY_VERSIONS) -> DataFrame:
    """The newest ``n`` versions of every cell."""
    return C.cell_history(_replayed(spark, data_dir), n)


def cell_store_hot_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutations per row key and their share of the whole log, to see how
    skewed the store is (the hottest row first when sorted by share)."""
    m = _mutations(spark, data_dir)
    total = m.agg(F.count(F.lit(1))).first()[0] or 1
    per_row = m.groupBy("table_name", "row_key").agg(F.count(F.lit(1)).alias("mutations"))
    return per_row.withColumn("share", F.round(F.col("mutations") / F.lit(total), 6))


def keyed_table_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a catalog table bucketed by row key, fill it with the newest
    cells, read it back, keep a copy of what was read and drop the table."""
    root = run_folder(spark, "keyed")
    table = f"keyed_cells_{run_id()}"
    latest = C.latest_cells(_replayed(spark, data_dir))
    (latest.write.bucketBy(KEYED_TABLE_BUCKETS, "row_key").sortBy("row_key")
     .option("path", f"{root}/table").saveAsTable(table))
    try:
        read_back = spark.table(table)
        read_back.write.parquet(f"{root}/read_back")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    return spark.read.parquet(f"{root}/read_back")


def orders_join_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders joined with the newest profile city of their user."""
    cities = (C.latest_cells(_replayed(spark, data_dir))
              .where((F.col("table_name") == "user_profile") & (F.col("family") == "info")
                     & (F.col("qualifier") == "city"))
              .select("row_key", F.col("value").alias("city")))
    orders = read_table(spark, data_dir, "user_order").select(
        "order_id", "user_id", "order_money", F.col("user_id").cast("string").alias("row_key"))
    return orders.join(cities, "row_key").select("order_id", "user_id", "order_money", "city")


# --- key-value store -----------------------------------------------------------

def kv_latest_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """GET of every written key and of its lower-case form after all SETs."""
    writes = read_table(spark, data_dir, "kv_writes")
    keys = writes.select("kv_key").unionByName(writes.select(F.lower("kv_key").alias("kv_key")))
    return K.latest_values(writes, keys)


# --- user documents --------------------------------------------------------------

def upsert_docs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents from index actions: the latest body per id."""
    return K.upsert(_changes(spark, data_dir))


def patch_docs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed documents with later updates applied field by field; updates
    of ids never indexed are listed in the run folder."""
    ch = _changes(spark, data_dir)
    K.unknown_updates(ch).write.parquet(f"{run_folder(spark, 'patch')}/unknown_updates")
    return K.patch(ch)


def delete_docs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed documents minus those deleted afterwards."""
    ch = _changes(spark, data_dir)
    return K.delete(K.upsert(ch), ch)


def live_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live user documents after the whole change log."""
    return K.replay(_changes(spark, data_dir))


def apply_doc_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change log; store rejected updates and the documents as a
    new snapshot, and return the snapshot."""
    ch = _changes(spark, data_dir)
    root = run_folder(spark, "docs")
    K.rejected_updates(ch).write.parquet(f"{root}/rejected_updates")
    K.replay(ch).write.parquet(f"{root}/documents")
    return spark.read.parquet(f"{root}/documents")


def rejected_doc_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that found no live document, with the reason."""
    return K.rejected_updates(_changes(spark, data_dir)).select("change_seq", "doc_id", "reason")


def get_docs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch name and age of every id named by an update or delete."""
    ch = _changes(spark, data_dir)
    ids = ch.where(F.col("action").isin("delete", "update")).select("doc_id")
    return K.get_docs(K.replay(ch), ids, ["name", "age"])


def match_all_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live document with score 1."""
    return live_documents(spark, data_dir).select("doc_id", F.lit(1.0).alias("score"))


def match_number_age_job(spark: SparkSession, data_dir: str, value: str = "17") -> DataFrame:
    """Documents whose age equals ``value`` (text or number)."""
    docs = live_documents(spark, data_dir)
    return docs.where(F.col("age") == F.lit(value).cast("bigint")).select("doc_id", F.lit(1.0).alias("score"))


def match_range_age_job(spark: SparkSession, data_dir: str, low: int = 0, high: int = 20) -> DataFrame:
    """Documents with ``low <= age <= high``."""
    docs = live_documents(spark, data_dir)
    return docs.where(F.col("age").between(low, high)).select("doc_id", F.lit(1.0).alias("score"))


def match_keyword_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search request, documents whose whole name equals the key."""
    reqs = read_table(spark, data_dir, "search_requests").where(F.col("search_key").isNotNull())
    docs = live_documents(spark, data_dir).select("doc_id", F.col("name").alias("search_key"))
    return reqs.join(docs, "search_key").select("query_id", "doc_id", F.lit(1.0).alias("score"))


def sort_user_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All live documents ranked by age, then name, descending."""
    order = [F.col("age").desc_nulls_last(), F.col("name").desc_nulls_last(), F.col("doc_id").asc()]
    ranked = D.ranked_sort(live_documents(spark, data_dir), order)
    return ranked.select("rank", "doc_id", "age", "name")


def sql_oldest_users_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """SQL over the documents: name and age of the ``k`` oldest users."""
    view = f"user_docs_{run_id()}"
    live_documents(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT CAST(row_number() OVER (ORDER BY age DESC, doc_id) AS INT) AS rank, doc_id, name, age
        FROM (SELECT doc_id, name, age FROM {view} WHERE age IS NOT NULL
              ORDER BY age DESC, doc_id LIMIT {int(k)})""")


#: Columns of the user profile read for every user who has ordered.
PROFILE_COLUMNS = [("info", "age"), ("info", "sex")]


def read_chosen_cells_job(spark: SparkSession, data_dir: str,
                          columns: list[tuple[str, str]] | None = PROFILE_COLUMNS, n: int = 1) -> DataFrame:
    """Chosen profile columns of every user who has ordered.  Only these users'
    part of the mutation log is replayed."""
    users = read_table(spark, data_dir, "user_order").select(F.col("user_id").cast("string").alias("row_key"))
    log = C.for_keys(_mutations(spark, data_dir).where(F.col("table_name") == "user_profile"), users)
    visible = C.replay(log, _families(spark, data_dir), scratch=run_folder(spark, "chosen-cells"))
    return C.read_columns(visible, columns, n).drop("table_name")


#: Age ranges with inclusive, exclusive and open ends.
AGE_RANGES = [
    K.Range("from_0", low=0),
    K.Range("below_20", high=20, include_high=False),
    K.Range("between", low=0, high=20, include_low=False, include_high=False),
    K.Range("unbounded"),
]


def match_age_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose age lies in each of :data:`AGE_RANGES`."""
    return K.match_ranges(live_documents(spark, data_dir), "age", AGE_RANGES)


# --- SQL statements of the same results (DuckDB dialect) -------------------

_CELL = "table_name, row_key, family, qualifier"

_PUTS_CTE = f"""
puts AS (
    SELECT {_CELL}, ts, max({{'s': mutation_seq, 'v': value}}) AS p
    FROM cell_mutations WHERE kind = 'put' GROUP BY ALL
),
versions AS (SELECT {_CELL}, ts, p.v AS value, p.s AS mutation_seq FROM puts)"""

_ROW_DELETES_CTE = f"""
rowdel AS (
    SELECT table_name, row_key, max(ts) AS del_ts FROM cell_mutations
    WHERE kind = 'delete_row' GROUP BY ALL
),
after_rows AS (
    SELECT v.* FROM versions v LEFT JOIN rowdel r USING (table_name, row_key)
    WHERE r.del_ts IS NULL OR v.ts IS NULL OR v.ts > r.del_ts
)"""

_COLUMN_DELETES_CTE = """
dl AS (
    SELECT {cell}, ts,
           row_number() OVER (PARTITION BY {cell} ORDER BY mutation_seq) AS k
    FROM cell_mutations WHERE kind = 'delete_latest'
),
start AS (
    SELECT {cell}, coalesce(list(ts) FILTER (WHERE ts IS NOT NULL), []) AS alive FROM {src}
    WHERE ({cell}) IN (SELECT ({cell}) FROM dl) GROUP BY ALL
),
walk AS (
    SELECT {cell}, alive, 0 AS k FROM start
    UNION ALL
    SELECT w.table_name, w.row_key, w.family, w.qualifier,
           CASE WHEN d.ts IS NOT NULL THEN list_filter(w.alive, lambda x: x <> d.ts)
                WHEN len(w.alive) = 0 THEN w.alive
                ELSE list_filter(w.alive, lambda x: x <> list_max(w.alive)) END,
           w.k + 1
    FROM walk w JOIN dl d
      ON d.table_name = w.table_name AND d.row_key = w.row_key AND d.family = w.family
     AND d.qualifier = w.qualifier AND d.k = w.k + 1
),
final_alive AS (SELECT {cell}, arg_max(alive, k) AS alive FROM walk GROUP BY ALL),
after_cols AS (
    SELECT s.* FROM {src} s LEFT JOIN final_alive f USING ({cell})
    WHERE f.alive IS NULL OR s.ts IS NULL OR list_contains(f.alive, s.ts)
)"""

_RETENTION_CTE = """
limits AS (SELECT DISTINCT table_name, family, max_versions FROM column_families),
kept AS (
    SELECT s.*, row_number() OVER (PARTITION BY {cell} ORDER BY s.ts DESC) AS rn,
           coalesce(l.max_versions, 1) AS lim
    FROM {src} s LEFT JOIN limits l USING (table_name, family)
)"""

APPLY_CELL_PUTS_SQL = "WITH " + _PUTS_CTE + f"\nSELECT {_CELL}, ts, value, mutation_seq FROM versions"

DELETE_ROWS_SQL = ("WITH " + _PUTS_CTE + "," + _ROW_DELETES_CTE
                   + f"\nSELECT {_CELL}, ts, value FROM after_rows")

DELETE_LATEST_CELLS_SQL = ("WITH RECURSIVE " + _PUTS_CTE + ","
                           + _COLUMN_DELETES_CTE.format(cell=_CELL, src="versions")
                           + f"\nSELECT {_CELL}, ts, value FROM after_cols")

RETAIN_VERSIONS_SQL = ("WITH " + _PUTS_CTE + "," + _RETENTION_CTE.format(cell=_CELL, src="versions")
                       + f"\nSELECT {_CELL}, ts, value FROM kept WHERE rn <= lim")

_REPLAY_CTES = ("WITH RECURSIVE " + _PUTS_CTE + "," + _ROW_DELETES_CTE + ","
                + _COLUMN_DELETES_CTE.format(cell=_CELL, src="after_rows") + ","
                + _RETENTION_CTE.format(cell=_CELL, src="after_cols") + """,
visible AS (SELECT table_name, row_key, family, qualifier, ts, value FROM kept WHERE rn <= lim)""")

CELL_STORE_REPLAY_SQL = _REPLAY_CTES + "\nSELECT * FROM visible"

LATEST_CELLS_SQL = _REPLAY_CTES + f"""
SELECT {_CELL}, max({{'k': ts IS NOT NULL, 'ts': ts, 'v': value}}).ts AS ts,
       max({{'k': ts IS NOT NULL, 'ts': ts, 'v': value}}).v AS value
FROM visible GROUP BY ALL"""

KEYED_TABLE_ROUND_TRIP_SQL = LATEST_CELLS_SQL

CELL_HISTORY_SQL = _REPLAY_CTES + f"""
SELECT {_CELL}, CAST(version_rank AS INTEGER) AS version_rank, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY {_CELL} ORDER BY ts DESC) AS version_rank FROM visible)
WHERE version_rank <= 2"""

CELLS_TO_ROWS_SQL = _REPLAY_CTES + f""",
latest AS (
    SELECT {_CELL}, max({{'k': ts IS NOT NULL, 'ts': ts, 'v': value}}).v AS value
    FROM visible GROUP BY ALL
),
per_q AS (
    SELECT table_name, row_key, qualifier,
           max({{'k': family IS NOT NULL, 'f': family, 'v': value}}).v AS value
    FROM latest WHERE qualifier IS NOT NULL GROUP BY ALL
)
SELECT table_name, row_key, map_from_entries(list({{'k': qualifier, 'v': value}})) AS fields
FROM per_q GROUP BY ALL"""

ORDERS_JOIN_PROFILE_SQL = _REPLAY_CTES + f""",
cities AS (
    SELECT row_key, max({{'k': ts IS NOT NULL, 'ts': ts, 'v': value}}).v AS city FROM visible
    WHERE table_name = 'user_profile' AND family = 'info' AND qualifier = 'city' GROUP BY ALL
)
SELECT o.order_id, o.user_id, o.order_money, c.city
FROM user_order o JOIN cities c ON CAST(o.user_id AS VARCHAR) = c.row_key"""

KV_LATEST_VALUES_SQL = """
WITH keys AS (SELECT kv_key FROM kv_writes UNION SELECT lower(kv_key) FROM kv_writes),
last AS (SELECT kv_key, max({'s': write_seq, 'v': kv_value}).v AS kv_value FROM kv_writes GROUP BY kv_key)
SELECT k.kv_key, l.kv_value FROM keys k LEFT JOIN last l USING (kv_key)"""

_DOC_EVENTS_CTE = """
ev AS (
    SELECT change_seq, doc_id, action, body, json_keys(body) AS ks FROM doc_changes
),
f AS (
    SELECT change_seq, doc_id, action,
           coalesce(list_contains(ks, 'name'), false) AS p_name,
           json_extract_string(body, '$.name') AS v_name,
           coalesce(list_contains(ks, 'age'), false) AS p_age,
           CAST(trunc(TRY_CAST(trim(json_extract_string(body, '$.age')) AS DECIMAL(38,18))) AS BIGINT) AS v_age,
           coalesce(list_contains(ks, 'tag'), false) AS p_tag,
           json_extract_string(body, '$.tag') AS v_tag,
           coalesce(list_contains(ks, 'city'), false) AS p_city,
           json_extract_string(body, '$.city') AS v_city
    FROM ev
)"""


def _doc_field(field: str, cond: str) -> str:
    return (f"max({{'s': change_seq, 'v': v_{field}}}) FILTER (WHERE {cond.format(f=field)}).v "
            f"AS {field}")


_FIELDS = ["name", "age", "tag", "city"]

UPSERT_DOCS_SQL = "WITH " + _DOC_EVENTS_CTE + f"""
SELECT doc_id, {', '.join(_doc_field(x, "true") for x in _FIELDS)}, max(change_seq) AS change_seq
FROM f WHERE action = 'index' GROUP BY doc_id"""

PATCH_DOCS_SQL = "WITH " + _DOC_EVENTS_CTE + f"""
SELECT doc_id, {', '.join(_doc_field(x, "action = 'index' OR p_{f}") for x in _FIELDS)}
FROM f WHERE action IN ('index', 'update') GROUP BY doc_id
HAVING max(change_seq) FILTER (WHERE action = 'index') IS NOT NULL"""

DELETE_DOCS_SQL = "WITH " + _DOC_EVENTS_CTE + f""",
up AS (
    SELECT doc_id, {', '.join(_doc_field(x, "true") for x in _FIELDS)}, max(change_seq) AS change_seq
    FROM f WHERE action = 'index' GROUP BY doc_id
),
del AS (SELECT doc_id, max(change_seq) AS d FROM doc_changes WHERE action = 'delete' GROUP BY doc_id)
SELECT up.* FROM up LEFT JOIN del USING (doc_id) WHERE del.d IS NULL OR del.d < up.change_seq"""

_LIVE_DOCS_CTE = "WITH " + _DOC_EVENTS_CTE + f""",
agg AS (
    SELECT doc_id,
           max(change_seq) FILTER (WHERE action = 'index') AS i,
           max(change_seq) FILTER (WHERE action = 'delete') AS d,
           max(change_seq) AS last_seq,
           {', '.join(_doc_field(x, "action = 'index' OR (action = 'update' AND p_{f})") for x in _FIELDS)}
    FROM f GROUP BY doc_id
),
live AS (
    SELECT doc_id, name, age, tag, city, last_seq FROM agg
    WHERE i IS NOT NULL AND (d IS NULL OR d < i)
)"""

APPLY_DOC_CHANGES_SQL = _LIVE_DOCS_CTE + "\nSELECT * FROM live"

GET_DOCS_SQL = _LIVE_DOCS_CTE + """,
ids AS (SELECT DISTINCT doc_id FROM doc_changes WHERE action IN ('delete', 'update'))
SELECT ids.doc_id, live.doc_id IS NOT NULL AS found, live.name, live.age
FROM ids LEFT JOIN live USING (doc_id)"""

MATCH_ALL_USERS_SQL = _LIVE_DOCS_CTE + "\nSELECT doc_id, 1.0::DOUBLE AS score FROM live"
MATCH_NUMBER_AGE_SQL = _LIVE_DOCS_CTE + "\nSELECT doc_id, 1.0::DOUBLE AS score FROM live WHERE age = 17"
MATCH_RANGE_AGE_SQL = _LIVE_DOCS_CTE + """
SELECT doc_id, 1.0::DOUBLE AS score FROM live WHERE age BETWEEN 0 AND 20"""
MATCH_KEYWORD_NAME_SQL = _LIVE_DOCS_CTE + """
SELECT r.query_id, live.doc_id, 1.0::DOUBLE AS score
FROM search_requests r JOIN live ON live.name = r.search_key"""
SORT_USER_HITS_SQL = _LIVE_DOCS_CTE + """
SELECT row_number() OVER (ORDER BY age DESC NULLS LAST, name DESC NULLS LAST, doc_id) AS rank,
       doc_id, age, name FROM live"""
SQL_OLDEST_USERS_SQL = _LIVE_DOCS_CTE + """
SELECT CAST(rank AS INTEGER) AS rank, doc_id, name, age FROM (
    SELECT row_number() OVER (ORDER BY age DESC, doc_id) AS rank, doc_id, name, age
    FROM live WHERE age IS NOT NULL) WHERE rank <= 5"""

REJECTED_DOC_UPDATES_SQL = """
SELECT change_seq, doc_id, CASE WHEN st IS NULL THEN 'never_indexed' ELSE 'deleted' END AS reason FROM (
    SELECT change_seq, doc_id, action,
           last(CASE WHEN action IN ('index', 'delete') THEN action END IGNORE NULLS)
               OVER (PARTITION BY doc_id ORDER BY change_seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
    FROM doc_changes)
WHERE action = 'update' AND (st IS NULL OR st = 'delete')"""

CELL_STORE_HOT_ROWS_SQL = """
SELECT table_name, row_key, count(*) AS mutations,
       round(count(*) / (SELECT count(*) FROM cell_mutations), 6) AS share
FROM cell_mutations GROUP BY table_name, row_key"""

READ_CHOSEN_CELLS_SQL = "SELECT * EXCLUDE (table_name) FROM (" + LATEST_CELLS_SQL + """)
WHERE table_name = 'user_profile' AND family = 'info' AND qualifier IN ('age', 'sex')
  AND row_key IN (SELECT CAST(user_id AS VARCHAR) FROM user_order)"""

MATCH_AGE_BOUNDS_SQL = _LIVE_DOCS_CTE + """
SELECT 'from_0' AS range_name, doc_id, 1.0::DOUBLE AS score FROM live WHERE age >= 0
UNION ALL SELECT 'below_20', doc_id, 1.0 FROM live WHERE age < 20
UNION ALL SELECT 'between', doc_id, 1.0 FROM live WHERE age > 0 AND age < 20
UNION ALL SELECT 'unbounded', doc_id, 1.0 FROM live WHERE age IS NOT NULL"""

LINKED_ACCOUNTS_SQL = _REPLAY_CTES + r""",
mails AS (
    SELECT DISTINCT row_key, lower(regexp_replace(value, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS address FROM visible
    WHERE table_name = 'user_profile' AND family = 'info' AND qualifier = 'mail'
),
links AS (
    SELECT DISTINCT a.row_key AS a, b.row_key AS b FROM mails a JOIN mails b USING (address)
    WHERE address <> '' AND a.row_key <> b.row_key
),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS row_key, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a"""
