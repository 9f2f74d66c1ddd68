"""The search index of the user documents, kept current from the stream of their changes.

Each micro-batch merges what its changes say into the stored state of the documents they
name, reading only the buckets touched.  Documents whose searchable text differs from
before are indexed again; deleted ones are taken out.  ``change_seq`` alone decides
the order of changes, so late and repeated ones end in the same index.  Documents
and index become visible together, and a batch that is run again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import docs as K
from ledgerline.operators.search_index import SearchIndex
from ledgerline.plans.keyed import _LIVE_DOCS_CTE
from ledgerline.plans.search import _TOKEN_RE2
from ledgerline.session import run_folder
from ledgerline.sources.files import folder_exists
from ledgerline.sources.tables import stream_table
from ledgerline.sources.versions import PART, Load, VersionedTables
from ledgerline.streaming import runner as R

#: Searchable fields of a user document.
USER_TEXT_FIELDS = ["name", "tag", "city"]
#: Parts of the stored documents that are read and rewritten on their own.
DOCUMENT_BUCKETS = 16


def user_index(spark: SparkSession, root: str) -> SearchIndex:
    """The index that :func:`keep_user_index` keeps under ``root``."""
    return SearchIndex(VersionedTables(spark, f"{root}/tables"), USER_TEXT_FIELDS)


def user_documents(spark: SparkSession, root: str) -> DataFrame:
    """The live documents beside the index."""
    return K.live_states(VersionedTables(spark, f"{root}/tables").read("states", K.STATE_SCHEMA))


def _texts(states: DataFrame, name: str) -> DataFrame:
    return K.live_states(states).select("doc_id", F.struct(*USER_TEXT_FIELDS).alias(name))


def keep_user_index(changes: DataFrame, root: str, buckets: int = DOCUMENT_BUCKETS, **run) -> None:
    """Keep the index under ``root`` current from ``changes``, a stream of ``doc_changes``
    rows from any source; ``run`` goes to :func:`ledgerline.streaming.runner.run`.

    Updates that met no live document are written to ``root/rejected_updates`` with
    the reason when a drained run ends.  ``buckets`` stays the same for a folder."""
    spark = changes.sparkSession
    index = user_index(spark, root)
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("string")

    def index_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("change_seq", "doc_id", "action").write.mode("overwrite").parquet(
            f"{root}/actions/batch_id={batch_id}")
        new = K.document_states(batch).withColumn(PART, bucket).persist()
        try:
            parts = [r[0] for r in new.select(PART).distinct().collect()]
            if not parts:
                return
            load = Load(index.tables)
            before = index.tables.snapshot().read("states", K.STATE_SCHEMA, parts)
            merged = K.merge_states(before.unionByName(new.drop(PART)))
            after = load.write("states", merged.withColumn(PART, bucket), parts)
            changed = (new.select("doc_id").join(_texts(after, "text"), "doc_id", "left")
                       .join(_texts(before, "old"), "doc_id", "left")
                       .where(~F.col("text").eqNullSafe(F.col("old"))).withColumnRenamed("doc_id", "id")).persist()
            try:
                index.put(load, changed.where("text IS NOT NULL").select("id", "text.*"),
                          changed.where("old IS NOT NULL"))
                load.commit()
            finally:
                changed.unpersist()
        finally:
            new.unpersist()
        index.merge()

    R.run(changes, f"{root}/checkpoint", foreach_batch=index_batch, **run)
    if run.get("available_now", True) and folder_exists(spark, f"{root}/actions"):
        rejected_updates(spark, root).write.mode("overwrite").parquet(f"{root}/rejected_updates")


def rejected_updates(spark: SparkSession, root: str) -> DataFrame:
    """Updates that met no live document, judged by all changes that have arrived."""
    actions = spark.read.parquet(f"{root}/actions").drop("batch_id")
    return K.rejected_updates(actions.dropDuplicates(["change_seq"]))


def live_user_index_job(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the stream of document changes into the index; returns its postings."""
    root = root or run_folder(spark, "user-index")
    keep_user_index(stream_table(spark, data_dir, "doc_changes", max_files_per_trigger), root)
    return user_index(spark, root).rows("postings").select(
        "field", "term", F.col("id").alias("doc_id"), "tf", "positions")


# --- SQL statement of the same result (DuckDB dialect) ---------------------

LIVE_USER_INDEX_SQL = _LIVE_DOCS_CTE + f""",
texts AS (
    SELECT doc_id, 'name' AS field, name AS text FROM live
    UNION ALL SELECT doc_id, 'tag', tag FROM live
    UNION ALL SELECT doc_id, 'city', city FROM live
),
found AS (SELECT doc_id, field, regexp_extract_all(lower(text), '{_TOKEN_RE2}') AS toks FROM texts),
tok AS (
    SELECT doc_id, field, CAST(i.p - 1 AS INTEGER) AS pos, toks[i.p] AS term
    FROM found, unnest(range(1, len(toks) + 1)) AS i(p)
)
SELECT field, term, doc_id, count(*) AS tf, list(pos ORDER BY pos) AS positions FROM tok GROUP BY ALL"""
