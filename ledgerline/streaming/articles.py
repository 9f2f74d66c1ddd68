"""Article ingest and queue-driven indexing.

The ingest job unpacks landed API responses (error responses are listed and
skipped), validates the articles (rejects are stored with a reason), stores
each accepted article as five cells of family ``info``, queues the pushed ids whose
article is stored whole and indexes them.

Indexing drains the queue as a stream: each micro-batch looks its ids up in
the article store and adds them to the index as a new part
(:mod:`ledgerline.operators.search_index`), in which an id indexed again
replaces its earlier rows; the per-field statistics are written once the queue
is drained.  Unknown ids are written to a rejects folder and the run goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import articles as A
from ledgerline.operators import cells as C
from ledgerline.operators import search as S
from ledgerline.operators.dataflow import ranked_sort
from ledgerline.operators.search_index import SearchIndex
from ledgerline.plans.search import _ACCEPTED_CTE, _INDEX_CTE
from ledgerline.session import run_folder
from ledgerline.sources.tables import SCHEMAS, read_table, stream_table
from ledgerline.sources.versions import Load, VersionedTables
from ledgerline.streaming import runner as R

#: Family of the article cells.
ARTICLE_FAMILY = "info"

_ELEMENT_SCHEMA = ("fetch_id BIGINT, pos INT, id STRING, title STRING, author STRING, `describe` STRING, "
                   "content STRING, time STRING, whole BOOLEAN")


def _folder(spark, name, root):
    return root or run_folder(spark, name)


def records_from_cells(cells: DataFrame) -> DataFrame:
    """Rebuild articles from their cells; only articles stored whole (all
    five fields present) are returned."""
    fields = [F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in A.STORED_FIELDS]
    rows = (cells.where(F.col("family") == ARTICLE_FAMILY).groupBy("row_key").agg(*fields)
            .withColumnRenamed("row_key", "id"))
    whole = F.lit(True)
    for q in A.STORED_FIELDS:
        whole = whole & F.col(q).isNotNull()
    return rows.where(whole)


def lookup(records: DataFrame, ids: DataFrame, col: str = "id") -> DataFrame:
    """The records whose ``col`` is among ``ids``."""
    return records.join(ids.select(col).distinct(), col, "left_semi")


def write_sorted_store(df: DataFrame, path: str, key: str) -> None:
    """Write a store range-partitioned and sorted by ``key``."""
    df.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def article_index(spark: SparkSession, root: str) -> SearchIndex:
    """The index that :func:`index_queue_job` keeps under ``root``."""
    return SearchIndex(VersionedTables(spark, f"{root}/tables"), S.SEARCH_FIELDS,
                       [f for f in A.RETURNED_FIELDS if f != "id"])


def index_queue_job(spark: SparkSession, queue: DataFrame, records: DataFrame, root: str) -> None:
    """Drain ``queue`` (a stream of ``push_seq, article_id``) and index the
    records it names; stops when the queue is drained."""
    index = article_index(spark, root)

    def index_batch(batch: DataFrame, batch_id: int) -> None:
        found = lookup(records, batch.select(F.col("article_id").alias("id")))
        found.persist()
        try:
            load = Load(index.tables)
            index.put(load, found, replaced=found)
            load.commit()
            batch.join(found.select(F.col("id").alias("article_id")), "article_id", "left_anti") \
                .withColumn("reason", F.lit("unknown_id")) \
                .write.mode("overwrite").parquet(f"{root}/rejects/batch_id={batch_id}")
        finally:
            found.unpersist()
        index.merge()

    R.run(queue.select("push_seq", "article_id"), f"{root}/checkpoint", foreach_batch=index_batch)
    # Once per run, so that the work does not grow with the number of batches.
    S.field_stats(index.rows("lengths")).write.mode("overwrite").parquet(f"{root}/stats")


def indexed_postings(spark: SparkSession, root: str) -> DataFrame:
    """The current postings of the index."""
    return article_index(spark, root).rows("postings")


def index_queued_articles_job(spark: SparkSession, data_dir: str, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Index the accepted articles named by the queue; returns the postings."""
    root = _folder(spark, "queue-index", root)
    write_sorted_store(A.accepted_articles(read_table(spark, data_dir, "api_responses")),
                       f"{root}/articles", "id")
    records = spark.read.parquet(f"{root}/articles")
    queue = stream_table(spark, data_dir, "index_queue", max_files_per_trigger)
    index_queue_job(spark, queue, records, f"{root}/index")
    return indexed_postings(spark, f"{root}/index")


def queue_stored(pushes: DataFrame, records: DataFrame, root: str) -> DataFrame:
    """Queue the ids of ``pushes`` (a stream of ``index_queue`` rows) whose article is among the
    stored ``records``; returns the queue as a stream.  Others go to ``root/not_queued``."""
    spark = pushes.sparkSession
    stored = records.select(F.col("id").alias("article_id"))

    def queue(batch: DataFrame, batch_id: int) -> None:
        for name, how in (("queue", "left_semi"), ("not_queued", "left_anti")):
            batch.join(stored, "article_id", how).select(*batch.columns).write.mode("overwrite").parquet(
                f"{root}/{name}/batch_id={batch_id}")

    R.run(pushes, f"{root}/queue-checkpoint", foreach_batch=queue)
    return spark.readStream.schema(SCHEMAS["index_queue"]).parquet(f"{root}/queue")


def article_ingest_job(spark: SparkSession, data_dir: str, root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The whole ingest: responses -> validated articles -> cells -> queued
    indexing.  Returns one row per indexed article with its stored fields."""
    root = _folder(spark, "ingest", root)
    responses = read_table(spark, data_dir, "api_responses")
    A.error_responses(responses).write.mode("overwrite").parquet(f"{root}/error_responses")
    # Each response is parsed once, and each article put together from its cells once.
    text = F.when(F.col("reason").isNotNull(), F.col("element"))
    A.checked_elements(responses).withColumn("element", text).write.mode("overwrite").parquet(f"{root}/checked")
    checked = spark.read.parquet(f"{root}/checked")
    A.rejected_elements(checked).write.mode("overwrite").parquet(f"{root}/rejected_articles")
    write_sorted_store(C.rows_to_cells(A.newest_accepted(checked), "id", ARTICLE_FAMILY, A.STORED_FIELDS),
                       f"{root}/cells", "row_key")
    records_from_cells(spark.read.parquet(f"{root}/cells")).write.mode("overwrite").parquet(f"{root}/records")
    records = spark.read.parquet(f"{root}/records")
    pushes = stream_table(spark, data_dir, "index_queue", max_files_per_trigger)
    index_queue_job(spark, queue_stored(pushes, records, root), records, f"{root}/index")
    return article_index(spark, f"{root}/index").rows("documents")


def queue_stored_articles_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store fetched articles as cells, then queue the id of each one stored
    whole, in fetch order; returns the queue.

    An article is stored whole when it has an id that is not empty and all
    five stored fields (empty text is a value).  The cells hold the newest
    fetch of each id; an article fetched again is queued again.  Error
    responses and elements not stored whole are logged and skipped.
    """
    root = _folder(spark, "article-queue", root)
    responses = read_table(spark, data_dir, "api_responses")
    A.error_responses(responses).write.mode("overwrite").parquet(f"{root}/error_responses")
    whole = F.coalesce(F.col("id") != "", F.lit(False))
    for field in A.STORED_FIELDS:
        whole = whole & F.col(field).isNotNull()
    A.ingest(responses).withColumn("whole", whole).write.mode("overwrite").partitionBy("whole").parquet(
        f"{root}/elements")
    elements = spark.read.schema(_ELEMENT_SCHEMA).parquet(f"{root}/elements")
    elements.where(~F.col("whole")).select("fetch_id", "pos", "id").write.mode("overwrite").parquet(
        f"{root}/not_stored")
    stored = elements.where("whole")
    newest = stored.groupBy("id").agg(F.max(F.struct("fetch_id", "pos")).alias("_last")).select(
        "id", "_last.fetch_id", "_last.pos")
    write_sorted_store(C.rows_to_cells(stored.join(newest, ["id", "fetch_id", "pos"]), "id", ARTICLE_FAMILY,
                                       A.STORED_FIELDS), f"{root}/cells", "row_key")
    queue = ranked_sort(stored.select("fetch_id", "pos", F.col("id").alias("article_id")),
                        [F.col("fetch_id"), F.col("pos")], "push_no")
    queue.select("push_no", "article_id", "fetch_id", "pos").write.mode("overwrite").parquet(f"{root}/queue")
    return spark.read.parquet(f"{root}/queue")


# --- SQL statements of the same results (DuckDB dialect) -------------------


INDEX_QUEUED_ARTICLES_SQL = "WITH " + _INDEX_CTE + """
SELECT field, term, id, tf, positions FROM post
WHERE id IN (SELECT article_id FROM index_queue)"""

ARTICLE_INGEST_JOB_SQL = "WITH " + _ACCEPTED_CTE + """
SELECT id, title, author, "describe", time FROM acc
WHERE id IN (SELECT article_id FROM index_queue)"""

QUEUE_STORED_ARTICLES_SQL = "WITH " + _ACCEPTED_CTE + """
SELECT row_number() OVER (ORDER BY fetch_id, pos) AS push_no, id AS article_id, fetch_id, pos FROM fields
WHERE id <> '' AND title IS NOT NULL AND author IS NOT NULL AND "describe" IS NOT NULL
  AND content IS NOT NULL AND time IS NOT NULL"""
