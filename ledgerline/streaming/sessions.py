"""Sessions of buyers, kept current from the order stream, to notice bursts of orders from
bots and resellers.

The state is the orders of sessions that can still change.  A session is closed, and its
orders forgotten, once no record within the allowed delay can reach it any more.
Closed sessions and open orders change together, so a restart neither loses an order nor
counts one twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import orders as O
from ledgerline.operators import sessions as S
from ledgerline.session import run_folder
from ledgerline.sources.versions import PART, Load, VersionedTables
from ledgerline.streaming import runner as R
from ledgerline.streaming.orders import file_records

SESSION_GAP = dt.timedelta(minutes=30)
#: How much earlier than the newest record a record may be and still count.
SESSION_DELAY = dt.timedelta(days=7)
SESSION_SCHEMA = "user_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, orders BIGINT"
_PROGRESS_SCHEMA = "batch_id BIGINT, closed_before TIMESTAMP"


def keep_sessions(records: DataFrame, root: str, gap: dt.timedelta = SESSION_GAP, delay: dt.timedelta = SESSION_DELAY,
                  drop_late: bool = False, **run) -> None:
    """Keep the sessions under ``root`` current from ``records``, a stream of topic records
    from any source; ``run`` goes to :func:`ledgerline.streaming.runner.run`.

    Rejected records are stored with their reason under ``root/rejects``.  A batch with orders
    that come later than ``delay`` allows fails before it changes anything; with
    ``drop_late`` they are left out and stored as rejects with the reason ``late``.  A
    redelivery counts as the same order as long as its session is open."""
    spark = records.sparkSession
    store = VersionedTables(spark, f"{root}/tables")

    def merge(batch: DataFrame, batch_id: int) -> None:
        done = store.read("progress", _PROGRESS_SCHEMA).first()
        if done and done.batch_id >= batch_id:
            return
        limit = F.lit(done.closed_before if done else None).cast("timestamp")
        read = S.buyer_orders(batch).withColumn("reason", F.coalesce("reason", F.when(F.col("at") < limit, "late"))).persist()
        try:
            rejects = read.where("reason IS NOT NULL").select(*O.RECORD_KEY, "payload", "reason")
            if not drop_late and (late := rejects.where("reason = 'late'").count()):
                raise R.LateRowsError(f"{late} orders came after their session was closed; allow a longer delay")
            rejects.write.mode("overwrite").parquet(f"{root}/rejects/batch_id={batch_id}")
            new = read.where("reason IS NULL").select("user_id", "order_id", "at")
            known = store.snapshot().read("orders", S.ORDER_SCHEMA)
            newest = new.agg(F.max("at")).first()[0]
            # A slow batch of old records never opens what is closed.
            closed_before = max(filter(None, (newest and newest - delay, done and done.closed_before)), default=None)
            load = Load(store)
            # Written whole first: which sessions close is decided on stored rows.
            merged = load.write("merged", S.with_session(S.first_times(known.unionByName(new)), gap)
                                .withColumn(PART, F.lit("all")), ["all"], spread_by=["user_id", "order_id"])
            ended = merged.groupBy("user_id", "session_start").agg(
                F.max("at").alias("session_end"), F.count(F.lit(1)).alias("orders"))
            closed = ended.where(F.col("session_end") < F.lit(closed_before).cast("timestamp") - F.lit(gap))
            load.write("sessions", closed.withColumn(PART, F.lit(str(batch_id))), [])
            load.write("orders", merged.join(closed, ["user_id", "session_start"], "left_anti")
                       .select("user_id", "order_id", "at").withColumn(PART, F.lit("all")), ["all"],
                       spread_by=["user_id", "order_id"])
            load.folders.pop(("merged", "all"), None)
            load.write("progress", spark.createDataFrame([(batch_id, closed_before)], _PROGRESS_SCHEMA)
                       .withColumn(PART, F.lit("all")), ["all"])
            load.commit()
        finally:
            read.unpersist()

    R.run(records, f"{root}/checkpoint", foreach_batch=merge, **run)


def current_sessions(spark: SparkSession, root: str, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """All sessions so far, closed ones and those that may still grow."""
    now = VersionedTables(spark, f"{root}/tables").snapshot()
    return now.read("sessions", SESSION_SCHEMA).unionByName(S.sessions(now.read("orders", S.ORDER_SCHEMA), gap))


def live_buyer_sessions_job(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the order topic into sessions; returns all of them."""
    root = root or run_folder(spark, "buyer-sessions")
    keep_sessions(file_records(spark, data_dir, max_files_per_trigger), root)
    return current_sessions(spark, root)


# --- SQL statement of the same result (DuckDB dialect) ---------------------

LIVE_BUYER_SESSIONS_SQL = """
WITH obj AS (
    SELECT json_extract_string(payload, '$.order_id') AS order_id, produced_at,
           json_extract_string(payload, '$.user_id') AS u
    FROM order_messages WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
),
o AS (
    SELECT TRY_CAST(u AS BIGINT) AS user_id, order_id, min(produced_at) AS ordered FROM obj
    WHERE order_id IS NOT NULL AND regexp_full_match(u, '[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT *, CASE WHEN ordered - lag(ordered) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
    FROM o WINDOW w AS (PARTITION BY user_id ORDER BY ordered, order_id)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ordered, order_id ROWS UNBOUNDED PRECEDING) AS s FROM marked)
SELECT user_id, min(ordered) AS session_start, max(ordered) AS session_end, count(*) AS orders
FROM numbered GROUP BY user_id, s"""
