"""Buyers' orders grouped into sessions by the time between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.orders import is_json_object

ORDER_SCHEMA = "user_id BIGINT, order_id STRING, at TIMESTAMP"


def buyer_orders(messages: DataFrame) -> DataFrame:
    """``messages`` with ``user_id``, ``order_id``, ``at`` (the record time) and ``reason``.

    ``reason`` is NULL for an order that counts, else ``bad_json`` (not an object),
    ``no_order_id`` or ``bad_user_id`` (not a whole number of 64 bits in digits only)."""
    user = F.get_json_object("payload", "$.user_id")
    user_id = F.when(user.rlike(r"^[0-9]+\z"), user.try_cast("bigint"))
    order_id = F.get_json_object("payload", "$.order_id")
    reason = (F.when(~is_json_object(F.col("payload")), "bad_json").when(order_id.isNull(), "no_order_id")
              .when(user_id.isNull(), "bad_user_id"))
    return messages.select("*", user_id.alias("user_id"), order_id.alias("order_id"),
                           F.col("produced_at").alias("at"), reason.alias("reason"))


def first_times(orders: DataFrame) -> DataFrame:
    """Each order of a user once, at its earliest time."""
    return orders.groupBy("user_id", "order_id").agg(F.min("at").alias("at"))


def with_session(orders: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Add ``session_start``: successive orders of a user at most ``gap`` apart share it.

    Windows run over one day of a user at a time.  What a day needs from earlier ones, the
    last order and the last start, comes from one small row for each day, so a user with very
    many orders is spread over many tasks."""
    day = ["user_id", "_day"]
    by_time = Window.partitionBy(*day).orderBy("at", "order_id")
    earlier_days = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    dated = orders.withColumn("_day", F.to_date("at"))
    last = dated.groupBy(*day).agg(F.max("at").alias("_last")).select(*day, F.max("_last").over(earlier_days).alias("_last"))
    before = F.coalesce(F.lag("at").over(by_time), F.col("_last"))
    starts = (dated.join(last, day).withColumn("_before", before)
              .withColumn("_start", F.when(F.col("_before").isNull() | (F.col("at") - F.col("_before") > F.lit(gap)), F.col("at"))))
    carried = starts.groupBy(*day).agg(F.max("_start").alias("_open")).select(*day, F.max("_open").over(earlier_days).alias("_open"))
    so_far = F.max("_start").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (starts.withColumn("_so_far", so_far).join(carried, day)
            .select(*orders.columns, F.coalesce("_so_far", "_open").alias("session_start")))


def sessions(orders: DataFrame, gap: dt.timedelta) -> DataFrame:
    """``user_id, session_start, session_end, orders`` of orders from :func:`first_times`."""
    return with_session(orders, gap).groupBy("user_id", "session_start").agg(
        F.max("at").alias("session_end"), F.count(F.lit(1)).alias("orders"))
