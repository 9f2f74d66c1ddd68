"""Order days restated as late changes come in.

The nightly extract brings new orders, and old ones with a later ``update_time``.  Of
an order's rows the newest counts.  A load that brings one moves money between order days,
also between days long past.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.versions import PART, Load, VersionedTables

_STATE = ["update_time", "order_status", "order_money", "order_date"]
DETAIL_SCHEMA = "order_id BIGINT, update_time TIMESTAMP, order_status INT, order_money DECIMAL(18,2), order_date TIMESTAMP"
CHANGE_SCHEMA = "load_day DATE, order_day DATE, gmv_before DECIMAL(28,2), gmv_after DECIMAL(28,2)"


def _newest() -> Column:
    # The fields decide in this order; a null counts as lowest.
    return F.max(F.struct(*_STATE))


def counting_rows(rows: DataFrame) -> DataFrame:
    """One row per order: the latest update, then the highest status and money, then
    the latest order date.  Rows without an order id are left out."""
    return (rows.where("order_id IS NOT NULL").groupBy("order_id").agg(_newest().alias("row"))
            .select("order_id", "row.*"))


def _by_day(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(F.to_date("order_date").alias("order_day")).agg(F.sum("order_money").alias(name))


def load_day(store: VersionedTables, orders: DataFrame, day: dt.date) -> DataFrame:
    """Merge the rows updated on ``day`` into the stored orders and return the order days
    whose GMV it changed.

    Only the order days that hold a changed order, before or after, are read whole and
    rewritten; all others are searched for order ids alone.  Running a load again changes nothing,
    and a load that fails leaves the stored tables as they were."""
    new = counting_rows(orders.where((F.col("update_time") >= F.lit(day)) & (F.col("update_time") < F.lit(day + dt.timedelta(days=1)))))
    moved = store.read("orders", DETAIL_SCHEMA).select("order_id", "order_date").join(new, "order_id", "left_semi")
    touched = [str(r[0]) for r in new.select("order_date").union(moved.select("order_date"))
               .select(F.to_date("order_date")).distinct().collect()]
    before = store.read("orders", DETAIL_SCHEMA, touched)
    load = Load(store)
    after = load.write("orders", counting_rows(before.unionByName(new)).withColumn(
        PART, F.to_date("order_date").cast("string")), touched)
    changes = (_by_day(before, "gmv_before").join(_by_day(after, "gmv_after"), "order_day", "full")
               .where(~F.col("gmv_before").eqNullSafe(F.col("gmv_after")))
               .select(F.lit(day).alias("load_day"), "order_day", "gmv_before", "gmv_after", F.lit(str(day)).alias(PART)))
    load.write("changes", changes, [])
    load.commit()
    return store.read("changes", CHANGE_SCHEMA, [str(day)])


def load_history(store: VersionedTables, orders: DataFrame, before: dt.date) -> DataFrame:
    """Load all days before ``before`` in one pass into an empty store; returns what
    :func:`load_day` would have returned day by day."""
    orders = orders.where(F.col("update_time") < F.lit(before))
    loads = (orders.where("order_id IS NOT NULL").groupBy("order_id", F.to_date("update_time").alias("load_day"))
             .agg(_newest().alias("row")))
    per_order = Window.partitionBy("order_id").orderBy("load_day")
    states = (loads.withColumn("now", F.max("row").over(per_order)).withColumn("was", F.lag("now").over(per_order)))

    def moved(state: str, sign: int) -> Column:
        money = F.col(f"{state}.order_money")
        return F.struct(F.to_date(f"{state}.order_date").alias("order_day"), (money * sign).cast("decimal(18,2)").alias("money"),
                        F.when(money.isNotNull(), sign).otherwise(0).alias("orders"))

    moves = states.select("load_day", F.explode(F.array(moved("was", -1), moved("now", 1))).alias("m")).select("load_day", "m.*")
    per_day = Window.partitionBy("order_day").orderBy("load_day")
    gmv = (moves.where("order_day IS NOT NULL").groupBy("order_day", "load_day")
           .agg(F.sum("money").alias("money"), F.sum("orders").alias("orders"))
           .withColumn("gmv_after", F.when(F.sum("orders").over(per_day) > 0, F.sum("money").over(per_day)).cast("decimal(28,2)"))
           .withColumn("gmv_before", F.lag("gmv_after").over(per_day)))
    load = Load(store)
    load.write("orders", counting_rows(orders).withColumn(PART, F.to_date("order_date").cast("string")), [])
    load.write("changes", gmv.where(~F.col("gmv_before").eqNullSafe(F.col("gmv_after"))).select(
        "load_day", "order_day", "gmv_before", "gmv_after", F.col("load_day").cast("string").alias(PART)), [])
    load.commit()
    return store.read("changes", CHANGE_SCHEMA)
