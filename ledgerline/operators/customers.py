"""Customers by how recently, how often and for how much they order."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.dataflow import ranked_sort


def customer_totals(orders: DataFrame) -> DataFrame:
    """``user_id, last_day, orders, money`` over the counting row of each order: the latest
    update, then the highest status and money, the latest order date and the highest user.
    Rows without an order id are left out; missing money adds nothing."""
    row = F.struct("update_time", "order_status", "order_money", "order_date", "user_id")
    counting = orders.where("order_id IS NOT NULL").groupBy("order_id").agg(F.max(row).alias("row")).select("row.*")
    return counting.groupBy("user_id").agg(
        F.to_date(F.max("order_date")).alias("last_day"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("order_money"), F.lit(0)).cast("decimal(28,2)").alias("money"))


#: Score column and the measure it ranks.
SCORES = {"recency_score": "last_day", "frequency_score": "orders", "money_score": "money"}


def score_customers(customers: DataFrame, levels: int = 5) -> DataFrame:
    """Add a score from 1 to ``levels`` (best) for each measure: 1 plus the share of customers
    with a lower value, in whole steps.  Equal values get equal scores.

    A score only depends on which of ``levels - 1`` order statistics a value exceeds.  One sort
    over all tasks finds them for all three measures.  ``customers`` is read twice."""
    numbers = {"last_day": F.unix_date("last_day"), "orders": F.col("orders"), "money": F.col("money")}
    stacked = customers.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("measure"), numbers[name].cast("decimal(28,2)").alias("value"))
        for i, name in enumerate(SCORES.values())])).alias("m")).select("m.*")
    users = customers.count()
    places = [ceil(step * users / levels) for step in range(1, levels)]
    wanted = [i * users + place for i in range(len(SCORES)) for place in places]
    ranked = ranked_sort(stacked, [F.col("measure"), F.col("value")])
    value_at = {r["rank"]: r["value"] for r in ranked.where(F.col("rank").isin(wanted)).collect()}

    def score(i: int, name: str):
        passed = [(numbers[name] > F.lit(value_at[i * users + place])).cast("int") for place in places if users]
        return sum(passed, F.lit(1))

    return customers.select("*", *[score(i, name).alias(column) for i, (column, name) in enumerate(SCORES.items())])
