"""Order messages: parse JSON orders into items, reject what cannot be read,
and total units and money per category.

A record of the order topic is identified by ``(topic, topic_partition,
msg_offset)``; rows repeating one (a record landed twice) count once, while a
redelivery at another offset is a new record.  All functions work on batch
and on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.numbers import is_bad_number, truncated_long

RECORD_KEY = ["topic", "topic_partition", "msg_offset"]

#: The array of items really is spelt ``detal`` in the order messages.
ITEMS_KEY = "detal"

# Every field is read as text: a JSON number or any other JSON value parsed
# into a string column keeps its text, so counts like 3, "3" and 2.0 all
# survive for the lenient numeric read below.  The items are an array of such
# texts, NULL for anything but a JSON array.
_ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField(ITEMS_KEY, T.ArrayType(T.StringType())),
])
_ITEM_SCHEMA = T.StructType([
    T.StructField("goodsCount", T.StringType()),
    T.StructField("goodsPrice", T.StringType()),
    T.StructField("goodsType", T.StringType()),
])

REJECT_BAD_JSON = "bad_json"
REJECT_NO_ITEMS = "no_items"
REJECT_BAD_NUMBER = "bad_number"


def distinct_records(messages: DataFrame) -> DataFrame:
    """Drop rows repeating a record (same topic, partition and offset)."""
    return messages.dropDuplicates(RECORD_KEY)


def is_json_object(payload: Column) -> Column:
    # Spark's JSON functions stop at the end of the first value.  As the first of two array
    # elements, text with anything after the object no longer gives two.
    return F.coalesce(payload.rlike(r"^\s*\{") & (F.json_array_length(
        F.concat(F.lit("["), payload, F.lit(",0]"))) == 2), F.lit(False))


def parse_orders(messages: DataFrame) -> DataFrame:
    """Add ``order`` (parsed fields), ``items`` (parsed item array) and ``reason``.

    ``reason`` is NULL for a record that yields items, else the first reject
    reason that applies: ``bad_json``, ``no_items`` or ``bad_number``.
    """
    parsed = messages.withColumn("_is_obj", is_json_object(F.col("payload"))).withColumn(
        "order", F.from_json("payload", _ORDER_SCHEMA))
    parsed = parsed.withColumn(
        "items", F.transform(f"order.{ITEMS_KEY}", lambda it: F.from_json(it, _ITEM_SCHEMA)))
    bad_number = F.exists(
        F.col("items"),
        lambda it: is_bad_number(it["goodsCount"]) | is_bad_number(it["goodsPrice"]))
    reason = (F.when(~F.col("_is_obj"), F.lit(REJECT_BAD_JSON))
              .when(F.col("items").isNull(), F.lit(REJECT_NO_ITEMS))
              .when(bad_number, F.lit(REJECT_BAD_NUMBER)))
    return parsed.withColumn("reason", reason).drop("_is_obj")


def explode_order_items(messages: DataFrame, dedupe: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """One row per entry of a readable order's item array.

    Counts and prices are whole numbers truncated toward zero (absent or null
    is 0, a number beyond 64 bits is NULL); the category is the text as given.
    An entry that is not an object has none of them.  An empty array gives no rows.
    Columns named in ``carry`` (such as the record time) are kept at the end.
    """
    src = distinct_records(messages) if dedupe else messages
    good = parse_orders(src).where(F.col("reason").isNull())
    return (good.select(*RECORD_KEY, *carry, F.col("order.order_id").alias("order_id"),
                        F.posexplode("items").alias("item_pos", "item"))
            .select(*RECORD_KEY,
                    F.col("item_pos").cast("int").alias("item_pos"),
                    "order_id",
                    truncated_long(F.col("item.goodsCount")).alias("goods_count"),
                    truncated_long(F.col("item.goodsPrice")).alias("goods_price"),
                    F.col("item.goodsType").alias("goods_type"), *carry))


def order_rejects(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records that cannot be turned into items, with the payload and reason."""
    src = distinct_records(messages) if dedupe else messages
    return (parse_orders(src).where(F.col("reason").isNotNull())
            .select(*RECORD_KEY, "payload", "reason"))


def valid_items(items: DataFrame) -> DataFrame:
    """Items with a positive unit count; the price is not checked."""
    return items.where(F.col("goods_count") > 0)


def item_amount(items: DataFrame) -> DataFrame:
    """Add ``amount`` = count * price in 64-bit integers (overflow raises)."""
    return items.withColumn("amount", F.col("goods_count") * F.col("goods_price"))


def category_totals(items_with_amount: DataFrame) -> DataFrame:
    """Units and money per category; uncategorised items form the NULL row."""
    return (items_with_amount.groupBy("goods_type")
            .agg(F.sum("goods_count").alias("units"), F.sum("amount").alias("amount")))


def clean_order_lines(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Flatten each order to the text ``order_id,price`` plus its reject reason.

    Returns ``topic, topic_partition, msg_offset, payload, line, reason``:
    ``line`` is set for readable records; ``reason`` is ``bad_json`` or
    ``bad_price`` for the others.  A missing order id prints as ``null``;
    the price is truncated toward zero and 0 when absent; beyond 64 bits it
    stays as given.
    """
    src = distinct_records(messages) if dedupe else messages
    parsed = src.withColumn("_is_obj", is_json_object(F.col("payload"))).withColumn(
        "order", F.from_json("payload", _ORDER_SCHEMA))
    price = F.col("order.price")
    reason = (F.when(~F.col("_is_obj"), F.lit(REJECT_BAD_JSON))
              .when(is_bad_number(price), F.lit("bad_price")))
    line = F.concat(F.coalesce(F.col("order.order_id"), F.lit("null")), F.lit(","),
                    F.coalesce(truncated_long(price).cast("string"), F.trim(price)))
    return (parsed.withColumn("reason", reason)
            .withColumn("line", F.when(F.col("reason").isNull(), line))
            .select(*RECORD_KEY, "payload", "line", "reason"))


def baskets(items: DataFrame) -> DataFrame:
    """``categories, orders``: every different set of categories bought in one
    order, with the number of orders that have it.

    Redelivered messages and repeated items change nothing.  Orders with equal
    sets are counted together, so later steps work on distinct sets only.
    """
    named = items.where(F.col("order_id").isNotNull() & F.col("goods_type").isNotNull())
    sets = named.groupBy("order_id").agg(F.sort_array(F.collect_set("goods_type")).alias("categories"))
    return sets.groupBy("categories").agg(F.count(F.lit(1)).alias("orders"))


def bought_together(counted: DataFrame, total: int) -> DataFrame:
    """Support, confidence and lift of every ordered pair of categories found
    in one basket.  ``counted`` is the result of :func:`baskets` and ``total``
    its number of orders."""
    single = (counted.select(F.explode("categories").alias("category"), "orders")
              .groupBy("category").agg(F.sum("orders").alias("_n")))
    first = counted.select("categories", "orders", F.explode("categories").alias("if_type"))
    pairs = (first.select("if_type", "orders", F.explode("categories").alias("then_type"))
             .where(F.col("if_type") != F.col("then_type"))
             .groupBy("if_type", "then_type").agg(F.sum("orders").alias("baskets")))
    both = (pairs.join(single.select(F.col("category").alias("if_type"), F.col("_n").alias("_if")), "if_type")
            .join(single.select(F.col("category").alias("then_type"), F.col("_n").alias("_then")), "then_type"))
    expected = F.col("_if").cast("double") * F.col("_then")
    return both.select("if_type", "then_type", "baskets",
                       (F.col("baskets") / F.lit(total)).alias("support"),
                       (F.col("baskets") / F.col("_if")).alias("confidence"),
                       (F.col("baskets").cast("double") * F.lit(total) / expected).alias("lift"))
