"""Articles from the content API: unpack landed responses, validate them
against the strict article schema and pick the newest accepted version.

A landed response body is JSON ``{"data": [article, ...]}`` or an error
response with a top-level ``error`` key (skipped whole).  An article is
accepted when exactly the six fields ``id, title, author, describe, content,
time`` are present and non-null and ``time`` is a real date-time written
``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Fields of an article, in their stored order.
ARTICLE_FIELDS = ["id", "title", "author", "describe", "content", "time"]
#: Fields stored as cells of family ``info`` (the id is the row key).
STORED_FIELDS = ["title", "author", "describe", "content", "time"]
#: Fields returned with a search hit (``content`` is searchable, not returned).
RETURNED_FIELDS = ["id", "title", "author", "describe", "time"]

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

_BODY_SCHEMA = T.StructType([T.StructField("data", T.ArrayType(T.StringType()))])
_ARTICLE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ARTICLE_FIELDS])


def _has_error_key(body) -> F.Column:
    return F.coalesce(F.array_contains(F.json_object_keys(body), "error"), F.lit(False))


def error_responses(responses: DataFrame) -> DataFrame:
    """Responses skipped because they carry an ``error`` key."""
    return responses.where(_has_error_key(F.col("body"))).select("fetch_id", "fetched_at", "body")


def article_elements(responses: DataFrame) -> DataFrame:
    """One row per element of ``data`` of each non-error response:
    ``fetch_id, pos, element`` (the element's JSON text).

    A response carries up to a hundred articles of up to tens of KB, so the
    elements are spread over tasks by hash before each is parsed and
    validated; otherwise all articles of a file split would be parsed by
    the one task that read it.
    """
    ok = responses.where(~_has_error_key(F.col("body")))
    data = F.from_json("body", _BODY_SCHEMA)["data"]
    return (ok.select("fetch_id", F.posexplode(data).alias("pos", "element"))
            .withColumn("pos", F.col("pos").cast("int"))
            .repartition("fetch_id", "pos"))


def ingest(responses: DataFrame) -> DataFrame:
    """The six text fields of every article element (NULL when absent)."""
    el = article_elements(responses)
    parsed = F.from_json("element", _ARTICLE_SCHEMA)
    return el.select("fetch_id", "pos", *[parsed[f].alias(f) for f in ARTICLE_FIELDS])


def parse_time(text) -> F.Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC; NULL unless a real date-time
    written exactly in that form."""
    return F.when(text.rlike(_TIME_SHAPE), F.try_to_timestamp(text, F.lit(TIME_FORMAT)))


def checked_elements(responses: DataFrame) -> DataFrame:
    """Article elements with their fields, ``published`` and ``reason``
    (NULL when accepted, else ``unknown_field``, ``missing_field`` or
    ``bad_date``)."""
    el = article_elements(responses)
    keys = F.json_object_keys("element")
    parsed = F.from_json("element", _ARTICLE_SCHEMA)
    out = el.select("fetch_id", "pos", "element", keys.alias("_keys"),
                    *[parsed[f].alias(f) for f in ARTICLE_FIELDS])
    unknown = F.size(F.array_except(F.coalesce("_keys", F.array().cast("array<string>")),
                                    F.array(*[F.lit(f) for f in ARTICLE_FIELDS]))) > 0
    missing = F.lit(False)
    for f in ARTICLE_FIELDS:
        missing = missing | F.col(f).isNull()
    published = parse_time(F.col("time"))
    reason = (F.when(F.col("_keys").isNull(), F.lit("not_an_object"))
              .when(unknown, F.lit("unknown_field"))
              .when(missing, F.lit("missing_field"))
              .when(published.isNull(), F.lit("bad_date")))
    return out.withColumn("published", published).withColumn("reason", reason).drop("_keys")


def rejected_articles(responses: DataFrame) -> DataFrame:
    """Elements that fail validation, with the reason."""
    return rejected_elements(checked_elements(responses))


def rejected_elements(checked: DataFrame) -> DataFrame:
    """:func:`rejected_articles` from the rows of :func:`checked_elements`."""
    return checked.where(F.col("reason").isNotNull()).select("fetch_id", "pos", "id", "reason", "element")


def accepted_articles(responses: DataFrame) -> DataFrame:
    """The newest accepted version of each article id: highest ``fetch_id``,
    then the latest position in that body."""
    return newest_accepted(checked_elements(responses))


def newest_accepted(checked: DataFrame) -> DataFrame:
    """:func:`accepted_articles` from the rows of :func:`checked_elements`."""
    ok = checked.where(F.col("reason").isNull())
    newest = ok.groupBy("id").agg(F.max_by(
        F.struct(*[c for c in ARTICLE_FIELDS if c != "id"], "published", "fetch_id"),
        F.struct("fetch_id", "pos")).alias("_a"))
    return newest.select("id", *[F.col(f"_a.{c}").alias(c) for c in ARTICLE_FIELDS if c != "id"],
                         "_a.published", "_a.fetch_id")


def queued_lookup(queue: DataFrame, articles: DataFrame) -> DataFrame:
    """The stored record of every queue entry whose id names an article."""
    stored = articles.select(F.col("id").alias("article_id"), "title", "author", "describe", "time")
    return queue.select("push_seq", "article_id").join(stored, "article_id").select(
        "push_seq", "article_id", "title", "author", "describe", "time")


def unknown_queue_entries(queue: DataFrame, articles: DataFrame) -> DataFrame:
    """Queue entries that name no accepted article."""
    return queue.join(articles.select(F.col("id").alias("article_id")), "article_id", "left_anti")
