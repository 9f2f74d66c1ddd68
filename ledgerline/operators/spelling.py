"""Words that a searcher may have meant.

Terms near a token are found without comparing every pair.  If ``k`` edits turn one word
into another and the second is cut into ``k + 1`` segments, one segment is untouched and
stands in the first, moved by at most ``k`` characters.  So each term gives ``k + 1``
segments, each token the texts that could be one, and a join on equal text gives all
candidates, whose distance is then computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens shorter than this get no suggestions.
MIN_LENGTH = 3
#: Longest token that may differ by one edit only; longer ones may by two.
MAX_ONE_EDIT = 5
#: How many times as many articles must hold a suggestion as hold the token.
MORE_ARTICLES = 10
SUGGESTIONS = 3


def _segment_start(length: Column, i: Column, edits: Column) -> Column:
    return F.floor(i * length / (edits + 1)).cast("int")


def _segments(words: DataFrame, edits: int) -> DataFrame:
    """``(edits, length, i, segment)`` and the term, for terms long enough to have ``edits + 1`` segments."""
    k, i = F.lit(edits), F.col("i")
    start, end = _segment_start(F.col("length"), i, k), _segment_start(F.col("length"), i + 1, k)
    return (words.withColumn("length", F.length("term")).where(F.col("length") > edits)
            .withColumn("i", F.explode(F.sequence(F.lit(0), k)))
            .select(k.alias("edits"), "length", "i", F.substring("term", start + 1, end - start).alias("segment"),
                    "term", "articles"))


def _possible_segments(tokens: DataFrame) -> DataFrame:
    """The same key columns for each text in a token that can be a segment of a term within its edits."""
    k, i = F.col("edits"), F.col("i")
    start, end = _segment_start(F.col("length"), i, k), _segment_start(F.col("length"), i + 1, k)
    at = start + F.col("moved")
    return (tokens.withColumn("length", F.explode(F.sequence(F.length("token") - k, F.length("token") + k)))
            .withColumn("i", F.explode(F.sequence(F.lit(0), k)))
            .withColumn("moved", F.explode(F.sequence(-k, k)))
            .where((at >= 0) & (at + end - start <= F.length("token")))
            .select("token", "held", "edits", "length", "i", F.substring("token", at + 1, end - start).alias("segment"))
            .distinct())


def suggest(tokens: DataFrame, words: DataFrame) -> DataFrame:
    """Up to three better-known terms near each distinct ``token``: nearest first, then those
    that most articles hold.

    ``words`` has the number of ``articles`` that hold each ``term``.  A swap of two
    characters counts as two edits."""
    asked = (tokens.select("token").distinct().where(F.length("token") >= MIN_LENGTH)
             .join(words.select(F.col("term").alias("token"), F.col("articles").alias("held")), "token", "left")
             .withColumn("held", F.coalesce("held", F.lit(0)))
             .withColumn("edits", F.when(F.length("token") <= MAX_ONE_EDIT, 1).otherwise(2)))
    near = (_possible_segments(asked).join(_segments(words, 1).unionByName(_segments(words, 2)),
                                           ["edits", "length", "i", "segment"])
            .where((F.col("articles") >= 1) & (F.col("articles") >= MORE_ARTICLES * F.col("held")))
            .select("token", "edits", F.col("term").alias("suggestion"), "articles").distinct()
            .withColumn("distance", F.levenshtein("token", "suggestion"))
            .where(F.col("distance").between(1, F.col("edits"))))
    best = Window.partitionBy("token").orderBy("distance", F.col("articles").desc(), "suggestion")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= SUGGESTIONS)
            .select("token", "rank", "suggestion", "distance", "articles"))
