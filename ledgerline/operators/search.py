"""Full-text search over articles as DataFrame jobs.

The index is three tables built from the accepted articles:

* ``postings(field, term, id, tf, positions)``,
* ``lengths(id, field, dl)``: tokens per article field (0 for an empty one),
* ``field_stats(field, n_docs, avgdl)``.

Queries are DataFrames of ``(query_id, text)``; every matcher answers all of
them in one join against the postings and returns ``(query_id, id, score)``,
so matchers combine by join (must) and union (should) with no query
language or planner in between.  Query-side tables are small and are joined
to the postings, so a common term costs one pass over its postings, never a
shuffle of the corpus per query.

Tokens: the text is lower-cased; each Han character is one token; each
maximal run of other Unicode letters and digits is one token; everything
else separates tokens.  Relevance is BM25 with ``k1 = 1.2`` and ``b = 0.75``
over corpus-wide statistics.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators import search_blocks as B

#: Token pattern (Java regex): one Han character, or a run of other letters
#: and digits.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"

#: Searchable article fields.
SEARCH_FIELDS = ["title", "describe", "content"]

BM25_K1 = 1.2
BM25_B = 0.75
SCORE_DIGITS = 6

#: Tags put around a highlighted token.
HIGHLIGHT_PRE = "<font color='red'>"
HIGHLIGHT_POST = "</font>"


def tokens_of(text: Column) -> Column:
    """Array of the tokens of ``text`` (lower-cased)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def tokenize(docs: DataFrame, fields: Sequence[str] = SEARCH_FIELDS, id_col: str = "id") -> DataFrame:
    """``(id, field, pos, term)`` for every token of the given fields."""
    stacked = docs.select(F.col(id_col).alias("id"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields])).alias("_f"))
    return stacked.select("id", F.col("_f.field").alias("field"),
                          F.posexplode(tokens_of(F.col("_f.text"))).alias("pos", "term")).withColumn(
        "pos", F.col("pos").cast("int"))


def build_postings(tokens: DataFrame) -> DataFrame:
    """One row per (field, term, id): term frequency and sorted positions."""
    return tokens.groupBy("field", "term", "id").agg(
        F.count(F.lit(1)).alias("tf"), F.sort_array(F.collect_list("pos")).alias("positions"))


#: Documents whose tokens are grouped at a time.
DOCUMENTS_AT_ONCE = 200


def document_postings(docs: DataFrame, fields: Sequence[str] = SEARCH_FIELDS) -> DataFrame:
    """The rows of :func:`build_postings` for ``docs`` of one row per ``id``, with the length ``dl``
    of the field, and ``first_field`` true for one field of each article that holds the term.

    All tokens of a document lie in one row, so a few documents at a time are grouped as
    arrays: neither a shuffle nor a sort of all tokens is needed."""
    names = pa.array(fields, pa.string())

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_AT_ONCE):
                yield _grouped(batch.slice(start, DOCUMENTS_AT_ONCE), names)

    return docs.select("id", *[tokens_of(F.col(f)).alias(f"terms_{i}") for i, f in enumerate(fields)]).mapInArrow(
        group, "field string, term string, id string, tf long, positions array<int>, dl long, first_field boolean")


def _grouped(docs: pa.RecordBatch, fields: pa.Array) -> pa.RecordBatch:
    """The postings of ``docs``: an id, then the tokens of each of ``fields``."""
    tokens = docs.columns[1:]
    lengths = np.concatenate([pc.fill_null(t.value_lengths(), 0).to_numpy() for t in tokens]).astype("i8")
    coded = pa.concat_arrays([t.flatten() for t in tokens]).dictionary_encode()
    text = np.repeat(np.arange(len(lengths)), lengths)  # its number: all documents' first field, then the next
    position = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    field, doc = np.divmod(text, len(docs))
    term_of_doc = doc * len(coded.dictionary) + coded.indices.to_numpy()
    order = np.lexsort((field, term_of_doc))  # stable: positions stay ascending
    key = term_of_doc[order] * len(fields) + field[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    ends, at = np.append(starts, len(order)), order[starts]
    return pa.RecordBatch.from_arrays([
        fields.take(pa.array(field[at])), coded.dictionary.take(coded.indices.take(pa.array(at))),
        docs["id"].take(pa.array(doc[at])), pa.array(np.diff(ends), pa.int64()),
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(position[order], pa.int32())),
        pa.array(lengths[text[at]]), pa.array(np.diff(term_of_doc[at], prepend=-1) != 0)],
        ["field", "term", "id", "tf", "positions", "dl", "first_field"])


def field_lengths(docs: DataFrame, postings: DataFrame, fields: Sequence[str] = SEARCH_FIELDS) -> DataFrame:
    """Tokens per article field (the sum of its term frequencies), 0 for a
    field without tokens."""
    all_fields = docs.select("id", F.explode(F.array(*[F.lit(f) for f in fields])).alias("field"))
    counted = postings.groupBy("id", "field").agg(F.sum("tf").alias("dl"))
    return all_fields.join(counted, ["id", "field"], "left").select(
        "id", "field", F.coalesce("dl", F.lit(0)).cast("bigint").alias("dl"))


def term_stats(postings: DataFrame) -> DataFrame:
    """The term dictionary: per field and term, the number of articles
    holding it (``df``)."""
    return postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))


def term_articles(postings: DataFrame) -> DataFrame:
    """Per term, the number of ``articles`` holding it in any field.  Postings that lie together
    by article are counted without a shuffle of them, as are those of :func:`document_postings`."""
    if "first_field" in postings.columns:
        return postings.where("first_field").groupBy("term").agg(F.count(F.lit(1)).alias("articles"))
    return (postings.groupBy("id", "term").agg(F.count(F.lit(1)).alias("_fields"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("articles")))


def field_stats(lengths: DataFrame) -> DataFrame:
    """Per field: number of articles that have a token in it, and their mean length."""
    return lengths.where(F.col("dl") > 0).groupBy("field").agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"))


def query_terms(queries: DataFrame, text_col: str = "search_key") -> DataFrame:
    """Distinct tokens of each query: ``(query_id, term)``."""
    return queries.select("query_id", F.explode(F.array_distinct(tokens_of(F.col(text_col)))).alias("term"))


def query_positions(queries: DataFrame, text_col: str = "search_key") -> DataFrame:
    """Tokens of each query in order, repeats kept: ``(query_id, qpos, term)``
    plus ``n_terms``, the query's token count."""
    toks = queries.select("query_id", tokens_of(F.col(text_col)).alias("_t")).where(F.size("_t") > 0)
    return toks.select("query_id", F.size("_t").alias("n_terms"),
                       F.posexplode("_t").alias("qpos", "term"))


def scoring_postings(postings: DataFrame, lengths: DataFrame | None, dictionary: DataFrame) -> DataFrame:
    """Postings with what scoring needs beside them: the length ``dl`` of the
    field and the document frequency ``df`` of the term.  Joined once when
    the index is written, so that no search joins them again.  Postings that have
    their ``dl`` need no ``lengths``."""
    if lengths is not None:
        postings = postings.join(lengths, ["id", "field"])
    return postings.join(dictionary, ["field", "term"]).select(
        "field", "term", "id", "tf", "positions", "dl", "df")


def field_scores(terms: DataFrame, postings: DataFrame, stats: DataFrame,
                 fields: Sequence[str] = SEARCH_FIELDS) -> DataFrame:
    """BM25 score of every article field holding a query term:
    ``(query_id, id, field, score, matched)``, ``matched`` = distinct query
    terms found in the field.

    ``postings`` are those of :func:`scoring_postings`: one join finds and
    scores the hits.  The statistics have one row per field and are broadcast.
    """
    p = postings.where(F.col("field").isin(list(fields))).select("field", "term", "id", "tf", "dl", "df")
    hits = terms.join(p, "term").join(F.broadcast(stats), "field")
    return hits.groupBy("query_id", "id", "field").agg(
        F.sum(_term_score()).alias("score"), F.count(F.lit(1)).alias("matched"))


def term_parts(postings: DataFrame, stats: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``(field, term, id, part)``: what each term adds to the score of an article field.
    ``field`` is the field's place in ``fields``."""
    names = F.array(*[F.lit(f) for f in fields])
    return (postings.where(F.col("field").isin(list(fields))).select("field", "term", "id", "tf", "dl", "df")
            .join(F.broadcast(stats), "field")
            .select((F.array_position(names, F.col("field")) - 1).cast("int").alias("field"), "term", "id",
                    _term_score().alias("part")))


def _term_score() -> Column:
    """What one term adds to the score of an article field."""
    n, dfc, tf = F.col("n_docs"), F.col("df"), F.col("tf")
    idf = F.log(1 + (n - dfc + 0.5) / (dfc + 0.5))
    norm = tf + BM25_K1 * (1 - BM25_B + BM25_B * F.col("dl") / F.col("avgdl"))
    return idf * (BM25_K1 + 1) * tf / norm


def score_bounds(postings: DataFrame, stats: DataFrame, limit: int) -> DataFrame:
    """Per field and term, what the term adds at most (``highest``) and what it adds in
    the article that comes ``limit``-th by it (``nth``, 0 with fewer articles).

    Each task keeps its best ``limit`` articles of a term before the shuffle."""
    by_score = Window.partitionBy("field", "term").orderBy(F.desc("part"))
    best = (postings.select("field", "term", "tf", "dl", "df").join(F.broadcast(stats), "field")
            .select("field", "term", _term_score().alias("part"))
            .withColumn("_n", F.row_number().over(by_score)).where(F.col("_n") <= F.lit(limit)))
    return best.groupBy("field", "term").agg(
        F.max("part").alias("highest"), F.max(F.when(F.col("_n") == limit, F.col("part")).otherwise(0.0)).alias("nth"))


def hopeful_parts(terms: DataFrame, postings: DataFrame, stats: DataFrame, bounds: DataFrame) -> DataFrame:
    """The term scores that can matter for each query's best ``limit`` articles (that of
    :func:`score_bounds`): ``(query_id, id, field, part)``.

    One term alone already gives ``limit`` articles a score of ``nth``, so no article below
    that is among the best.  A row is left out if it stays below even with the highest
    scores of all other terms of the query.  An article among the best keeps all rows of its best
    field; others can only lose score.  So a common term costs few rows after the join.
    """
    per_field = Window.partitionBy("query_id", "field")
    known = terms.join(bounds, "term")
    needed = known.select("query_id", "field", "term", (
        F.max("nth").over(Window.partitionBy("query_id")) - (F.sum("highest").over(per_field) - F.col("highest"))
        - F.lit(2 * 10.0 ** -SCORE_DIGITS)).alias("_least"))  # equal once rounded: the id decides
    rows = postings.select("field", "term", "id", "tf", "dl", "df").join(F.broadcast(stats), "field")
    return (needed.join(rows.select("field", "term", "id", _term_score().alias("part")), ["field", "term"])
            .where(F.col("part") >= F.col("_least")).select("query_id", "id", "field", "part"))


def same_tokens(queries: DataFrame, text_col: str = "search_key") -> DataFrame:
    """``queries`` with ``asked_as``: the lowest ``query_id`` among those with the same
    distinct tokens, which have the same hits.  So each search is answered once."""
    tokens = queries.withColumn("_tokens", F.array_sort(F.array_distinct(tokens_of(F.col(text_col)))))
    first = tokens.where(F.size("_tokens") > 0).groupBy("_tokens").agg(F.min("query_id").alias("asked_as"))
    return tokens.join(first, "_tokens", "left").drop("_tokens")


def rounded(score: Column) -> Column:
    """Scores are reported rounded to six decimals."""
    return F.round(score, SCORE_DIGITS)


def any_term(scores: DataFrame, field: str) -> DataFrame:
    """Hits of one field where any query token matches (raw field score)."""
    return scores.where(F.col("field") == field).select("query_id", "id", "score")


def every_term(scores: DataFrame, terms: DataFrame, field: str) -> DataFrame:
    """Hits of one field holding every distinct query token."""
    n_terms = terms.groupBy("query_id").agg(F.count(F.lit(1)).alias("_n"))
    return (scores.where(F.col("field") == field).join(n_terms, "query_id")
            .where(F.col("matched") == F.col("_n")).select("query_id", "id", "score"))


def best_field(scores: DataFrame) -> DataFrame:
    """Multi-field match: each article scores by its best field (rounded)."""
    return scores.groupBy("query_id", "id").agg(
        F.round(F.max("score"), SCORE_DIGITS).alias("score"))


def phrase(positions: DataFrame, postings: DataFrame, dictionary: DataFrame, field: str) -> DataFrame:
    """Articles whose ``field`` holds the query tokens adjacent and in order,
    with the number of start positions where the whole phrase occurs.

    Each block of articles looks for the phrases in its own positions, from the rarest
    term of a phrase on.  Phrases with a term that the field never holds are left out.
    """
    known = dictionary.where(F.col("field") == field).select("term")
    absent = positions.join(known, "term", "left_anti").select("query_id").distinct()
    return B.phrase_hits(positions.join(absent, "query_id", "left_anti"), postings.where(F.col("field") == field))


def exact_term(queries: DataFrame, postings: DataFrame, field: str, text_col: str = "search_key") -> DataFrame:
    """Unanalysed term query: the key as is must equal a token of ``field``."""
    p = postings.where(F.col("field") == field).select("term", "id")
    q = queries.where(F.col(text_col).isNotNull()).select("query_id", F.col(text_col).alias("term"))
    # Of the two, only the few searches can repeat: a posting is one row for each term and article.
    return q.distinct().join(p, "term").select("query_id", "id", F.lit(1.0).alias("score"))


def _like_pattern(key: Column) -> Column:
    """SQL LIKE pattern of a wildcard key: ``*`` any run, ``?`` one
    character, everything else literal."""
    escaped = F.regexp_replace(key, r"([\\%_])", r"\\$1")
    return F.regexp_replace(F.regexp_replace(escaped, r"\*", "%"), r"\?", "_")


def _anchor(key: Column) -> Column:
    """Two adjacent literal characters of a wildcard key, else one, else the
    empty string: text that every matching term holds."""
    pair, single = F.regexp_extract(key, r"([^*?]{2})", 1), F.regexp_extract(key, r"([^*?])", 1)
    return F.when(pair != "", pair).otherwise(single)


def _anchors_within(term: Column) -> Column:
    """Every anchor a pattern matching ``term`` can have."""
    at = F.sequence(F.lit(1), F.length(term))
    return F.array_distinct(F.concat(F.array(F.lit("")),
                                     F.transform(at, lambda i: F.substring(term, i, F.lit(1))),
                                     F.transform(at, lambda i: F.substring(term, i, F.lit(2)))))


#: Folders of the stored character grams; a search reads those of its patterns only.
GRAM_FOLDERS = 32


def _gram_folder(gram: Column) -> Column:
    return F.pmod(F.xxhash64(gram), F.lit(GRAM_FOLDERS)).cast("int")


def term_grams(dictionary: DataFrame) -> DataFrame:
    """The terms of each field by the one or two adjacent characters they hold (and by
    the empty text), with the ``folder`` that a gram is stored in."""
    return (dictionary.select("field", "term", F.explode(_anchors_within(F.col("term"))).alias("gram"))
            .withColumn("folder", _gram_folder(F.col("gram"))))


def wildcard(queries: DataFrame, postings: DataFrame, field: str, text_col: str = "search_key",
             grams: DataFrame | None = None) -> DataFrame:
    """Wildcard query against the tokens of ``field``, answered on the field's
    vocabulary (distinct terms), then mapped back to articles.

    Each distinct pattern joins the vocabulary on literal text that a match
    must hold, so only terms with that text are tested.  A pattern of
    wildcards alone is tested against every term, nearly all of which it matches.
    ``grams`` are those of :func:`term_grams` as stored; without them they are made
    from the postings.
    """
    in_field = postings.where(F.col("field") == field).select("field", "term", "id")
    if grams is None:
        grams = term_grams(in_field.select("field", "term").distinct())
    keyed = queries.where(F.col(text_col).endswith("*")).select("query_id", F.col(text_col).alias("key"))
    patterns = (keyed.select("key").distinct()
                .select("key", _like_pattern(F.col("key")).alias("pattern"), _anchor(F.col("key")).alias("gram"))
                .withColumn("folder", _gram_folder(F.col("gram"))))
    matched = (grams.where(F.col("field") == field).join(patterns, ["folder", "gram"])
               .where(F.expr("term LIKE pattern ESCAPE '\\\\'")).select("key", "term"))
    parts = in_field.select(F.lit(0).alias("field"), "term", "id", F.lit(1.0).alias("part"))
    hits = B.every_hit(keyed.join(matched, "key").select("query_id", "term").distinct(), parts, B.best_of_fields, 1, SCORE_DIGITS)
    return hits.withColumn("score", F.lit(1.0))


def rank_within(hits: DataFrame, limit: int | None = None, rank_col: str = "rank",
                query_col: str = "query_id") -> DataFrame:
    """Rank each query's hits by score (rounded) descending, then id.

    With a literal ``limit`` Spark keeps only the best ``limit`` rows per
    query in each task before the shuffle, so a query matching the whole
    corpus sends at most ``limit`` rows per task.
    """
    w = Window.partitionBy(query_col).orderBy(F.round("score", SCORE_DIGITS).desc(), F.col("id").asc())
    ranked = hits.withColumn(rank_col, F.row_number().over(w))
    if limit is not None:
        ranked = ranked.where(F.col(rank_col) <= F.lit(int(limit)))
    return ranked


def highlight(text: Column, terms: Column) -> Column:
    """Wrap each token of ``text`` whose lower-cased form is in ``terms`` (an
    array of query tokens) in the highlight tags; other text is unchanged.

    Each piece is the text before a token with the token itself; a last piece
    holds what follows the last token.
    """
    pieces = F.regexp_extract_all(text, F.lit(f"(?s)(.*?)({TOKEN_PATTERN}|\\z)"), 0)

    def wrap(piece: Column) -> Column:
        token = F.regexp_extract(piece, f"({TOKEN_PATTERN})\\z", 1)
        before = F.substring(piece, F.lit(1), F.length(piece) - F.length(token))
        return F.when((token != "") & F.array_contains(terms, F.lower(token)),
                      F.concat(before, F.lit(HIGHLIGHT_PRE), token, F.lit(HIGHLIGHT_POST))).otherwise(piece)

    return F.when(F.coalesce(F.size(terms), F.lit(0)) > 0, F.array_join(F.transform(pieces, wrap), "")).otherwise(text)
