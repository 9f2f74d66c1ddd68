"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch holds every shingle hash in the lowest ``1/scale`` of the hash range.
Unlike a fixed number of minima, it grows with the text, so the sketches of a
short and a very long document can be compared, and the sketch of a union is
the union of sketches, apart from short texts without a low hash.  Everything is Spark expressions; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import SPACE, table

SHINGLE_WORDS = 5
#: One shingle hash in this many is kept.
SCALE = 4


def _limit(scale: int) -> int:
    """Hashes below this are kept."""
    return -(1 << 63) + (1 << 64) // scale


def add_sketch(df: DataFrame, text: str, sketch: str, words: int = SHINGLE_WORDS,
               scale: int = SCALE) -> DataFrame:
    """Add column ``sketch``: the sorted shingle hashes kept for column ``text``.

    ``scale`` is 2 or more.  A text with fewer words than a shingle is one
    shingle.  A text of which no hash is low enough keeps its lowest, so only
    texts without words (or null) have an empty sketch.
    """
    hashes, shingles, low = (f"{sketch}_{x}" for x in ("words", "shingles", "low"))
    limit = _limit(scale)
    at = lambda i: F.get(F.col(hashes), i)
    return (df
            .withColumn(hashes, F.transform(
                F.filter(F.split(F.coalesce(F.col(text), F.lit("")), f"[{SPACE}]+"), lambda w: w != ""),
                lambda w: F.xxhash64(w)))
            .withColumn(shingles, F.when(F.size(hashes) == 0, F.array().cast("array<long>")).otherwise(
                F.transform(F.sequence(F.lit(0), F.greatest(F.size(hashes) - words, F.lit(0))),
                            lambda i: F.xxhash64(*(at(i + k) for k in range(words))))))
            .withColumn(low, F.filter(shingles, lambda h: h < F.lit(limit)))
            .withColumn(sketch, F.when((F.size(low) == 0) & (F.size(shingles) > 0),
                                       F.array(F.array_min(shingles)))
                        .otherwise(F.sort_array(F.array_distinct(low))))
            .drop(hashes, shingles, low))


def fingerprint_text(sketch: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of two texts, 0
    to 1.  Two texts without words are alike."""
    common = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - common
    return F.when(total == 0, F.lit(1.0)).otherwise(common / total)


def containment(a: Column, b: Column, scale: int = SCALE) -> Column:
    """Estimated share of the shingles of ``a`` that occur in ``b``; 1 for an
    ``a`` without words.

    The only hash of a text without low ones is kept by few other sketches.  If ``b`` lacks it,
    nothing is known about such an ``a``, and the result is null."""
    common = F.size(F.array_intersect(a, b))
    unknown = (common == 0) & (F.get(a, F.lit(0)) >= F.lit(_limit(scale)))
    return (F.when(F.size(a) == 0, F.lit(1.0)).when(unknown, F.lit(None).cast("double"))
            .otherwise(common / F.size(a)))


def fingerprint_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return add_sketch(docs, "text", "sketch").select(
        "doc_id", fingerprint_text(F.col("sketch")).alias("fingerprint"))
