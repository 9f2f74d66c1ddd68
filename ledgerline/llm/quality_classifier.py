"""Quality classifier: random-indexing word vectors pooled per document, then a
two-layer network with calibrated probabilities.

Each token has a fixed random index vector.  The word vector of a frequent one is
the sum of the index vectors around its occurrences in the training texts.  All other tokens
are known by their own index vector, found by hash, and what is learnt for their
shape.  A document is the mean of its word vectors.  Vectors are summed and documents
pooled in Spark tasks; the small network is fitted where the job is started, on
one vector for each row of a bounded sample of labelled documents, and its
temperature on a part of the sample that it has not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import free_name, ready_for_python, saved, table

#: Most labelled documents that the classifier is fitted on.
TRAINING_ROWS = 12_000
#: Most tokens that have a learnt word vector.
VOCABULARY = 8_000
DIMENSIONS = 48
HIDDEN = 32
#: Tokens to either side that count as context.
WINDOW = 2
#: A document is good if its score is at least this.
MIN_SCORE = 0.3
#: Parts in which vectors are summed before they are added up.
PARTS = 12

TOKENS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+").findall
SHAPES = ("<lower>", "<upper>", "<title>", "<mixed>", "<digits>", "<signs>")
#: Index vectors of tokens without a learnt one are sums of a row of each table, which
#: gives 2^24 different ones.
TABLE_BITS = 12


def random_vectors(n: int, seed: int) -> np.ndarray:
    """Sparse vectors of -1, 0 and 1."""
    rng = np.random.default_rng(seed)
    return np.where(rng.random((n, DIMENSIONS)) < 0.1, rng.choice([-1, 1], (n, DIMENSIONS)), 0).astype("f4")


_TABLES = random_vectors(1 << TABLE_BITS, 12), random_vectors(1 << TABLE_BITS, 13)


def own_vectors(tokens: list[str]) -> np.ndarray:
    """The index vector of each token, found by its hash."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), "u8", len(tokens))
    low = np.uint64((1 << TABLE_BITS) - 1)
    return _TABLES[0][hashes & low] + _TABLES[1][hashes >> np.uint64(TABLE_BITS) & low]


def shape(token: str) -> str:
    """The shape of a token without a learnt vector."""
    if not token[0].isalpha():
        return "<digits>" if token[0].isdigit() else "<signs>"
    if token.islower():
        return "<lower>"
    if token.isupper():
        return "<upper>"
    return "<title>" if token[1:].islower() else "<mixed>"


class TokenIds(dict):
    """Ids of tokens; unknown ones get that of their shape."""

    def __init__(self, tokens: list[str]):
        super().__init__((t, i) for i, t in enumerate(tokens))

    def __missing__(self, token: str) -> int:
        return self[shape(token)]

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """The ids of a text's tokens, the places of those without a learnt vector with
        their own ones, and how many tokens repeat the last."""
        tokens = TOKENS(text)
        ids = np.fromiter(map(self.__getitem__, tokens), "i4", len(tokens))
        rare = np.flatnonzero(ids < len(SHAPES))
        return ids, rare, own_vectors([tokens[i] for i in rare.tolist()]), sum(map(eq, tokens, tokens[1:]))


@dataclass
class QualityModel:
    """A fitted classifier; :meth:`score` gives probabilities for texts."""

    tokens: list[str]
    vectors: np.ndarray
    mean: np.ndarray = field(default=None)
    scale: np.ndarray = field(default=None)
    layers: tuple = ()
    temperature: float = 1.0

    def __post_init__(self):
        self.ids = TokenIds(self.tokens)

    def pool(self, text: str) -> np.ndarray:
        """The mean word vector of a text, with the share of repeated tokens
        and the logarithm of the length."""
        ids, _, own, repeats = self.ids.of(text)
        n = max(1, len(ids))
        counts = np.bincount(ids, minlength=len(self.tokens)).astype("f4")
        # Rows of both tables have a mean square length of a fifth of the dimensions.
        rare = own.sum(axis=0) / np.sqrt(0.2 * DIMENSIONS)
        return np.append((counts @ self.vectors + rare) / n, (repeats / n, np.log1p(len(ids)))).astype("f4")

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        logits = np.tanh((pooled - self.mean) / self.scale @ w1 + b1) @ w2 + b2
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -30, 30)))

    def score(self, texts: list[str]) -> np.ndarray:
        return self.probabilities(np.array([self.pool(t) for t in texts], "f4"))


def fit_network(model: QualityModel, x: np.ndarray, y: np.ndarray, epochs: int = 60) -> QualityModel:
    """Fit both layers on four fifths of the rows and the temperature on the rest.
    Without rows, or with labels of one kind, the score is their smoothed share."""
    rng = np.random.default_rng(7)
    order = rng.permutation(len(y))
    x, y = x[order], y[order].astype("f8")
    width = x.shape[1]
    share = (y.sum() + 1) / (len(y) + 1)
    model.mean = x.mean(0) if len(y) else np.zeros(width)
    model.scale = x.std(0) + 1e-6 if len(y) else np.ones(width)
    logit = np.log(share / (1 - share + 1e-3))
    params = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array(logit)]
    model.layers = tuple(params)
    if len(set(y)) < 2:
        return model
    z, cut = (x - model.mean) / model.scale, max(1, len(y) * 4 // 5)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(cut), max(1, cut // 64)):
            step += 1
            hidden = np.tanh(z[rows] @ params[0] + params[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ params[2] + params[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, params[2]) * (1 - hidden ** 2)
            gradients = (z[rows].T @ back + 1e-4 * params[0], back.sum(0),
                         hidden.T @ error + 1e-4 * params[2], error.sum())
            for p, g, (m, v) in zip(params, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    held = z[cut:] if cut < len(y) else z
    logits, truth = np.tanh(held @ params[0] + params[1]) @ params[2] + params[3], y[-len(held):]
    temperatures = np.geomspace(0.5, 5, 60)
    losses = [np.logaddexp(0, -(2 * truth - 1) * logits / t).mean() for t in temperatures]
    model.temperature = float(temperatures[int(np.argmin(losses))])
    return model


def _map_texts(df: DataFrame, schema: str, rows_of: Callable) -> DataFrame:
    """``rows_of`` gets an iterator over the texts of a task and yields tuples."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (t or "" for batch in batches for t in batch.column("text").to_pylist())
        rows = list(rows_of(texts))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return df.select("text").mapInArrow(run, schema)


def fit_classifier(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``max_rows`` documents (doc_id, text) that ``labels`` (doc_id,
    quality 0 or 1) covers, chosen by a hash of doc_id.

    Rows with a null id or label are ignored; a document with several labels
    counts as good if most of them say so.
    """
    spark = docs.sparkSession
    ready_for_python(spark)
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id")).limit(max_rows))
    # At most max_rows pairs of numbers are broadcast.
    sample = saved(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                   .join(F.broadcast(chosen), "doc_id").repartition(PARTS, "doc_id"), "quality-sample")

    def count_tokens(texts):
        counts = Counter()
        for text in texts:
            counts.update(set(TOKENS(text)))
        yield from counts.items()

    frequent = (_map_texts(sample, "token string, n long", count_tokens)
                .groupBy("token").agg(F.sum("n").alias("n")).where("n > 1")
                .orderBy(F.desc("n"), "token").limit(VOCABULARY).collect())
    tokens = [*SHAPES, *(r["token"] for r in frequent)]
    index = random_vectors(len(tokens), 11)

    def sum_contexts(texts):
        ids, total = TokenIds(tokens), np.zeros((len(tokens), DIMENSIONS), "f4")
        for text in texts:
            found, rare, own, _ = ids.of(text)
            around, context = index[found], np.zeros((len(found), DIMENSIONS), "f4")
            around[rare] += own
            for k in range(1, WINDOW + 1):
                context[k:] += around[:-k]
                context[:-k] += around[k:]
            np.add.at(total, found, context)
        yield (total.tobytes(),)

    # One array of fixed size from each of a fixed number of parts.
    parts = _map_texts(sample.coalesce(PARTS), "total binary", sum_contexts).collect()
    vectors = index + sum(np.frombuffer(p["total"], "f4").reshape(index.shape) for p in parts)
    model = QualityModel(tokens, (vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-6)).astype("f4"))
    shared = spark.sparkContext.broadcast(model)

    def pool(batches):
        for batch in batches:
            pooled = [shared.value.pool(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(pooled, pa.binary()), batch.column("label")], ["x", "label"])

    rows = sample.select("text", "label").mapInArrow(pool, "x binary, label int").collect()
    rows.sort(key=lambda r: (r["x"], r["label"]))
    x = np.frombuffer(b"".join(r["x"] for r in rows), "f4").reshape(-1, DIMENSIONS + 2)
    return fit_network(model, x, np.array([r["label"] for r in rows]))


def score_documents(docs: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """Every row of ``docs`` with its score (0 to 1) in ``column``, which replaces an
    existing one.  Only the text decides; a null text counts as an empty one."""
    ready_for_python(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score([t or "" for t in batch.column("text").to_pylist()]) \
                if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, column])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(score, f"{fields}, `{column}` double")


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn from; one id in five is held out, by crc32 of the id."""
    return labels.where("crc32(cast(doc_id as string)) % 5 != 0")


def score_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document: doc_id, held_out (not used to learn),
    score, predicted."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_classifier(docs, training_labels(table(spark, data_dir, "labels")))
    return score_documents(docs, model).select(
        "doc_id", F.expr("coalesce(crc32(cast(doc_id as string)) % 5 = 0, false)").alias("held_out"),
        F.col("quality_score").alias("score"), (F.col("quality_score") >= MIN_SCORE).cast("int").alias("predicted"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the classifier does not reject, all columns kept."""
    model = fit_classifier(docs, training_labels(table(spark, data_dir, "labels")))
    score = free_name(docs, "quality_score")
    return score_documents(docs, model, score).where(F.col(score) >= MIN_SCORE).drop(score)
