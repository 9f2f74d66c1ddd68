"""Quality rules: counts per document, and a line labeller for the rest.

A linear-chain conditional random field marks each line of a text as content or
boilerplate (Viterbi decoding).  A document is kept if it passes the base rules
and enough of its words stand in content lines.  The field is trained on labelled
documents: lines of good documents are content; lines of bad ones are boilerplate
unless the field, fitted once, holds them for content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import free_name, ready_for_python, table

MIN_WORDS = 50
#: Most words in repeated 3-word windows, per hundred.
MAX_REPEATED = 50
SYMBOLS = b"#*$%&|<>"
#: Least share of words in content lines.
MIN_CONTENT = 0.5
#: Most labelled documents that the field is trained on, and most lines of a run of them.
TRAINING_ROWS = 1_500
TRAINING_LINES = 60
#: Runs of lines that the field is trained on at most.
TRAINING_RUNS = 6_000

SPACES = b" \t\n\r\x0b\x0c"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = bytes(range(48, 58))
CONTENT, BOILERPLATE = 0, 1


def without(text: bytes, chars: bytes) -> int:
    """How many bytes of ``text`` are in ``chars``."""
    return len(text) - len(text.translate(None, chars))


def line_features(line: bytes, words: list[bytes]) -> tuple[float, ...]:
    """What the field sees of a line that has words."""
    n, size = len(words), len(line)
    letters = without(line, LETTERS) + 1
    return (1.0, min(n, 40) / 40, without(line, SYMBOLS) / size, without(line, UPPER) / letters,
            without(line, DIGITS) / size, 1 - len(set(words)) / n, 1 - letters / (size + 1),
            float(line.rstrip()[-1:] in b".!?"))


FEATURES = 8


def base_counts(text: str) -> tuple[tuple[int, ...], list[bytes], list[list[bytes]]]:
    """``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` of a text,
    its lines with words, and the words of each.  Words are runs of anything but
    ASCII white space; lines end at ``\\n``."""
    raw = text.encode()
    lines = [(line, words) for line in raw.split(b"\n") if (words := line.split())]
    ids: dict[bytes, int] = {}
    numbers = [ids.setdefault(w, len(ids)) for _, words in lines for w in words]
    n, repeated = len(numbers), 0
    if n > 3:
        w = np.array(numbers, "i8")
        # Two steps, as three word numbers of a long text don't fit one integer.
        pairs = np.unique(w[:-1] * len(ids) + w[1:], return_inverse=True)[1]
        _, which, counts = np.unique(pairs[:-1] * len(ids) + w[2:], return_inverse=True, return_counts=True)
        twice = counts[which] > 1
        covered = np.zeros(n, bool)
        for k in range(3):
            covered[k:k + n - 2] |= twice
        repeated = int(covered.sum())
    return ((n, len(text) - without(raw, SPACES), without(raw, SYMBOLS),
             len(lines) - len({line for line, _ in lines}), repeated),
            [line for line, _ in lines], [words for _, words in lines])


def base_failed(counts: tuple[int, ...]) -> bool:
    return counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED * counts[0]


@dataclass
class LineField:
    """A linear-chain conditional random field with two states."""

    weights: np.ndarray
    """Feature weights, one row for each state."""
    moves: np.ndarray
    """Score of going from one state (row) to the next (column)."""

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely state of each line (Viterbi)."""
        (aa, ab), (ba, bb) = self.moves.tolist()
        a = b = 0.0
        back = []
        for i, (x, y) in enumerate((features @ self.weights.T).tolist()):
            if i:
                from_a, from_b = a + aa >= b + ba, a + ab >= b + bb
                back.append((0 if from_a else 1, 0 if from_b else 1))
                a, b = x + (a + aa if from_a else b + ba), y + (a + ab if from_b else b + bb)
            else:
                a, b = x, y
        state = int(b > a)
        states = [state]
        for step in reversed(back):
            state = step[state]
            states.append(state)
        return np.array(states[::-1])

    def content_share(self, lines: list[bytes], words: list[list[bytes]]) -> float:
        """The share of a text's words that stand in content lines; 0 for a text
        without words."""
        if not lines:
            return 0.0
        sizes = np.array([len(w) for w in words])
        states = self.decode(np.array([line_features(*x) for x in zip(lines, words)]))
        return float(sizes[states == CONTENT].sum() / sizes.sum())


def fit_field(texts: list[np.ndarray], good: np.ndarray, steps: int = 100) -> LineField:
    """Fit on the line features of each text and whether the text is good.
    Without texts, or without bad ones, every line is content."""
    field = LineField(np.zeros((2, FEATURES)), np.zeros((2, 2)))
    if not len(texts) or good.all() or not good.any():
        field.weights[CONTENT, 0] = 1.0
        return field
    longest = max(map(len, texts))
    x = np.zeros((len(texts), longest, FEATURES))
    real = np.zeros((len(texts), longest), bool)
    for i, t in enumerate(texts):
        x[i, :len(t)], real[i, :len(t)] = t, True
    states = np.where(good[:, None], CONTENT, BOILERPLATE) * np.ones((1, longest), int)
    # Good and bad texts weigh the same.
    weight = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))[:, None]
    # First each line on its own, then the chain.
    lines = np.ones((int(real.sum()), 1), bool)
    _climb(field, x[real][:, None], lines, states[real][:, None], (weight * real)[real][:, None], 2 * steps)
    content = (x @ field.weights.T).argmax(-1) == CONTENT
    _climb(field, x, real, np.where(~good[:, None] & content, CONTENT, states), weight, steps)
    return field


def _climb(field: LineField, x, real, states, weight, steps: int) -> None:
    """Raise the conditional likelihood of ``states`` by gradient steps."""
    n, longest, _ = x.shape
    truth = np.eye(2)[states] * real[..., None]
    both = real[:, 1:] & real[:, :-1]
    true_moves = np.einsum("nti,ntj,nt->ij", truth[:, :-1], truth[:, 1:], both * weight)
    total = (real * weight).sum()
    speed = [np.zeros_like(field.weights), np.zeros_like(field.moves)]
    for _ in range(steps):
        emit = x @ field.weights.T
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, longest):
            ahead[:, t] = emit[:, t] + np.logaddexp(ahead[:, t - 1, :1] + field.moves[0],
                                                    ahead[:, t - 1, 1:] + field.moves[1])
        for t in range(longest - 2, -1, -1):
            after = emit[:, t + 1] + behind[:, t + 1]
            step = np.logaddexp(after[:, :1] + field.moves[:, 0], after[:, 1:] + field.moves[:, 1])
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        joint = ahead + behind
        norm = np.logaddexp(joint[..., 0], joint[..., 1])
        likely = np.exp(joint - norm[..., None]) * real[..., None]
        gradient = np.einsum("nts,ntf,nt->sf", truth - likely, x, weight * real) / total
        speed[0] += 0.2 * (gradient - 1e-4 * field.weights - speed[0])
        field.weights += 10 * speed[0]
        if longest > 1:
            pairs = np.exp(ahead[:, :-1, :, None] + field.moves + (emit + behind)[:, 1:, None, :]
                           - norm[:, :-1, None, None])
            moves = (true_moves - np.einsum("ntij,nt->ij", pairs, both * weight)) / total
            speed[1] += 0.2 * (moves - 1e-2 * field.moves - speed[1])
            field.moves += 3 * speed[1]


def train_field(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS,
                max_runs: int = TRAINING_RUNS) -> LineField:
    """Train on at most ``max_rows`` documents that ``labels`` covers, chosen by a
    hash of doc_id.  Longer ones are cut into runs of :data:`TRAINING_LINES` lines, of which
    at most ``max_runs`` take part, chosen by a hash of their features."""
    ready_for_python(docs.sparkSession)
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg((F.avg("quality") >= 0.5).alias("good"))
              .orderBy(F.xxhash64("doc_id")).limit(max_rows))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels = [], []
            for text, good in zip(batch.column("text").to_pylist(), batch.column("good").to_pylist()):
                _, lines, words = base_counts(text)
                seen = [line_features(*x) for x in zip(lines, words)]
                for start in range(0, len(seen), TRAINING_LINES):
                    rows.append(np.array(seen[start:start + TRAINING_LINES], "f4").tobytes())
                    labels.append(good)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(labels, pa.bool_())], ["x", "good"])

    sample = docs.join(F.broadcast(chosen), "doc_id").where("text is not null").select("text", "good")
    runs = sample.mapInArrow(features, "x binary, good boolean").orderBy(F.xxhash64("x", "good")).limit(max_runs)
    rows = sorted((bytes(r["x"]), r["good"]) for r in runs.collect())
    return fit_field([np.frombuffer(x, "f4").reshape(-1, FEATURES) for x, _ in rows],
                     np.array([good for _, good in rows], bool))


RESULT = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_documents(docs: DataFrame, field: LineField, min_content: float = MIN_CONTENT,
                    column: str = "rules") -> DataFrame:
    """Every row of ``docs`` with a struct in ``column``, which replaces an existing
    one: the counts, base_failed, content_share and kept.  A null text has no words."""
    ready_for_python(docs.sparkSession)
    others = docs.drop(column)
    kind = pa.struct([*((name, pa.int64()) for name in RESULT), ("base_failed", pa.bool_()),
                      ("content_share", pa.float64()), ("kept", pa.bool_())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                counts, lines, words = base_counts(text or "")
                failed, share = base_failed(counts), field.content_share(lines, words)
                rows.append({**dict(zip(RESULT, counts)), "base_failed": failed, "content_share": share,
                             "kept": not failed and share >= min_content})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], [*batch.schema.names, column])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others.schema)
    counts = ", ".join(f"{name}: bigint" for name in RESULT)
    return others.mapInArrow(judge, f"{fields}, `{column}` struct<{counts}, base_failed: boolean, "
                                    "content_share: double, kept: boolean>")


def judge_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and the verdict for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    field = train_field(docs, table(spark, data_dir, "labels"))
    return judge_documents(docs, field).select("doc_id", "rules.*")


def keep_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the rules keep, all columns kept.  The field learns from
    the stored documents, as ``docs`` may hold good ones only."""
    field = train_field(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    rules = free_name(docs, "rules")
    return judge_documents(docs, field, column=rules).where(F.col(rules)["kept"]).drop(rules)
