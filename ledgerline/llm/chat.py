"""Chat formatting: one training text per conversation, with its loss mask.

The turns of a conversation are sorted, adjacent turns of one role share one
header, and everything is joined by Spark expressions.

Template: ``<|role|>ROLE<|text|>TEXT<|next|>TEXT<|end|>`` for each run of turns
of one role.  Control strings all start with ``<|``.  Inside roles and texts
``<|`` becomes ``<\\|`` (and ``<\\|`` becomes ``<\\\\|``, and so on), so no text can
forge a marker and :func:`unescape` restores it exactly.

A conversation becomes one row, as its text is one value; its size is bounded
by what fits one string.  Hot conversations differ in number of turns only, and
every step is linear in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import table

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without any control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``segments``.

    ``turns`` has conv_id, turn, role, text; further columns are ignored.
    ``segments`` is an array of (text, in_loss) whose texts joined give
    ``formatted``; ``in_loss`` marks the texts of ``loss_roles``.

    Null roles and texts count as empty.  Null turns come first, ties are
    ordered by role and text, and repeated rows stay repeated turns.  Rows
    without conv_id form one conversation.
    """
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))).alias("turns"))
    role_at = lambda i: F.get(F.col("turns"), i).getField("role")
    # A run starts wherever the role changes; the start of the next run ends it.
    runs = (sorted_turns
            .withColumn("starts", F.filter(
                F.sequence(F.lit(0), F.size("turns") - 1),
                lambda i: (i == 0) | (role_at(i) != role_at(i - 1))))
            .withColumn("merged", F.transform("starts", lambda start, k: F.struct(
                role_at(start).alias("role"),
                F.transform(
                    F.slice("turns", start + 1,
                            F.coalesce(F.get(F.col("starts"), k + 1), F.size("turns")) - start),
                    lambda t: t.getField("text")).alias("texts")))))

    def segment(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    def run_segments(run: Column) -> Column:
        head = segment(F.concat(F.lit(ROLE), escape(run.getField("role")), F.lit(TEXT)), F.lit(False))
        texts = F.flatten(F.transform(run.getField("texts"), lambda text, i: F.array(
            segment(F.when(i > 0, F.lit(NEXT)).otherwise(F.lit("")), F.lit(False)),
            segment(escape(text), run.getField("role").isin(*loss_roles)))))
        return F.concat(F.array(head), texts, F.array(segment(F.lit(END), F.lit(False))))

    return (runs.withColumn("segments", F.filter(
                F.flatten(F.transform("merged", run_segments)),
                lambda s: s.getField("text") != ""))
            .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"))


def parse_formatted(formatted: Column) -> Column:
    """The turns inside a formatted text: an array of (role, text), one for
    each original turn."""
    runs = F.transform(F.filter(F.split(formatted, r"<\|role\|>"), lambda run: run != ""),
                       lambda run: F.split(run, r"<\|text\|>|<\|next\|>|<\|end\|>"))
    return F.flatten(F.transform(runs, lambda parts: F.transform(
        F.slice(parts, 2, F.size(parts) - 2),
        lambda text: F.struct(unescape(F.get(parts, 0)).alias("role"), unescape(text).alias("text")))))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.getField("in_loss")),
                                    lambda s: unescape(s.getField("text"))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: number and digest of the turns, and
    length and digest of the text under the loss mask."""
    return (formatted
            .withColumn("read_turns", parse_formatted(F.col("formatted")))
            .withColumn("loss", loss_text(F.col("segments")))
            .select(
                "conv_id",
                F.size("read_turns").cast("long").alias("n_turns"),
                F.sha2(F.array_join(F.transform("read_turns", lambda t: F.concat(
                    t.getField("role"), F.lit("\n"), t.getField("text"), F.lit("\n"))), ""), 256)
                .alias("turns_sha256"),
                F.char_length("loss").cast("long").alias("loss_chars"),
                F.sha2("loss", 256).alias("loss_sha256"),
                F.char_length("formatted").cast("long").alias("formatted_chars")))


def format_conversations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training text and loss mask of every conversation."""
    return format_conversations(table(spark, data_dir, "conversations"))
