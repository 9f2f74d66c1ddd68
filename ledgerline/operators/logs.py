"""Collected log lines: multi-line event merging, noise filtering, tagging
and formatting.

A log line is ``(host, file, line_no, message, collected_at)``.  Application
events start with an ISO-like timestamp; stack traces and other continuation
lines belong to the event before them.  Merging runs before filtering, so an
ERROR event whose trace mentions ``INFO`` is dropped whole.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A line starting with this pattern starts a new event.
EVENT_START = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:?\d{2}"

#: Events or lines containing any of these texts (case-sensitive, anywhere)
#: are noise.
NOISE_WORDS = ["DEBUG", "INFO"]

LINE_KEY = ["host", "file"]


def is_event_start(message: Column) -> Column:
    return F.coalesce(message.rlike(EVENT_START), F.lit(False))


def is_noise(message: Column, words=NOISE_WORDS) -> Column:
    """True when the text contains any of ``words`` (plain substring search)."""
    found = F.lit(False)
    for w in words:
        found = found | message.contains(w)
    return F.coalesce(found, F.lit(False))


def drop_noise(df: DataFrame, col: str = "message", words=NOISE_WORDS) -> DataFrame:
    """Rows whose text contains none of the noise words."""
    return df.where(~is_noise(F.col(col), words))


def add_fields(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Tag every row with constant fields."""
    return df.withColumns({k: F.lit(v) for k, v in fields.items()})


_FIELD_REF = re.compile(r"%\{([^}]+)\}")


def format_fields(fmt: str) -> Column:
    """Text built from a format with ``%{field}`` references, e.g.
    ``"%{host} %{message}"``; other characters are literal."""
    parts: list[Column] = []
    pos = 0
    for m in _FIELD_REF.finditer(fmt):
        if m.start() > pos:
            parts.append(F.lit(fmt[pos:m.start()]))
        parts.append(F.col(m.group(1)).cast("string"))
        pos = m.end()
    if pos < len(fmt):
        parts.append(F.lit(fmt[pos:]))
    return F.concat(*parts) if parts else F.lit("")


#: Lines per chunk when numbering events: windows run over at most this many
#: lines of a file, however large the file.
CHUNK_LINES = 50_000


def event_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """The events of each ``(host, file)`` in ``line_no`` order with their lines.

    Rows equal in host, file, line_no and message are one line.  A line
    matching :data:`EVENT_START` starts an event; every other line joins the
    event before it; lines before a file's first start line form one event.
    Returns ``host, file, start_line`` and ``lines``, an array of
    ``(line_no, message)``.

    No task holds a whole file: copies are collapsed by a partial
    aggregation; each line finds the last start line at or before it within
    its chunk of ``chunk_lines`` lines (a bounded window), and the last start
    line of earlier chunks comes from a per-chunk summary (one row per
    chunk).  Lines are then grouped by the event they belong to.
    """
    unique = (lines.select(*LINE_KEY, "line_no", "message").dropDuplicates()
              .withColumn("_chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)))
              .withColumn("_start", F.when(is_event_start(F.col("message")), F.col("line_no"))))
    chunk = LINE_KEY + ["_chunk"]
    upto = (Window.partitionBy(*chunk).orderBy("line_no", "message")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = unique.withColumn("_in_chunk", F.max("_start").over(upto))
    summary = unique.groupBy(*chunk).agg(F.max("_start").alias("_last"))
    before = (Window.partitionBy(*LINE_KEY).orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*chunk, F.max("_last").over(before).alias("_carry"))
    # Lines before the file's first start line share the event key -1.
    event = F.coalesce(F.col("_in_chunk"), F.col("_carry"), F.lit(-1))
    keyed = numbered.join(carry, chunk).withColumn("_event", event)
    return keyed.groupBy(*LINE_KEY, "_event").agg(
        F.min("line_no").alias("start_line"),
        F.sort_array(F.collect_list(F.struct("line_no", "message"))).alias("lines")).drop("_event")


def joined_events(events: DataFrame) -> DataFrame:
    """Events of :func:`event_lines` as ``host, file, start_line, n_lines,
    message`` (lines joined by a newline)."""
    return events.select(*LINE_KEY, "start_line", F.size("lines").alias("n_lines"),
                         F.array_join(F.col("lines.message"), "\n").alias("message"))


def merge_multiline(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Reassemble the events of each file: ``host, file, start_line, n_lines, message``."""
    return joined_events(event_lines(lines, chunk_lines))


def lost_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Unbroken ranges of lines that never arrived, up to each file's highest that did:
    ``host, file, first_line, last_line, lines``.

    Gaps are found within chunks of a file, so no task holds all lines of a large one; one
    small row for each chunk then shows the gaps between chunks."""
    chunk = F.floor(F.col("line_no") / F.lit(chunk_lines))
    chunks = (lines.where("line_no >= 1").groupBy(*LINE_KEY, chunk.alias("_chunk"))
              .agg(F.sort_array(F.collect_set("line_no")).alias("_seen")))
    neighbours = F.arrays_zip(F.col("_seen").alias("before"), F.slice("_seen", F.lit(2), F.size("_seen")).alias("after"))
    inner = F.filter(neighbours, lambda n: n["after"] - n["before"] > 1)
    found = chunks.select(*LINE_KEY, "_chunk", F.array_min("_seen").alias("_first"), F.array_max("_seen").alias("_last"),
                          inner.alias("_inner"))
    earlier = F.lag("_last", 1, 0).over(Window.partitionBy(*LINE_KEY).orderBy("_chunk"))
    border = F.array(F.struct(earlier.alias("before"), F.col("_first").alias("after")))
    gaps = (found.withColumn("_border", border)
            .select(*LINE_KEY, F.explode(F.concat("_inner", "_border")).alias("gap"))).where("gap.after - gap.before > 1")
    return gaps.select(*LINE_KEY, (F.col("gap.before") + 1).alias("first_line"), (F.col("gap.after") - 1).alias("last_line"),
                       (F.col("gap.after") - F.col("gap.before") - 1).alias("lines"))


#: An event's first line: written day, rest of the time, then the level word.
_FIRST_LINE = EVENT_START + r"\S*\s+(\S+)"


def written_day(message: Column) -> Column:
    """The date an event starts with; NULL when it has none or it is no real date."""
    return F.when(is_event_start(message),
                  F.try_to_timestamp(F.substring(message, 1, 10), F.lit("yyyy-MM-dd")).cast("date"))


def daily_error_shares(lines: DataFrame) -> DataFrame:
    """``events``, ``errors`` and ``share`` per host and written day.

    An event is an error when the first word after its time is ``ERROR``.
    Every event starts with exactly one start line, so counting the distinct
    start lines counts the events without merging them.
    """
    starts = (lines.where(is_event_start(F.col("message")))
              .select(*LINE_KEY, "line_no", "message").dropDuplicates())
    is_error = F.regexp_extract("message", _FIRST_LINE, 1) == "ERROR"
    return (starts.select("host", written_day(F.col("message")).alias("day"), is_error.cast("int").alias("_error"))
            .where(F.col("day").isNotNull())
            .groupBy("host", "day").agg(F.count(F.lit(1)).alias("events"), F.sum("_error").alias("errors"))
            .withColumn("share", F.col("errors") / F.col("events")))


def error_alerts(shares: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Host days whose error share lies more than ``deviations`` standard
    deviations above the host's share over all its earlier days.

    ``share > usual + d * sqrt(usual * (1 - usual) / events)`` is compared
    in whole counts, squared, so that equality is never an alert by rounding.
    A host's first day has nothing to compare with and never alerts.
    """
    earlier = Window.partitionBy("host").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = (shares.withColumn("_n", F.sum("events").over(earlier).cast("double"))
             .withColumn("_e", F.sum("errors").over(earlier).cast("double"))
             .where(F.col("_n").isNotNull()))
    above = F.col("errors") * F.col("_n") - F.col("_e") * F.col("events")
    spread = F.lit(deviations ** 2) * F.col("events") * F.col("_e") * (F.col("_n") - F.col("_e"))
    return (known.where((above > 0) & (above * above > spread))
            .select("host", "day", "events", "errors", "share", (F.col("_e") / F.col("_n")).alias("usual_share")))


#: A line naming an exception class, such as ``java.io.IOException: message``.
EXCEPTION_LINE = r"^((?:[A-Za-z_$][A-Za-z0-9_$]*\.)+[A-Za-z0-9_$]*(?:Exception|Error))(?::|\z)"
#: A stack frame; the group is the class without its method.
STACK_FRAME = r"^\s+at ([^\s(]+)\.[^\s.(]+\("


def event_exceptions(events: DataFrame) -> DataFrame:
    """``host, day, exception, thrown_in`` of every event that has an exception
    line: the class named on the first such line, and the class of the first
    stack frame after it (NULL without one)."""
    text = F.col("message")
    found = (events.where(text.contains("Exception") | text.contains("Error"))
             .select("host", written_day(text).alias("day"), F.split("message", "\n").alias("_lines"))
             .withColumn("_at", F.array_position(
                 F.transform("_lines", lambda x: x.rlike(EXCEPTION_LINE)), F.lit(True)))
             .where(F.col("_at") > 0))
    later = F.slice("_lines", (F.col("_at") + 1).cast("int"), F.size("_lines"))
    frame = F.get(F.filter(later, lambda x: x.rlike(STACK_FRAME)), F.lit(0))
    return found.select("host", "day",
                        F.regexp_extract(F.get("_lines", (F.col("_at") - 1).cast("int")), EXCEPTION_LINE, 1)
                        .alias("exception"),
                        F.regexp_extract(frame, STACK_FRAME, 1).alias("thrown_in"))


def exception_report(exceptions: DataFrame) -> DataFrame:
    """Events, distinct hosts, first and last day per exception and throwing class."""
    kind = ["exception", "thrown_in"]
    per_host = exceptions.groupBy(*kind, "host").agg(
        F.count(F.lit(1)).alias("_n"), F.min("day").alias("_first"), F.max("day").alias("_last"))
    return per_host.groupBy(*kind).agg(
        F.sum("_n").alias("events"), F.count(F.lit(1)).alias("hosts"),
        F.min("_first").alias("first_day"), F.max("_last").alias("last_day"))
