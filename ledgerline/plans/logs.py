"""Batch log jobs: multi-line event merging, noise filtering, tagging and
formatting of the collected log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import logs as L
from ledgerline.sources.tables import read_table

#: The constant field added to every line by the tagging job.
TAG_FIELDS = {"data_type": "video"}
#: Output format of the formatting job: the message field alone.
LINE_FORMAT = "%{message}"


def _logs(spark, data_dir):
    return read_table(spark, data_dir, "log_lines")


def merge_multiline_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-line events per file, nothing filtered."""
    return L.merge_multiline(_logs(spark, data_dir))


def drop_noise_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that mention neither DEBUG nor INFO."""
    return L.drop_noise(_logs(spark, data_dir))


def tag_log_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line tagged with a constant field."""
    return L.add_fields(_logs(spark, data_dir), TAG_FIELDS)


def format_log_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line rendered as text by a field format."""
    return _logs(spark, data_dir).select(L.format_fields(LINE_FORMAT).alias("line"))


def log_events_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-line events minus those mentioning DEBUG or INFO (batch form of
    the streaming event store)."""
    return L.drop_noise(L.merge_multiline(_logs(spark, data_dir)))


#: The level word after an event's start time, e.g. ``2026-03-05 10:00:01.123 ERROR``.
LEVEL_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:?\d{2}\S*\s+([A-Z]+)"


def log_level_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per host, day and level after multi-line merging, to follow
    error rates per service; lines before a file's first event count under
    a NULL day and level."""
    events = L.merge_multiline(_logs(spark, data_dir))
    level = F.regexp_extract("message", LEVEL_PATTERN, 1)
    starts = L.is_event_start(F.col("message"))
    day = F.when(starts, F.try_to_timestamp(F.substring("message", 1, 10), F.lit("yyyy-MM-dd")).cast("date"))
    return (events.select("host", day.alias("day"), F.when(level != "", level).alias("level"))
            .groupBy("host", "day", "level").agg(F.count(F.lit(1)).alias("events")))


def error_rate_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a host of the service logs had far more errors than usual."""
    return L.error_alerts(L.daily_error_shares(read_table(spark, data_dir, "service_logs")))


def lost_log_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that never arrived, to be collected again before their files are deleted."""
    lines = [read_table(spark, data_dir, name).select("host", "file", "line_no") for name in ("log_lines", "service_logs")]
    return L.lost_lines(lines[0].unionByName(lines[1]))


def exception_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exceptions of the application logs by kind and by the class that threw
    them, so that the most frequent faults are found first."""
    return L.exception_report(L.event_exceptions(L.merge_multiline(_logs(spark, data_dir))))


# --- SQL statements of the same results (DuckDB dialect) -------------------

_EVENTS_CTE = r"""
u AS (SELECT DISTINCT host, file, line_no, message FROM log_lines),
n AS (
    SELECT *, sum(CASE WHEN regexp_matches(message, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:?\d{2}') THEN 1 ELSE 0 END)
              OVER (PARTITION BY host, file ORDER BY line_no, message
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ev
    FROM u
),
events AS (
    SELECT host, file, min(line_no) AS start_line, CAST(count(*) AS INTEGER) AS n_lines,
           string_agg(message, chr(10) ORDER BY line_no, message) AS message
    FROM n GROUP BY host, file, ev
)"""

MERGE_MULTILINE_EVENTS_SQL = "WITH " + _EVENTS_CTE + "\nSELECT * FROM events"

LOG_EVENT_STORE_SQL = ("WITH " + _EVENTS_CTE
                       + "\nSELECT * FROM events WHERE message NOT LIKE '%DEBUG%' AND message NOT LIKE '%INFO%'")

DROP_NOISE_LINES_SQL = """
SELECT * FROM log_lines WHERE message NOT LIKE '%DEBUG%' AND message NOT LIKE '%INFO%'"""

TAG_LOG_LINES_SQL = "SELECT *, 'video' AS data_type FROM log_lines"

FORMAT_LOG_LINES_SQL = "SELECT message AS line FROM log_lines"

LOG_LEVEL_COUNTS_SQL = "WITH " + _EVENTS_CTE + r"""
SELECT host,
       CASE WHEN regexp_matches(message, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:?\d{2}')
            THEN CAST(try_strptime(substr(message, 1, 10), '%Y-%m-%d') AS DATE) END AS day,
       NULLIF(regexp_extract(message, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:?\d{2}\S*\s+([A-Z]+)', 1), '') AS level,
       count(*) AS events
FROM events GROUP BY ALL"""

ERROR_RATE_ALERTS_SQL = "WITH " + _EVENTS_CTE.replace("log_lines", "service_logs") + r""",
first AS (
    SELECT host, CAST(try_strptime(substr(message, 1, 10), '%Y-%m-%d') AS DATE) AS day,
           regexp_extract(split_part(message, chr(10), 1),
                          '^\d{4}-\d{2}-\d{2}[T ]\d{2}:?\d{2}\S*\s+(\S+)', 1) = 'ERROR' AS is_error
    FROM events WHERE regexp_matches(message, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:?\d{2}')
),
days AS (
    SELECT host, day, count(*) AS n, count(*) FILTER (WHERE is_error) AS e
    FROM first WHERE day IS NOT NULL GROUP BY ALL
),
usual AS (
    SELECT *, sum(e) OVER w / sum(n) OVER w AS u FROM days
    WINDOW w AS (PARTITION BY host ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT host, day, n AS events, e AS errors, e / n AS share, u AS usual_share
FROM usual WHERE e / n > u + 3 * sqrt(u * (1 - u) / n)"""

EXCEPTION_REPORT_SQL = "WITH " + _EVENTS_CTE + r""",
line AS (
    SELECT host, file, start_line, message, i.p AS p, string_split(message, chr(10))[i.p] AS text
    FROM events, unnest(range(1, n_lines + 1)) AS i(p)
),
named AS (
    SELECT host, file, start_line, min(p) AS p FROM line
    WHERE regexp_matches(text, '^([A-Za-z_$][A-Za-z0-9_$]*\.)+[A-Za-z0-9_$]*(Exception|Error)(:|$)')
    GROUP BY ALL
),
frame AS (
    SELECT l.host, l.file, l.start_line, min(l.p) AS q FROM line l JOIN named n USING (host, file, start_line)
    WHERE l.p > n.p AND regexp_matches(l.text, '^\s+at ([^\s(]+)\.[^\s.(]+\(') GROUP BY ALL
),
ex AS (
    SELECT n.host, split_part(a.text, ':', 1) AS exception,
           regexp_extract(b.text, '^\s+at ([^\s(]+)\.[^\s.(]+\(', 1) AS thrown_in,
           CASE WHEN regexp_matches(a.message, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:?\d{2}')
                THEN CAST(try_strptime(substr(a.message, 1, 10), '%Y-%m-%d') AS DATE) END AS day
    FROM named n JOIN line a USING (host, file, start_line, p)
    LEFT JOIN frame f USING (host, file, start_line)
    LEFT JOIN line b ON b.host = n.host AND b.file = n.file AND b.start_line = n.start_line AND b.p = f.q
)
SELECT exception, thrown_in, count(*) AS events, count(DISTINCT host) AS hosts,
       min(day) AS first_day, max(day) AS last_day FROM ex GROUP BY ALL"""

LOST_LOG_LINES_SQL = """
WITH seen AS (
    SELECT host, file, line_no FROM log_lines UNION SELECT host, file, line_no FROM service_logs
),
gaps AS (
    SELECT *, coalesce(lag(line_no) OVER (PARTITION BY host, file ORDER BY line_no), 0) AS before
    FROM seen WHERE line_no >= 1
)
SELECT host, file, before + 1 AS first_line, line_no - 1 AS last_line, line_no - before - 1 AS lines
FROM gaps WHERE line_no > before + 1"""
