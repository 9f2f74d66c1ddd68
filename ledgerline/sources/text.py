"""Plain-text edges: read folders of text files as lines, write one line per
row to a new folder."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str, with_origin: bool = False) -> DataFrame:
    """Lines of every text file under ``path`` (a file, folder or glob).

    ``value`` is the line without its line break (only ``\n`` ends a line);
    empty lines are kept.  With ``with_origin`` the file path of each line is
    added as ``path``.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
    if with_origin:
        df = df.withColumn("path", F.col("_metadata.file_path"))
    return df


def text_sink(df: DataFrame, path: str, line_col: str = "line") -> None:
    """Write ``line_col`` as one text line per row to ``path``.

    The folder must not exist yet: an existing folder makes the write fail
    and is left unchanged.
    """
    df.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)


def tuple_lines(df: DataFrame, cols: list[str]) -> DataFrame:
    """Render rows as ``(a,b,...)`` text, the printed form of a tuple."""
    return df.select(F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in cols]),
                              F.lit(")")).alias("line"))


def origin_of(path: Column, root: str) -> tuple[Column, Column]:
    """``(host, file)`` of a collected log file stored as
    ``<root>/<host>/<file path>``: the first folder below the root is the
    host and the rest of the path, with a leading slash, is the file."""
    root_path = root.rstrip("/").replace("file://", "").replace("file:", "")
    rel = F.regexp_replace(F.regexp_replace(path, "^file:(//)?", ""), "^" + re.escape(root_path) + "/", "")
    host = F.regexp_extract(rel, r"^([^/]+)/", 1)
    file = F.concat(F.lit("/"), F.regexp_extract(rel, r"^[^/]+/(.*)$", 1))
    return host, file


def numbered_lines(read: DataFrame) -> DataFrame:
    """``path, line_no, value`` of lines read from text files, 1-based.

    ``read`` holds ``path``, ``block`` (where in the file the task that read the
    line began) and ``at``, which grows in reading order within a block.  A line's
    number is its place in its block plus the lines of the blocks before it, so
    a large file is read and numbered by many tasks.
    """
    blocks = read.groupBy("path", "block").agg(F.count(F.lit(1)).alias("_n"), F.min("at").alias("_first"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("path", "block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return read.join(starts, ["path", "block"]).select(
        "path", (F.col("_before") + F.col("at") - F.col("_first") + 1).alias("line_no"), "value")
