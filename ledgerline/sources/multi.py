"""Scans over several collections at once, by name or wildcard, keeping
each row's origin."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def multi_table_scan(spark: SparkSession, root: str, patterns: Sequence[str]) -> DataFrame:
    """Read the Parquet collections under ``root`` named by ``patterns``
    (names or Hadoop globs such as ``orders_t[23]``) in one scan; ``origin``
    is the collection each row came from, taken from its file path."""
    base = root.rstrip("/")
    df = spark.read.parquet(*[f"{base}/{p}" for p in patterns])
    clean = re.escape(base.replace("file://", "").replace("file:", ""))
    origin = F.regexp_extract(F.col("_metadata.file_path"), clean + r"/([^/]+)/", 1)
    return df.withColumn("origin", origin)
