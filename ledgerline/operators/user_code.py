"""Hooks for user-supplied Python code: a scalar map, a flat map and a fold.

They are the slow path: user code runs in Python workers over Arrow batches
(never row by row through the JVM).  The fold pre-aggregates inside each
input batch before the shuffle, so a hot key sends one partial value per
batch, not all of its rows, to the final task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def user_map(df: DataFrame, fn: Callable[[Any], Any], input_col: str, output_col: str,
             return_type: T.DataType, keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``fn`` to every non-null value of ``input_col``; NULL stays NULL."""

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v))
                          else fn(v))

    return df.select(*keep, apply(F.col(input_col)).alias(output_col))


def user_flat_map(df: DataFrame, fn: Callable[[Any], Iterable[Any]], input_col: str,
                  keep: Sequence[str], output_schema: T.StructType) -> DataFrame:
    """Call ``fn`` on each value of ``input_col``; every item it yields becomes
    a row of ``keep`` columns plus the item (a tuple of the remaining output
    fields, or a single value)."""
    cols = list(keep) + [input_col]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = output_schema.fieldNames()
        for pdf in batches:
            out: list[tuple] = []
            for row in pdf.itertuples(index=False, name=None):
                head = row[:-1]
                for item in fn(row[-1]):
                    out.append(head + (item if isinstance(item, tuple) else (item,)))
            yield pd.DataFrame(out, columns=names)

    return df.select(*cols).mapInPandas(run, output_schema)


def user_fold(df: DataFrame, key: str, value: str, fold: Callable[[pd.Series], Any],
              result_type: T.DataType, name: str) -> DataFrame:
    """Fold each key's values with ``fold`` (a function of a pandas Series).

    ``fold`` must be associative: it is applied first to the values of a key
    within one Arrow batch, then to those partial results per key.
    """
    key_type = df.schema[key].dataType
    partial_schema = T.StructType([T.StructField(key, key_type), T.StructField("_part", result_type)])

    def prefold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            parts = [(k, fold(g[value])) for k, g in pdf.groupby(key, dropna=False, sort=False)]
            yield pd.DataFrame(parts, columns=[key, "_part"])

    @F.pandas_udf(result_type)
    def final(parts: pd.Series) -> Any:
        return fold(parts)

    partials = df.select(key, value).mapInPandas(prefold, partial_schema)
    return partials.groupBy(key).agg(final(F.col("_part")).alias(name))
