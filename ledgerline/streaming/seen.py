"""Each numbered record of a stream once, with state that stays small.

Records of a topic partition are numbered without large gaps, so what has been
seen is a short list of ranges.  The state grows with the number of gaps, not with the
number of records, and never has to be forgotten: a repeat is found and a late
record is let through whenever it comes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerline.session import ship_package

#: Neighbouring numbers that go to the same task, and the tasks that share a sequence.
RUN, STRIPES = 1000, 4


def take_new(ranges: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the ``numbers`` that come for the first time, and the ranges
    afterwards.

    ``ranges`` has a row (first, last) for each unbroken range seen, in rising order."""
    found, first_at = np.unique(numbers, return_index=True)
    at = np.searchsorted(ranges[:, 0], found, "right") - 1
    seen = (at >= 0) & (found <= ranges[np.maximum(at, 0), 1]) if len(ranges) else np.zeros(len(found), bool)
    new = found[~seen]
    both = np.concatenate((ranges, np.stack((new, new), axis=1)))
    both = both[np.argsort(both[:, 0])]
    starts = np.flatnonzero(np.concatenate(([True], both[1:, 0] > both[:-1, 1] + 1)))[:len(both)]
    ends = np.append(starts[1:], len(both)) - 1
    return np.sort(first_at[~seen]), np.stack((both[starts, 0], both[ends, 1]), axis=1)


def first_of_each(records: DataFrame, sequence: Sequence[str], number: str, stripes: int = STRIPES) -> DataFrame:
    """``records`` (a stream) with one row for each ``number`` of a ``sequence``.

    The runs of a sequence are dealt over ``stripes`` tasks.  Within a stripe they are
    numbered on without gaps, so cutting a sequence adds no ranges.
    The query runs in append mode; ``stripes`` must stay the same for a checkpoint.
    """
    ship_package(records.sparkSession)
    names = records.columns

    def keep(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ranges = np.array(state.get[0] if state.exists else [], "i8").reshape(-1, 2)
        for rows in parts:
            run, place = np.divmod(rows[number].to_numpy("i8"), RUN)
            new, ranges = take_new(ranges, run // stripes * RUN + place)
            if len(new):
                yield rows.iloc[new][names]
        state.update((ranges.ravel().tolist(),))

    stripe = F.pmod(F.floor(F.col(number) / RUN), F.lit(stripes))
    return records.withColumn("_stripe", stripe).groupBy(*sequence, "_stripe").applyInPandasWithState(
        keep, records.schema, "ranges ARRAY<BIGINT>", "append", GroupStateTimeout.NoTimeout)
