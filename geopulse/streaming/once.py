"""Passing each record of a stream on once, however late a repeat arrives.

The offsets seen so far are kept as merged intervals in checkpointed state, so
the state grows with the gaps in a topic and not with its records, and needs no
time limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Offsets of a topic partition are dealt to so many states, each in a task of its own.
LANES = 16
INTERVALS = "firsts array<bigint>, lasts array<bigint>"


def unseen(numbers: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Which sorted, distinct ``numbers`` lie in none of the sorted intervals."""
    at = np.searchsorted(firsts, numbers, "right") - 1
    return (at < 0) | (numbers > lasts[at]) if len(firsts) else np.ones(len(numbers), bool)


def merged(numbers: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The intervals with further numbers in them; neighbours grow together."""
    firsts, lasts = np.r_[firsts, numbers], np.r_[lasts, numbers]
    order = np.argsort(firsts, kind="stable")
    firsts, lasts = firsts[order], lasts[order]
    gap = firsts[1:] > lasts[:-1] + 1
    return firsts[np.r_[True, gap]], lasts[np.r_[gap, True]]


def _pass_on(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    firsts, lasts = (np.array(part, np.int64) for part in (state.get if state.exists else ([], [])))
    for batch in batches:
        batch = batch.drop_duplicates("offset")
        numbers = batch["offset"].to_numpy(np.int64) // LANES
        order = np.argsort(numbers, kind="stable")
        new = unseen(numbers[order], firsts, lasts)
        if new.any():
            firsts, lasts = merged(numbers[order][new], firsts, lasts)
            yield batch.iloc[order[new]].drop(columns="_lane")
    state.update((firsts.tolist(), lasts.tolist()))


def each_record_once(stream: DataFrame) -> DataFrame:
    """The first row of every (partition, offset); keep other columns narrow, as they pass through Python."""
    return (stream.withColumn("_lane", F.pmod("offset", F.lit(LANES)).cast("int"))
            .groupBy("partition", "_lane")
            .applyInPandasWithState(_pass_on, stream.schema, INTERVALS, "append", GroupStateTimeout.NoTimeout))
