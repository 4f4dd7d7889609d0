"""Ranges of ids that depend on the data alone, so that reruns cut a table at the same places."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.tables import bounded_sample

SAMPLE_PER_RANGE = 30


def range_starts(rows: DataFrame, key: str, ranges: int) -> list[int]:
    """Ascending BIGINT keys that cut `rows` into about `ranges` ranges of about equal row counts.

    They come from a hash-chosen sample of the distinct keys, of a size bound by `ranges`.
    """
    if ranges < 2:
        return []
    sample = bounded_sample(rows.select(key).where(F.col(key).isNotNull()).distinct(), key, SAMPLE_PER_RANGE * ranges)
    keys = sorted(r[0] for r in sample.collect())
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def range_of(key: Column, starts: list[int]) -> Column:
    """The number of the range that holds each key; NULL keys are in the first."""
    starts = np.array(starts, np.int64)

    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, keys.to_numpy(), "right").astype(np.int32))

    return F.pandas_udf(find, "int")(F.coalesce(key, F.lit(-(1 << 63))))
