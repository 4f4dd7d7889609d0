"""Every job with an exact result equals its DuckDB statement on small and odd tables."""

import pytest

from civicpulse.plans import  given_weights, training
from civicpulse.plans import expected_sql as X
from tests.compare import assert_same, duck


def test_daily_series_is_in_date_order(spark, small_dir):
    df = given_weights.daily_series_for_plot(spark, small_dir)
    assert_same(df, duck(small_dir), X.DAILY_SERIES_FOR_PLOT, ordered=True)
