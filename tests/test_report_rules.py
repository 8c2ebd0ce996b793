"""Small hand-computed cases of report rules: rounding, missing sides, thin data, fits out of budget, unfinished tables."""

import datetime as dt
import os

import numpy as np
import pytest
from tipwise.operators import rates
from tipwise.plans import series_reports


def _labelled(spark, rows):
    return spark.createDataFrame(rows, "order_date timestamp_ntz, tip boolean")


def test_exact_halves_round_to_even(spark):
    at = dt.datetime(2024, 1, 3, 9)
    rows = [(at, i < 23) for i in range(160)]  # 14.375 percent
    assert rates.tip_rate_by_hour(_labelled(spark, rows)).first()["tip_percentage"] == 14.38


def test_weekend_without_weekdays_has_no_adjusted_rate(spark):
    rows = [(dt.datetime(2024, 1, 6, 9), True), (dt.datetime(2024, 1, 7, 9), False)]
    assert [r["tip_percentage"] for r in rates.weekend_adjusted_rate(_labelled(spark, rows)).collect()] == [None, None]


def test_thin_hours_fail_instead_of_an_empty_span(spark, sf001):
    with pytest.raises(ValueError, match="No hour"):
        series_reports.trim_stable_hours(spark, sf001)
