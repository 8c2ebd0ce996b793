"""Calendar expressions against Python's own calendar arithmetic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tipwise.functions import calendar as cal
from tipwise.sources.inputs import require_columns

DAYS = [dt.datetime(2023, 12, 25, 7, 30) + dt.timedelta(days=i, hours=5 * i) for i in range(400)]


def _py_start(d: dt.datetime, period: str) -> dt.datetime:
    day = dt.datetime(d.year, d.month, d.day)
    if period == "H":
        return day.replace(hour=d.hour)
    if period == "D":
        return day
    if period.startswith("W"):
        end = "MON TUE WED THU FRI SAT SUN".split().index(period[2:]) if "-" in period else 6
        return day - dt.timedelta(days=(d.weekday() - (end + 1) % 7) % 7)
    if period == "M":
        return day.replace(day=1)
    length = 3 if period.startswith("Q") else 12
    end = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split().index(period[2:]) + 1 if "-" in period \
        else (12 if length == 12 else 3)
    back = (d.month - (end % 12 + 1)) % length
    month_index = d.year * 12 + d.month - 1 - back
    return dt.datetime(month_index // 12, month_index % 12 + 1, 1)


@pytest.mark.parametrize("period", ["H", "D", "W", "W-SAT", "W-WED", "M", "Q", "Q-JAN", "Y", "Y-JUN"])
def test_period_start(spark, period):
    df = spark.createDataFrame([(d,) for d in DAYS], "ts timestamp_ntz")
    got = [r[0] for r in df.select(cal.period_start("ts", period)).collect()]
    assert got == [_py_start(d, period) for d in DAYS]


def test_weekday_month_season_and_label(spark):
    df = spark.createDataFrame([(d,) for d in DAYS], "ts timestamp_ntz")
    rows = df.select(cal.day_of_week("ts"), cal.month_of_year("ts"), cal.season_index("ts"),
                     cal.weekday_name(cal.day_of_week("ts")), cal.period_label("ts", "W")).collect()
    for d, (dow, month, season, name, label) in zip(DAYS, rows):
        assert dow == d.weekday() and month == d.month and name == d.strftime("%A")
        assert season == {3: 0, 4: 0, 5: 0, 6: 1, 7: 1, 8: 1, 9: 2, 10: 2, 11: 2}.get(d.month, 3)
        assert label == _py_start(d, "W").strftime("%Y-%m-%d")
    with pytest.raises(ValueError):
        cal.period_start(F.col("ts"), "W-XYZ")


def test_elapsed_hours_is_exact(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 30, 23, 0), dt.datetime(2024, 3, 31, 3, 30, 0, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(cal.elapsed_hours("a", "b")).first()[0] == pytest.approx(4.5 + 1e-6 / 3600, abs=1e-12)


def test_require_columns(spark):
    df = spark.createDataFrame([], "a long")
    require_columns(df, ["a"])
    with pytest.raises(ValueError, match="b"):
        require_columns(df, ["a", "b"])
    with pytest.raises(ValueError, match="no rows"):
        require_columns(df, ["a"], non_empty=True)
