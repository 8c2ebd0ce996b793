"""Operator properties on small tables built here, with odd rows (ties, nulls, hot keys)."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tipwise.operators import autocorr, series, trend
from tipwise.operators.sequence import exact_median, exclusive_running_sums, global_lags, keyed_lags, running_sums


def test_keyed_lags_match_plain_window_with_a_hot_key(spark):
    rng = np.random.default_rng(1)
    # One key holds most rows; equal timestamps are broken by the id.
    rows = [(int(k), dt.datetime(2024, 1, 1) + dt.timedelta(hours=int(h)), i, float(rng.integers(0, 2)))
            for i, (k, h) in enumerate(zip(np.where(rng.random(3000) < 0.6, 7, rng.integers(0, 50, 3000)),
                                           rng.integers(0, 300, 3000)))]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, id long, v double")
    got = keyed_lags(df, ["k"], ["ts", "id"], ["v"], 3, n_blocks=7)
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("id", *[F.lag("v", i).over(w).alias(f"v_lag{i}") for i in (1, 2, 3)])
    a = {r["id"]: (r["v_lag1"], r["v_lag2"], r["v_lag3"]) for r in got.collect()}
    b = {r["id"]: (r["v_lag1"], r["v_lag2"], r["v_lag3"]) for r in want.collect()}
    assert a == b


def test_global_lags_cross_blocks(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(100)], "id long, v double")
    got = {r["id"]: r["v_lag5"] for r in global_lags(df, ["id"], ["v"], 5, n_blocks=13).collect()}
    assert all(got[i] == (i - 5 if i >= 5 else None) for i in range(100))


def test_running_sums_equal_brute_force(spark):
    rows = [("a" if i % 3 else "b", i // 10, i, i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, b long, o long, y long")
    got = {r["o"]: r["y_before"] for r in exclusive_running_sums(df, ["k"], "b", ["o"], ["y"]).collect()}
    for k in ("a", "b"):
        acc = 0
        for _, _, o, y in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])):
            assert got[o] == acc
            acc += y


@pytest.mark.parametrize("values", [[5.0], [1.0, 3.0], [2.0, 2.0, 2.0, 9.0], list(np.arange(37) % 5 + 0.25)])
def test_exact_median_matches_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "g double")
    row = exact_median(df, "g").first()
    assert row["n"] == len(values)
    assert math.isclose(row["median"], float(np.median(values)))


def test_decomposition_even_period_fixture(spark):
    y = [13, 10, 8, 15, 17, 14, 12, 19, 21, 18, 16, 23]
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1) + dt.timedelta(days=i), float(v)) for i, v in enumerate(y)],
                               "ts timestamp_ntz, v double")
    rows = sorted(series.seasonal_decompose(df, "v", 4).collect(), key=lambda r: r["pos"])
    trend_vals = [r["trend"] for r in rows]
    assert trend_vals[:2] == [None, None] and trend_vals[-2:] == [None, None]
    assert [round(v, 9) for v in trend_vals[2:-2]] == [12, 13, 14, 15, 16, 17, 18, 19]
    assert [round(r["seasonal"], 9) for r in rows[:4]] == [3, -1, -4, 2]
    for r in rows:
        if r["trend"] is not None:
            assert abs(r["resid"]) < 1e-9
            assert math.isclose(r["observed"], r["trend"] + r["seasonal"] + r["resid"])


def test_decomposition_needs_two_periods(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1) + dt.timedelta(days=i), 1.0) for i in range(10)],
                               "ts timestamp_ntz, v double")
    with pytest.raises(Exception):
        series.seasonal_decompose(df, "v", 7).collect()


def test_autocorrelation_fixture(spark):
    x = [1, 0] * 6
    seq = spark.createDataFrame([(1, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), i, float(v))
                                 for i, v in enumerate(x)], "user_id long, order_date timestamp_ntz, order_id long, x double")
    acf = {r["lag"]: r["acf"] for r in autocorr.autocorrelation(autocorr.lag_products(seq, 30)).collect()}
    assert max(acf) == 6
    assert math.isclose(acf[1], -11 / 12) and math.isclose(acf[2], 10 / 12)
    pacf = autocorr.partial_autocorrelation(autocorr.lag_products(seq, 30)).collect()
    assert {r["ar_order"] for r in pacf} and all(r["ar_order"] >= 1 for r in pacf)


def test_sqrt_trend_fixture_and_constant_r2(spark):
    pts = spark.createDataFrame([(0.0, 2.0), (1.0, 5.0), (4.0, 8.0)], "x double, y double")
    row = trend.linear_fit(pts, F.sqrt("x"), "y").first()
    assert math.isclose(row["a"], 2) and math.isclose(row["b"], 3) and math.isclose(row["r_squared"], 1)
    flat = spark.createDataFrame([(float(i), 4.0) for i in range(5)], "x double, y double")
    assert trend.linear_fit(flat, F.col("x"), "y").first()["r_squared"] == 0.0


def test_trim_keeps_inner_thin_buckets(spark):
    counts = [1, 25, 3, 20, 2]
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, h), c) for h, c in enumerate(counts)],
                               "ts timestamp_ntz, n long")
    assert [r["n"] for r in series.trim_stable(df, "n", 20).orderBy("ts").collect()] == [25, 3, 20]


def test_polynomial_and_nonlinear_trends_recover_planted_curves(spark):
    base = dt.datetime(2023, 1, 1)
    x = np.arange(24, dtype=float)
    curves = {
        "quad": 50 + 0.5 * x - 0.02 * x ** 2,
        "sine": 55 + 3 * np.sin(2 * np.pi * x / 12 + 0.4),
        "power": 40 * (x + 1) ** 0.1,
    }
    rows = [(name, base + dt.timedelta(days=31 * i), float(v)) for name, ys in curves.items() for i, v in enumerate(ys)]
    df = spark.createDataFrame(rows, "k string, time_period timestamp_ntz, tip_percentage double")
    poly = {(r["k"], r["trend_type"]): r for r in trend.polynomial_trends(df, "tip_percentage", keys=["k"]).collect()}
    q = poly[("quad", "quadratic")]
    assert math.isclose(q["a"], 50, abs_tol=1e-8) and math.isclose(q["c"], -0.02, abs_tol=1e-10)
    assert math.isclose(q["r_squared"], 1.0, abs_tol=1e-12)
    nonlin = {(r["k"], r["trend_type"]): r for r in trend.nonlinear_trends(df, "tip_percentage", keys=["k"]).collect()}
    assert nonlin[("sine", "sinus")]["r_squared"] > 0.999
    assert nonlin[("power", "power")]["r_squared"] > 0.999 and abs(nonlin[("power", "power")]["b"] - 0.1) < 1e-4
