"""Backtest, trend curves and jobs: nothing later moves a prediction, fits obey their laws, outputs are whole."""

import os
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tipwise.operators import trend
from tipwise.plans import model_jobs, series_reports


def test_later_labels_and_lines_leave_predictions_unchanged(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.001")
    first = {r["order_id"]: r for r in model_jobs.backtest_predictions(spark, source, n_trees=5).collect()}
    for name in ("basket_orders", "basket_lines", "tip_labels"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    orders = pq.read_table(tmp_path / "basket_orders.parquet")
    cut = sorted(d for d in orders["order_date"].to_pylist() if d)[int(len(orders) * 0.7)]
    late = orders.filter(pc.greater_equal(orders["order_date"], pa.scalar(cut, orders["order_date"].type)))["order_id"]
    labels = pq.read_table(source + "/tip_labels.parquet")
    flipped = pc.if_else(pc.is_in(labels["order_id"], late), pc.invert(labels["tip"]), labels["tip"])
    lines = pq.read_table(source + "/basket_lines.parquet")
    os.chmod(tmp_path / "tip_labels.parquet", 0o600)
    os.chmod(tmp_path / "basket_lines.parquet", 0o600)
    pq.write_table(labels.set_column(2, "tip", flipped), tmp_path / "tip_labels.parquet")
    # Of the late orders, those with an even id lose their baskets.
    keep = pc.or_(pc.invert(pc.is_in(lines["order_id"], late)), pc.equal(pc.bit_wise_and(lines["order_id"], 1), 1))
    pq.write_table(lines.filter(keep), tmp_path / "basket_lines.parquet")
    again = {r["order_id"]: r for r in model_jobs.backtest_predictions(spark, str(tmp_path), n_trees=5).collect()}
    early = set(first) - set(late.to_pylist())
    assert len(early) > 100 and first.keys() == again.keys()
    assert all((first[o]["predicted"], first[o]["score"]) == (again[o]["predicted"], again[o]["score"]) for o in early)


def test_backtest_beats_the_majority(spark, sf001):
    report = model_jobs.tip_prediction_backtest(spark, sf001).toPandas()
    assert report.quarter_start.is_unique and (report.n_train.sort_values().diff().dropna() > 0).all()
    assert (report.accuracy * report.n_test).sum() > (report.majority_accuracy * report.n_test).sum()


@pytest.mark.parametrize("n", [1, 2, 3, 4, 60])
def test_fitted_curves(n):
    rng = np.random.default_rng(n)
    i = np.arange(n, dtype=float)
    y = 50 + 5 * np.sin(i / 3) + 0.1 * i + rng.normal(0, 2, n)
    for kind, size in {"linear": 2, "sqrt": 2, "log": 2, "quadratic": 3, "cubic": 4, **trend.NONLINEAR_CURVES}.items():
        fitted = trend.fitted_values(kind, y)
        if n < size:
            assert fitted is None
            continue
        assert np.sum((y - fitted) ** 2) <= np.sum((y - y.mean()) ** 2) * (1 + 1e-6)
        if kind in ("quadratic", "cubic") and n > size:
            np.testing.assert_allclose(fitted, np.polyval(np.polyfit(i, y, size - 1), i), rtol=1e-7)
        if kind == "log" and n > size:
            np.testing.assert_allclose(fitted, np.polyval(np.polyfit(np.log(i + 1), y, 1), np.log(i + 1)), rtol=1e-9)


def test_busy_week_curves_per_row(spark, sf001):
    assert series_reports.busy_week_trend_curves(spark, sf001).count() == 0  # no week is that busy
    curves = series_reports.busy_week_trend_curves(spark, sf001, min_orders=100).toPandas().sort_values("time_period")
    assert len(curves) > 20 and not curves.isna().any().any()
    slopes = np.diff(curves["linear"])
    np.testing.assert_allclose(slopes, slopes[0], atol=1e-9)


def test_forecast_is_written_as_one_table(spark, sf001, tmp_path):
    path = str(tmp_path / "forecast")
    forecast = series_reports.tip_share_forecast(spark, sf001, min_orders=3, steps=24, path=path)
    assert forecast.where("is_forecast").count() == 24
    assert spark.read.parquet(path).count() == forecast.count()
    with pytest.raises(series_reports.ThinHours):
        series_reports.tip_share_forecast(spark, sf001, path=str(tmp_path / "none"))
