"""Models on customers' own labels equal a direct solve; scores and statuses agree with the series they describe."""

import os

import numpy as np
import pytest
from tests.frames import duckdb_run
from tipwise.plans import model_jobs, reports, series_reports
from tipwise.plans.sql import reference_sql
from tipwise.session import path_exists, new_run_dir, temporary_run_dirs


def solve_logistic(x, y):
    """Newton's method for the sum of log-losses plus half the squared norm of the weights; the intercept is free."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (p - y) + ridge @ w)
    return 1 / (1 + np.exp(-x @ w))


def area(y, p):
    """Share of pairs in which the tipped order has the higher score, ties counting half."""
    no, yes = np.sort(p[y == 0]), p[y == 1]
    return (np.searchsorted(no, yes, "left") + np.searchsorted(no, yes, "right")).mean() / 2 / len(no)


def labelled_with_lags(data_dir, n_lags):
    labelled = duckdb_run(data_dir, reference_sql("conformed_inputs") + " SELECT * FROM labelled")
    labelled = labelled.sort_values(["user_id", "order_date", "order_id"])
    labelled["y"] = labelled.tip.astype(float)
    for i in range(1, n_lags + 1):
        labelled[f"lag_{i}"] = labelled.groupby("user_id").y.shift(i)
    return labelled.dropna(subset=[f"lag_{i}" for i in range(1, n_lags + 1)])


def test_models_of_earlier_labels_equal_a_direct_solve(spark, sf001):
    plain = {r["n_lags"]: r for r in model_jobs.ar_logit(spark, sf001).collect()}
    with_calendar = model_jobs.ar_logit_calendar(spark, sf001).first()
    assert {1, 2, with_calendar["n_lags"]} == set(plain)
    for n_lags, row, calendar in [*((p, r, False) for p, r in plain.items()), (with_calendar["n_lags"], with_calendar, True)]:
        rows = labelled_with_lags(sf001, n_lags)
        x = rows[[f"lag_{i}" for i in range(1, n_lags + 1)]].to_numpy()
        if calendar:
            days, hours = rows.order_date.dt.weekday.to_numpy(), rows.order_date.dt.hour.to_numpy()
            x = np.column_stack([x, days[:, None] == np.arange(7), hours[:, None] == np.arange(24)])
        y = rows.y.to_numpy()
        p = solve_logistic(x, y)
        assert row["n_rows"] == len(y)
        assert row["accuracy"] == pytest.approx(np.mean((p >= 0.5) == (y == 1)), abs=2e-3)
        assert row["auc"] == pytest.approx(area(y, p.round(9)), abs=2e-3)


def test_distinct_products_of_long_histories(spark, odd_dir):
    found = {r["user_id"]: r[1] for r in reports.user_unique_product_count_approx(spark, odd_dir).collect()}
    exact = {r["user_id"]: r["user_unique_product_count"] for r in reports.user_basket_stats(spark, odd_dir).collect()}
    assert {u for u, n in exact.items() if n} <= found.keys()
    assert all(abs(found[u] - (exact[u] or 0)) <= max(2, 0.15 * (exact[u] or 0)) for u in found)


def test_backtest_score_follows_from_the_backtest(spark, sf001):
    score = series_reports.sarima_backtest_score(spark, sf001).first()
    days = series_reports.sarima_backtest(spark, sf001).toPandas()
    actual, forecast = (next(c for c in days.columns if word in c) for word in ("actual", "forecast"))
    error = float(np.sqrt(((days[actual] - days[forecast]) ** 2).mean()))
    assert any(isinstance(v, float) and v == pytest.approx(error, rel=1e-6) for v in score)


def test_every_department_has_a_forecast_status(spark, sf001):
    status = series_reports.department_forecast_status(spark, sf001).toPandas()
    departments = duckdb_run(sf001, reference_sql("conformed_inputs") + " SELECT DISTINCT department_id FROM valid_lines")
    assert status.department_id.is_unique and set(status.department_id) == set(departments.department_id)


def test_scratch_folders_of_a_block_are_removed(spark, sf001, tmp_path):
    earlier = new_run_dir(spark, "earlier")
    spark.range(1).write.parquet(earlier)
    with temporary_run_dirs(spark):
        inner = new_run_dir(spark, "inner")
        spark.range(3).write.parquet(inner)
        reports.complete_tip_histories(spark, sf001).write.parquet(str(tmp_path / "lags"))
    assert path_exists(spark, earlier) and not path_exists(spark, inner)
    assert spark.read.parquet(str(tmp_path / "lags")).count() > 0
