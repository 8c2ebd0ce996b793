"""End-to-end jobs: grain, quality laws, exactly-once streaming and input validation."""

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tipwise.plans import features, model_jobs, reports, series_reports
from tipwise.streaming import jobs as stream


def test_feature_table_has_one_row_per_valid_order(spark, odd_dir):
    feats = features.all_features(spark, odd_dir)
    assert len(feats.columns) == 32
    valid = reports.conform_orders(spark, odd_dir)
    features.check_grain(feats, valid)
    no_lines = feats.filter(F.col("order_product_count").isNull())
    bad = no_lines.filter((F.col("order_has_alcohol") != 0) | F.col("order_dept_tip_rate").isNotNull()
                          | (F.abs(F.col("user_product_tip_prob") - 0.500111) > 1e-12))
    assert bad.count() == 0


def test_forest_beats_majority_and_predicts_every_unlabelled_order(spark, sf001):
    model_dir = os.path.join(tempfile.mkdtemp(prefix="forest-"), "model")
    report = model_jobs.forest_train(spark, sf001, model_dir)
    rep = {(r["metric"], r["class"]): r["value"] for r in report.collect()}
    n_true, n_false = rep[("support", "true")], rep[("support", "false")]
    assert rep[("accuracy", "all")] > max(n_true, n_false) / (n_true + n_false)
    assert all(0 <= v <= 1 for (m, _), v in rep.items() if m != "support")
    predicted = model_jobs.forest_predict(spark, sf001, model_dir).collect()
    unlabelled = reports.conform_orders(spark, sf001).join(reports.conform_labels(spark, sf001), "order_id", "left_anti")
    assert sorted(r["order_id"] for r in predicted) == sorted(r["order_id"] for r in unlabelled.collect())
    assert {r["tip"] for r in predicted} <= {True, False}


def test_backtest_beats_twice_last_value_rmse(spark, sf001):
    bt = series_reports.sarima_backtest(spark, sf001)
    rmse = bt.agg(F.sqrt(F.avg(F.pow(F.col("actual") - F.col("forecast"), 2)))).first()[0]
    naive = series_reports.forecast_rmse(spark, sf001).first()["rmse"]
    assert rmse <= 2 * naive


def test_order_ingest_is_exactly_once_across_restarts(spark, odd_dir):
    src = pq.read_table(os.path.join(odd_dir, "basket_orders.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-src-")
    target = tempfile.mkdtemp(prefix="stream-out-")
    half = src.num_rows // 2
    pq.write_table(src.slice(0, half), os.path.join(folder, "part-0.parquet"))
    stream.ingest_orders(spark, folder, target, max_files_per_trigger=1)
    # A second file arrives later, holding repeats of rows already ingested; the job restarts.
    pq.write_table(src.slice(half // 2), os.path.join(folder, "part-1.parquet"))
    stream.ingest_orders(spark, folder, target, max_files_per_trigger=1)
    stream.ingest_orders(spark, folder, target, max_files_per_trigger=1)
    got = stream.read_ingested(spark, f"{target}/orders")
    want = reports.conform_orders(spark, odd_dir)
    got_rows = sorted(tuple(r) for r in got.collect())
    assert got_rows == sorted(tuple(r) for r in want.collect())
    assert len({r[0] for r in got_rows}) == len(got_rows)


def test_order_ingest_goes_on_after_a_first_file_without_valid_orders(spark):
    folder, target = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-out-")
    rows = "order_id bigint, user_id bigint, order_date timestamp_ntz"
    # Orders made up for this test: the first file has no customer, the second is complete.
    for user in ("null", "7"):
        spark.sql(f"select 1L order_id, cast({user} as bigint) user_id, timestamp_ntz'2024-01-01 10:00:00' order_date").to(
            spark.createDataFrame([], rows).schema).coalesce(1).write.mode("append").parquet(folder)
        table = stream.ingest_orders(spark, folder, target)
    assert [r["user_id"] for r in stream.read_ingested(spark, table).collect()] == [7]
    assert spark.read.parquet(f"{target}/rejected").count() == 1


def test_busy_filters_report_their_counts(spark, odd_dir, caplog):
    caplog.set_level("INFO", logger="tipwise.reports")
    kept = reports.busy_week_orders(spark, odd_dir, 100).count()
    total = reports.conform_orders(spark, odd_dir).count()
    assert f"removed {total - kept} orders, remaining {kept}" in caplog.text


def test_hourly_stream_equals_batch_share(spark, odd_dir):
    got = stream.hourly_tip_share_stream(spark, odd_dir)
    want = (series_reports.hourly_tip_share(spark, odd_dir).filter(F.col("num_orders") > 0)
            .select(F.col("ts").alias("hour_start"), "num_orders", "tip_share"))
    a = sorted((r["hour_start"], r["num_orders"], round(r["tip_share"], 12)) for r in got.collect())
    b = sorted((r["hour_start"], r["num_orders"], round(r["tip_share"], 12)) for r in want.collect())
    assert a == b


def test_label_imputation_keeps_labels_and_scores_every_unlabelled_order(spark, sf001):
    out = tempfile.mkdtemp(prefix="imputed-")
    imp = model_jobs.write_imputed_labels(spark, sf001, out)
    table = imp.table
    labels = {r["order_id"]: r["tip"] for r in reports.conform_labels(spark, sf001).collect()}
    rows = table.collect()
    assert len(rows) == reports.conform_orders(spark, sf001).count() == len({r["order_id"] for r in rows})
    for r in rows:
        if r["order_id"] in labels:
            assert r["tip"] == labels[r["order_id"]] and r["tip_proba"] is None
        else:
            assert 0.0 <= r["tip_proba"] <= 1.0 and r["tip"] == (r["tip_proba"] >= 0.5)
    fit = imp.fit_report.first()
    assert fit["n_lags"] == imp.n_lags >= 1 and 0.0 <= fit["accuracy"] <= 1.0


def test_hourly_stream_counts_late_rows_and_repeats_once(spark, odd_dir):
    src = pq.read_table(os.path.join(odd_dir, "basket_orders.parquet"))
    folder = tempfile.mkdtemp(prefix="late-src-")
    target = tempfile.mkdtemp(prefix="late-out-")
    # Rows are held back and sent after newer ones (up to three days late), and some rows are sent twice.
    dates = src.column("order_date").to_numpy(zero_copy_only=False)
    newest = np.nanmax(dates)
    late = (dates > newest - np.timedelta64(3, "D")) & (dates <= newest - np.timedelta64(12, "h"))
    rng = np.random.default_rng(3)
    repeats = rng.choice(src.num_rows, size=src.num_rows // 20, replace=False)
    parts = [src.filter(pa.array(~late)), src.filter(pa.array(late)), src.take(pa.array(repeats))]
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"))
    labels = reports.conform_labels(spark, odd_dir)
    for _ in range(2):
        table = stream.hourly_share_stream(spark, folder, labels, target, max_files_per_trigger=1)
    got = stream.latest_hourly(spark, table)
    want = (series_reports.hourly_tip_share(spark, odd_dir).filter(F.col("num_orders") > 0)
            .select(F.col("ts").alias("hour_start"), "num_orders", "tip_share"))
    a = sorted((r["hour_start"], r["num_orders"], round(r["tip_share"], 12)) for r in got.collect())
    b = sorted((r["hour_start"], r["num_orders"], round(r["tip_share"], 12)) for r in want.collect())
    assert a == b


def test_holdout_share_does_not_depend_on_the_customer(spark):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "sf0.1")
    split = model_jobs.holdout_split(spark, folder)
    orders = reports.conform_orders(spark, folder).select("order_id", "user_id")
    per_user = (split.join(orders, "order_id").groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("is_test").cast("double")).alias("share"))
                .filter(F.col("n") >= 100).collect())
    assert per_user, "expected customers with many orders"
    for r in per_user:
        assert abs(r["share"] - 0.2) <= 3 * (0.2 * 0.8 / r["n"]) ** 0.5 + 1e-9, (r["user_id"], r["n"], r["share"])


def test_department_forecast_follows_each_long_history(spark, sf001):
    out = series_reports.department_tip_share_forecast(spark, sf001).collect()
    by_dept = {}
    for r in out:
        by_dept.setdefault(r["department_id"], []).append(r)
    assert by_dept
    for dept, rows in by_dept.items():
        hist = sorted((r for r in rows if not r["is_forecast"]), key=lambda r: r["day"])
        fc = sorted((r for r in rows if r["is_forecast"]), key=lambda r: r["day"])
        days = [r["day"] for r in hist]
        assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
        if len(hist) >= 56:
            assert len(fc) == 28 and all(r["n_orders"] is None and np.isfinite(r["tip_share"]) for r in fc)
            assert [(r["day"] - days[-1]).days for r in fc] == list(range(1, 29))
        else:
            assert not fc


def test_hourly_forecast_has_168_hours_after_the_trimmed_history(spark):
    from tests.conftest import data_root

    rows = series_reports.tip_share_forecast(spark, os.path.join(data_root(), "sf0.1")).collect()
    hist = sorted((r for r in rows if not r["is_forecast"]), key=lambda r: r["ts"])
    fc = sorted((r for r in rows if r["is_forecast"]), key=lambda r: r["ts"])
    assert hist and hist[0]["num_orders"] >= 30 and hist[-1]["num_orders"] >= 30
    assert len(fc) == 168 and all(np.isfinite(r["tip_share"]) and r["num_orders"] is None for r in fc)
    assert [(r["ts"] - hist[-1]["ts"]).total_seconds() / 3600 for r in fc] == list(range(1, 169))
