"""Staged results leave nothing else on disk, and their tasks do not grow with the data."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from tipwise import session
from tipwise.operators import product_effect, rates
from tipwise.plans import features, model_jobs, series_reports
from tipwise.plans.tables import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_is_all_that_is_left_in_the_scratch_folder(spark, sf001):
    root = session.scratch_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    written = features.all_features(spark, sf001)
    left = set(os.listdir(root)) - before
    assert len(left) == 1 and left.pop().startswith("features-")
    assert written.where("order_dept_tip_rate is not null").count() > 0


def test_staging_restores_the_settings_and_sizes_the_shuffles(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 10)
    keys = ["spark.sql.shuffle.partitions", "spark.sql.classic.shuffleDependency.fileCleanup.enabled"]
    before, inside = [spark.conf.get(k) for k in keys], []

    def make():
        inside.extend(spark.conf.get(k) for k in keys)
        return spark.range(95).groupBy((F.col("id") % 7).alias("k")).count()

    assert session.stage(spark, "test", make, spark.range(95)).count() == 7
    assert inside == ["10", "true"]
    assert [spark.conf.get(k) for k in keys] == before


def test_products_bought_get_partitions_by_the_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 10)
    lines = spark.range(95).select((F.col("id") % 50).alias("order_id"), (F.col("id") % 3).alias("product_id"))
    labelled = spark.range(50).select(F.col("id").alias("order_id"), (F.col("id") % 4).alias("user_id"), (F.col("id") % 2 == 0).alias("tip"))
    effect = product_effect.product_tip_effect(lines, labelled)
    assert _plan(effect).count(", 10), REPARTITION_BY_NUM") == 2
    assert effect.count() == 3


def test_department_pairs_get_partitions_by_the_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 10)
    lines = spark.range(95).select((F.col("id") % 50).alias("order_id"), (F.col("id") % 3).alias("department_id"))
    pairs = rates.order_departments(lines)
    assert "hashpartitioning(order_id" in _plan(pairs) and ", 10)" in _plan(pairs)
    assert pairs.count() == 95


def test_department_trends_get_partitions_by_the_number_of_lines(spark, sf001, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 1_000)
    lines = Inputs(spark, sf001).lines_in.count()
    plan = _plan(series_reports.department_trend_fits(spark, sf001))
    assert f", {-(-lines // 1_000)}), REPARTITION_BY_NUM" in plan


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_backtest_forests_leave_no_shuffle_files_and_few_histograms(spark):
    assert [model_jobs.training_tasks(n) for n in (4_999, 100_000)] == [1, 21]
    assert model_jobs.training_tasks(10_000_000) <= 50
    session.free_shuffle_files(spark)
    before = _shuffle_files(spark)
    numbers = spark.range(100).repartition(4, "id")
    assert len(numbers.collect()) == 100 and _shuffle_files(spark) - before
    del numbers
    deadline = time.monotonic() + 30
    while _shuffle_files(spark) - before and time.monotonic() < deadline:
        # Spark's listeners may hold on to the last query for a moment.
        session.free_shuffle_files(spark)
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
