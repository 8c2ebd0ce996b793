"""Named reports over a data folder: each takes (spark, data_dir) and returns a DataFrame.

These are the entry points a scheduler or notebook calls; they read the four
inputs of ``data_dir`` (Parquet files named after the tables), conform them,
and apply one operator. Only single counts and the validation report's few
rows reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipwise.operators import catalogue, cohorts
from tipwise.operators import features as feat
from tipwise.operators import history
from tipwise.operators import labels as labels_ops
from tipwise.operators import metrics
from tipwise.operators import product_effect
from tipwise.operators import rates
from tipwise.plans.tables import Inputs
from tipwise.session import new_run_dir
from tipwise.sources import inputs as src

log = logging.getLogger("tipwise.reports")


# ---------------------------------------------------------------- conformed inputs

def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders: distinct rows with a customer and a timestamp."""
    return Inputs(spark, data_dir).orders


def conform_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct basket lines of valid orders."""
    return Inputs(spark, data_dir).lines


def conform_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per valid order, later label rows correcting earlier ones."""
    return Inputs(spark, data_dir).labels


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, row count and null count of every required input column.

    The report is written to the scratch folder first; then the job fails if a
    required column is absent or a table has no rows.
    """
    t = Inputs(spark, data_dir)
    tables = {name: t.raw(name) for name in src.INPUT_NAMES}
    path = new_run_dir(spark, "input-validation")
    src.required_column_report(spark, tables).write.parquet(path)
    report = spark.read.parquet(path)
    src.raise_on_invalid(report.collect())
    return report


def column_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest text form of every column of the four inputs."""
    t = Inputs(spark, data_dir)
    return src.column_max_length({name: t.raw(name) for name in src.INPUT_NAMES})


# ---------------------------------------------------------------- order and customer features

def order_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return feat.order_basket_stats(t.orders, t.lines)


def order_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.order_calendar_features(Inputs(spark, data_dir).orders)


def order_time_since_last(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return feat.order_time_since_last(t.gaps, t.median_gap)


def order_dept_tip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.order_dept_tip_rate(Inputs(spark, data_dir).line_context)


def order_aisle_tip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.order_aisle_tip_rate(Inputs(spark, data_dir).line_context)


def user_product_tip_prob(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.user_product_tip_prob(Inputs(spark, data_dir).line_context)


def order_dept_tip_rate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.order_dept_tip_rate_strict(Inputs(spark, data_dir).line_context)


def customer_history_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about each order's customer just before it."""
    t = Inputs(spark, data_dir)
    return history.history_at_order(t.orders, t.lines_with_orders, t.labels)


def user_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return feat.user_basket_stats(t.orders, t.lines)


def user_purchase_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.user_purchase_habits(Inputs(spark, data_dir).orders)


def user_order_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return feat.user_order_intervals(t.gaps, t.median_gap)


def median_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).median_gap


def median_order_gap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.median_gap_approx(Inputs(spark, data_dir).gaps)


def user_product_purchase_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return feat.user_product_purchase_count(t.orders, t.lines)


def user_unique_product_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return feat.user_unique_product_count_approx(t.orders, t.lines)


def orders_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = Inputs(spark, data_dir).orders
    return orders.groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_orders"))


def users_by_min_orders(spark: SparkSession, data_dir: str, thresholds=(1, 4, 5, 10, 20, 40, 100)) -> DataFrame:
    """How many customers have at least each threshold of valid orders."""
    per_user = orders_per_user(spark, data_dir)
    counts = per_user.agg(*[F.count_if(F.col("n_orders") >= k).alias(f"t{k}") for k in thresholds])
    rows = [F.struct(F.lit(k).alias("min_orders"), F.col(f"t{k}").cast("bigint").alias("n_users"))
            for k in thresholds]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def user_tip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, tipped orders, and mean, sample deviation, min and max of labels."""
    t = Inputs(spark, data_dir)
    joined = rates.orders_with_labels(t.orders, t.labels, unlabelled_as_false=False)
    y = F.col("tip").cast("double")
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        F.sum(F.col("tip").cast("bigint")).alias("n_tips"),
        F.avg(y).alias("mean_tip"), F.stddev_samp(y).alias("std_tip"),
        F.min(y).cast("int").alias("min_tip"), F.max(y).cast("int").alias("max_tip"))


# ---------------------------------------------------------------- calendar rates

def daily_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.daily_order_counts(Inputs(spark, data_dir).orders)


def tip_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.tip_rate_by_period(Inputs(spark, data_dir).labelled, "D")


def tip_rate_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.tip_rate_by_period(Inputs(spark, data_dir).labelled, "W")


def tip_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.tip_rate_by_period(Inputs(spark, data_dir).labelled, "M")


def tip_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.tip_rate_by_hour(Inputs(spark, data_dir).labelled)


def tip_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.tip_rate_by_weekday(Inputs(spark, data_dir).labelled)


def tip_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.tip_rate_by_month(Inputs(spark, data_dir).labelled)


def tip_rate_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.tip_rate_by_season(Inputs(spark, data_dir).labelled)


def weekend_weekday_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.weekend_weekday_gap(Inputs(spark, data_dir).labelled)


def weekend_gap_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.weekend_gap_by_period(Inputs(spark, data_dir).labelled, "W")


def weekend_gap_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.weekend_gap_by_period(Inputs(spark, data_dir).labelled, "M", "month_start")


def weekend_adjusted_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.weekend_adjusted_rate(Inputs(spark, data_dir).labelled, gap_period="W", period="D")


def weekend_adjusted_monthly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.weekend_adjusted_rate(Inputs(spark, data_dir).labelled, gap_period="M", period="D")


def tip_rate_by_elapsed_week(spark: SparkSession, data_dir: str, min_orders: int = 1000) -> DataFrame:
    t = Inputs(spark, data_dir)
    return rates.tip_rate_by_elapsed_week(t.orders, t.labelled, min_orders)


def _busy_orders(orders: DataFrame, period: str, min_orders: int, start_col: str) -> DataFrame:
    """Orders of busy periods; how many were removed and how many remain is logged."""
    busy = rates.busy_period_orders(orders, period, min_orders, start_col)
    counts = busy.report.first()
    log.info("periods %s with %d orders or more: removed %d orders, remaining %d", period, min_orders,
             counts["removed"], counts["remaining"])
    return busy.kept


def busy_day_orders(spark: SparkSession, data_dir: str, min_orders: int = 300) -> DataFrame:
    return _busy_orders(Inputs(spark, data_dir).orders, "D", min_orders, "day_start")


def busy_week_orders(spark: SparkSession, data_dir: str, min_orders: int = 1200) -> DataFrame:
    return _busy_orders(Inputs(spark, data_dir).orders, "W", min_orders, "week_start")


def busy_month_orders(spark: SparkSession, data_dir: str, min_orders: int = 3500) -> DataFrame:
    return _busy_orders(Inputs(spark, data_dir).orders, "M", min_orders, "month_start")


def busy_day_labelled_orders(spark: SparkSession, data_dir: str, min_orders: int = 10) -> DataFrame:
    labelled = Inputs(spark, data_dir).labelled.select("order_id", "user_id", "order_date", "tip")
    return _busy_orders(labelled, "D", min_orders, "day_start")


def department_monthly_tip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return rates.department_monthly_tip_rate(t.labelled, t.lines_in)


def monthly_catalogue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, orders, customers and tipped percentage per month, department and aisle, with subtotals."""
    t = Inputs(spark, data_dir)
    return catalogue.monthly_catalogue_report(t.lines_with_orders, t.labels)


def customer_cohort_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the tip rate moves because customers stay or because newer ones tip differently."""
    t = Inputs(spark, data_dir)
    return cohorts.customer_cohort_tips(t.orders, t.labels)


def product_tip_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often the same customers tip when a product is in the basket."""
    t = Inputs(spark, data_dir)
    return product_effect.product_tip_effect(t.lines_in, t.labelled)


# ---------------------------------------------------------------- label histories and scores

def user_tip_lags(spark: SparkSession, data_dir: str, n_lags: int = 10) -> DataFrame:
    return labels_ops.user_tip_lags(Inputs(spark, data_dir).labelled, n_lags)


def complete_tip_histories(spark: SparkSession, data_dir: str, n_lags: int = 10) -> DataFrame:
    """Each label with the customer's ``n_lags`` previous ones as 1 and 0, where there are that many."""
    lags = labels_ops.user_tip_lags(Inputs(spark, data_dir).labelled, n_lags, as_numbers=True, complete_only=True)
    return lags.drop("order_id", "order_date")


def lagged_tip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return labels_ops.lagged_tip_features(rates.orders_with_labels(t.orders, t.labels, unlabelled_as_false=False))


def tip_transition_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels_ops.tip_transition_table(labels_ops.user_tip_lags(Inputs(spark, data_dir).labelled, 2))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of the previous-label stand-in predictor."""
    return metrics.classification_report(labels_ops.previous_label_predictions(Inputs(spark, data_dir).labelled))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(labels_ops.previous_label_predictions(Inputs(spark, data_dir).labelled))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the earlier-tipped-share stand-in score."""
    return metrics.roc_auc(labels_ops.earlier_tip_share(Inputs(spark, data_dir).labelled))
