"""Time-series reports and forecasts over a data folder; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipwise.functions import calendar as cal
from tipwise.operators import autocorr, forecast, metrics, rates, series, trend
from tipwise.plans.tables import Inputs
from tipwise.session import new_run_dir


class ThinHours(ValueError):
    """No hour has enough orders to stand for a busy period."""


def _orders_with_tips(t: Inputs) -> DataFrame:
    return rates.orders_with_labels(t.orders, t.labels, unlabelled_as_false=True)


def hourly_tip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and tipped share of every hour, unlabelled orders as not tipped."""
    return series.hourly_tip_share(_orders_with_tips(Inputs(spark, data_dir)))


def hourly_tip_percent_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.hourly_percent_filled(Inputs(spark, data_dir).labelled)


def trim_stable_hours(spark: SparkSession, data_dir: str, min_orders: int = 30) -> DataFrame:
    """Hourly share between the first and last hour with ``min_orders`` orders, with its first difference.

    Fails if no hour has that many, so that a thin load does not pass for a finished one.
    """
    share = series.hourly_tip_share(_orders_with_tips(Inputs(spark, data_dir)))
    if share.where(F.col("num_orders") >= min_orders).isEmpty():
        raise ThinHours(f"No hour has {min_orders} orders or more")
    trimmed = series.trim_stable(share, "num_orders", min_orders)
    return series.first_difference(trimmed, "tip_share", "d_tip_share").select(
        "ts", "tip_share", "num_orders", "d_tip_share")


def tip_share_forecast(spark: SparkSession, data_dir: str, min_orders: int = 30, steps: int = 168,
                       path: str | None = None) -> DataFrame:
    """Trimmed hourly share with its difference, followed by a 168-hour seasonal ARIMA forecast.

    The model sees the share with empty hours carried forward; history rows
    keep their gaps. Forecast rows have NULL counts and ``is_forecast`` true.
    Both are written as one table to ``path`` (default: a fresh scratch folder).
    """
    path = path or new_run_dir(spark, "tip-share-forecast")
    history = trim_stable_hours(spark, data_dir, min_orders)
    filled = series.forward_fill(history, "tip_share", "_model_input")
    fc, _ = forecast.forecast_series(filled, "_model_input", "ts", season=24, steps=steps, step="1h")
    future = fc.select("ts", F.col("forecast").alias("tip_share"), F.lit(None).cast("bigint").alias("num_orders"),
                       F.lit(None).cast("double").alias("d_tip_share"), F.lit(True).alias("is_forecast"))
    history.withColumn("is_forecast", F.lit(False)).unionByName(future).write.parquet(path)
    return spark.read.parquet(path)


def _daily_rate(t: Inputs) -> DataFrame:
    return rates.tip_rate_by_period(t.labelled, "D")


def seasonal_decompose_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tipped percentage = trend (7-day centred mean) + weekly seasonal part + residual."""
    dec = series.seasonal_decompose(_daily_rate(Inputs(spark, data_dir)), "tip_percentage", 7, ts="time_period")
    return dec.select("time_period", "observed", "trend", "seasonal", "resid")


def residual_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_residuals(Inputs(spark, data_dir).labelled)


def daily_residuals(labelled: DataFrame) -> DataFrame:
    """Daily tipped percentage and what its trend and weekly pattern leave; days without a trend are left out."""
    dec = series.seasonal_decompose(rates.tip_rate_by_period(labelled, "D"), "tip_percentage", 7, ts="time_period")
    return dec.filter(F.col("trend").isNotNull()).select("time_period", F.col("observed").alias("raw"), "resid")


def deseasonalized_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hour_profile(Inputs(spark, data_dir).labelled)


def hour_profile(labelled: DataFrame) -> DataFrame:
    """Mean hourly tipped percentage per hour of day, raw and without the daily seasonal part."""
    filled = series.hourly_percent_filled(labelled)
    dec = series.seasonal_decompose(filled, "tip_percentage", 24, ts="ts")
    return (dec.groupBy(cal.hour_of_day("ts").alias("hour"))
            .agg(F.avg("observed").alias("mean_observed"),
                 F.avg(F.col("observed") - F.col("seasonal")).alias("mean_deseasonalized")))


def next_day_supervised_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.supervised_frame(residual_daily_series(spark, data_dir))


def _daily_split(t: Inputs) -> DataFrame:
    return series.chronological_split(_daily_rate(t), 0.8, ts="time_period")


def forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of repeating the last training day over the last 20% of days."""
    split = _daily_split(Inputs(spark, data_dir))
    test = split.filter(~F.col("is_train"))
    fc = forecast.last_value_forecast(test, split.filter(F.col("is_train")), "tip_percentage", "time_period")
    return metrics.rmse(fc, "tip_percentage", "forecast")


def sarima_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly seasonal ARIMA fitted on the first 80% of days, forecasting the rest by position."""
    split = _daily_split(Inputs(spark, data_dir))
    train = split.filter(F.col("is_train"))
    test = split.filter(~F.col("is_train"))
    n_test = test.count()
    fc, _ = forecast.forecast_series(train, "tip_percentage", "time_period", season=7, steps=max(n_test, 1),
                                     step="1D")
    test_pos = test.withColumn("horizon", (F.row_number().over(
        Window.orderBy("time_period"))).cast("int"))
    return (test_pos.join(fc.select("horizon", "forecast"), "horizon", "left")
            .select("time_period", F.col("tip_percentage").alias("actual"), "forecast"))


def sarima_backtest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the seasonal ARIMA backtest beside the last-value RMSE over the same test days."""
    bt = sarima_backtest(spark, data_dir)
    naive = forecast_rmse(spark, data_dir)
    return (metrics.rmse(bt, "actual", "forecast").withColumnRenamed("rmse", "sarima_rmse")
            .select("n_test", "sarima_rmse", naive.select("rmse").scalar().alias("last_value_rmse")))


def department_tip_share_forecast(spark: SparkSession, data_dir: str, min_days: int = 56,
                                  steps: int = 28) -> DataFrame:
    """Daily tipped share per department with a 28-day weekly seasonal ARIMA forecast each.

    An order belongs to every department among its lines. Departments with
    fewer than ``min_days`` history days get no forecast rows (see the fit
    status from ``department_forecast_status``).
    """
    history, fc, _ = _department_forecasts(spark, data_dir, min_days, steps)
    future = fc.select("department_id", "day", F.lit(None).cast("bigint").alias("n_orders"),
                       F.col("forecast").alias("tip_share"), F.lit(True).alias("is_forecast"))
    return (history.select("department_id", "day", "n_orders", "tip_share", F.lit(False).alias("is_forecast"))
            .unionByName(future))


def department_forecast_status(spark: SparkSession, data_dir: str, min_days: int = 56, steps: int = 28) -> DataFrame:
    return _department_forecasts(spark, data_dir, min_days, steps)[2]


def _department_forecasts(spark, data_dir, min_days, steps):
    t = Inputs(spark, data_dir)
    pairs = rates.order_departments(t.lines_in)
    per_dept = pairs.join(_orders_with_tips(t).select("order_id", "order_date", "tip"), "order_id")
    history = series.daily_tip_share(per_dept, ["department_id"])
    filled = series.forward_fill(history, "tip_share", "_model_input", ["department_id"], ts="day")
    fc, status = forecast.forecast_series(filled, "_model_input", "day", season=7, steps=steps, step="1D",
                                          keys=["department_id"], min_points=min_days)
    return history, fc, status


def _monthly_rate(t: Inputs) -> DataFrame:
    return rates.tip_rate_by_period(t.labelled, "M")


def trend_fit_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.basis_trends(_monthly_rate(Inputs(spark, data_dir)), "tip_percentage")


def trend_fit_polynomial(spark: SparkSession, data_dir: str) -> DataFrame:
    fits = trend.polynomial_trends(_monthly_rate(Inputs(spark, data_dir)), "tip_percentage")
    return fits.select("trend_type", *[F.col(c).alias(f"c{i}") for i, c in enumerate("abcd")], "r_squared", "n_points")


def trend_fit_nonlinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nonlinear trends of the monthly tipped percentage; ``sse`` is what they leave of its squared deviations."""
    monthly = _monthly_rate(Inputs(spark, data_dir))
    spread = monthly.agg(F.var_pop("tip_percentage") * F.count("tip_percentage")).scalar()
    return trend.nonlinear_trends(monthly, "tip_percentage").select(
        "trend_type", "a", "b", "c", "d", ((1 - F.col("r_squared")) * spread).alias("sse"), "r_squared", "converged")


def busy_week_trend_curves(spark: SparkSession, data_dir: str, min_orders: int = 1200) -> DataFrame:
    """Weekly tipped percentage of weeks with ``min_orders`` orders or more, beside nine fitted trend curves."""
    t = Inputs(spark, data_dir)
    busy = rates.busy_period_orders(t.orders, "W", min_orders, "week_start").kept
    return trend.trend_curves(rates.tip_rate_by_period(rates.labelled_orders(busy, t.labels), "W"), "tip_percentage")


def department_trend_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear trend of every department's monthly tipped percentage, all fitted in one aggregate."""
    t = Inputs(spark, data_dir)
    monthly = rates.department_monthly_tip_rate(t.labelled, t.lines_in)
    staged = series.with_positions(monthly, ["department_id"], "time_period")
    return trend.linear_fit(staged, F.col("pos"), "tip_percentage", ["department_id"], min_points=3)


def elapsed_week_sqrt_trend(spark: SparkSession, data_dir: str, min_orders: int = 1000) -> DataFrame:
    """a + b*sqrt(week_index) over well-filled weeks since the first order."""
    t = Inputs(spark, data_dir)
    weekly = rates.tip_rate_by_elapsed_week(t.orders, t.labelled, min_orders)
    return trend.linear_fit(weekly, F.sqrt(F.col("week_index").cast("double")), "tip_percentage")


def _products(spark, data_dir, within_user=False):
    seq = autocorr.label_sequence(Inputs(spark, data_dir).labelled)
    return autocorr.lag_products(seq, 30, within_user=within_user)


def label_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    return autocorr.autocorrelation(_products(spark, data_dir))


def user_label_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    return autocorr.autocorrelation(_products(spark, data_dir, within_user=True))


def partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    return autocorr.partial_autocorrelation(_products(spark, data_dir))
