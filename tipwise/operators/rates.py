"""Tip rates over calendar periods and volume filters on order days, weeks and months.

``labelled`` below is valid orders inner-joined with their labels
(order_id, user_id, order_date, tip). Period tables have at most one row per
calendar period, so the small joins back to orders broadcast a table whose
size is bounded by the calendar span, not by the data volume.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipwise.functions import calendar as cal
from tipwise.session import partitions_for


class Filtered(NamedTuple):
    kept: DataFrame
    report: DataFrame


def labelled_orders(orders: DataFrame, labels: DataFrame) -> DataFrame:
    """Valid orders that carry a label."""
    return orders.join(labels.select("order_id", "tip"), "order_id")


def orders_with_labels(orders: DataFrame, labels: DataFrame, unlabelled_as_false: bool = True) -> DataFrame:
    """All valid orders with their label; unlabelled ones as False (or NULL)."""
    out = orders.join(labels.select("order_id", "tip"), "order_id", "left")
    if unlabelled_as_false:
        out = out.withColumn("tip", F.coalesce(F.col("tip"), F.lit(False)))
    return out


def pct(tip_col: str = "tip"):
    return F.avg(F.col(tip_col).cast("double")) * F.lit(100.0)


def rounded_pct():
    """100 x share tipped to two places, halves to even; from the counts, so that exact halves stay exact."""
    return F.bround(F.count_if("tip") * 100.0 / F.count("tip"), 2)


def daily_order_counts(orders: DataFrame) -> DataFrame:
    return (orders.groupBy(F.to_date("order_date").alias("order_day"))
            .agg(F.count(F.lit(1)).alias("n_orders"))
            .select("order_day", "n_orders", F.weekday("order_day").isin(5, 6).alias("is_weekend")))


def tip_rate_by_period(labelled: DataFrame, period: str = "D", keys: list[str] | None = None) -> DataFrame:
    """100 x share tipped per period start (H, D, W, M, Q, Y), labelled orders only."""
    keys = keys or []
    return (labelled.groupBy(*keys, cal.period_start("order_date", period).alias("time_period"))
            .agg(pct().alias("tip_percentage")))


def tip_rate_by_hour(labelled: DataFrame) -> DataFrame:
    return (labelled.groupBy(cal.hour_of_day("order_date").alias("hour"))
            .agg(rounded_pct().alias("tip_percentage")))


def _over_domain(spark, domain: list[str], name: str, index: str, rates: DataFrame, offset: int = 0) -> DataFrame:
    """Left-join rates onto every member of a fixed label domain (weekdays, months, seasons)."""
    dom = spark.createDataFrame([(n, i + offset) for i, n in enumerate(domain)], f"{name} string, {index} int")
    return dom.join(F.broadcast(rates), index, "left").select(name, index, "tip_percentage")


def tip_rate_by_weekday(labelled: DataFrame) -> DataFrame:
    rates = (labelled.groupBy(cal.day_of_week("order_date").alias("weekday_index"))
             .agg(rounded_pct().alias("tip_percentage")))
    return _over_domain(labelled.sparkSession, cal.WEEKDAY_NAMES, "weekday", "weekday_index", rates)


def tip_rate_by_month(labelled: DataFrame) -> DataFrame:
    rates = (labelled.groupBy(cal.month_of_year("order_date").alias("month_index"))
             .agg(rounded_pct().alias("tip_percentage")))
    return _over_domain(labelled.sparkSession, cal.MONTH_NAMES, "month", "month_index", rates, offset=1)


def tip_rate_by_season(labelled: DataFrame) -> DataFrame:
    rates = (labelled.groupBy(cal.season_index("order_date").alias("season_index"))
             .agg(rounded_pct().alias("tip_percentage")))
    return _over_domain(labelled.sparkSession, cal.SEASON_NAMES, "season", "season_index", rates)


def weekend_weekday_gap(labelled: DataFrame) -> DataFrame:
    """Weekday and weekend tipped percentages and their gap; an absent side counts as 0."""
    wk = cal.is_weekend("order_date")
    t = F.col("tip").cast("double")
    agg = labelled.agg(F.avg(F.when(~wk, t)).alias("wd"), F.avg(F.when(wk, t)).alias("we"))
    wd = F.coalesce(F.col("wd"), F.lit(0.0)) * 100.0
    we = F.coalesce(F.col("we"), F.lit(0.0)) * 100.0
    return agg.select(wd.alias("weekday_rate"), we.alias("weekend_rate"), (we - wd).alias("gap"))


def weekend_gap_by_period(labelled: DataFrame, period: str = "W", start_col: str = "week_start") -> DataFrame:
    """Per period: weekday and weekend tipped percentages and the gap (NULL if a side is empty)."""
    wk = cal.is_weekend("order_date")
    t = F.col("tip").cast("double")
    out = (labelled.groupBy(cal.period_start("order_date", period).alias(start_col))
           .agg((F.avg(F.when(~wk, t)) * 100.0).alias("weekday_rate"),
                (F.avg(F.when(wk, t)) * 100.0).alias("weekend_rate")))
    return out.withColumn("gap", F.col("weekend_rate") - F.col("weekday_rate"))


def weekend_adjusted_rate(labelled: DataFrame, gap_period: str = "W", period: str = "D") -> DataFrame:
    """Daily (or ``period``) tipped percentage after removing each ``gap_period``'s weekend lift.

    A weekend order's label minus its period's gap (weekend minus weekday
    share) is clipped to [0, 1]; weekday labels stay. A period lacking one
    side has no gap, so its weekend orders drop out of the mean.
    """
    wk = cal.is_weekend("order_date")
    t = F.col("tip").cast("double")
    staged = labelled.withColumn("_gp", cal.period_start("order_date", gap_period)).withColumn("_wk", wk)
    sides = staged.groupBy("_gp").agg(F.avg(F.when(F.col("_wk"), t)).alias("_we"),
                                      F.avg(F.when(~F.col("_wk"), t)).alias("_wd"))
    gaps = sides.select("_gp", (F.col("_we") - F.col("_wd")).alias("_gap"))
    adjusted_raw = F.when(F.col("_wk"), t - F.col("_gap")).otherwise(t)
    adjusted = F.when(adjusted_raw.isNull(), F.lit(None)).otherwise(F.least(F.greatest(adjusted_raw, F.lit(0.0)),
                                                                            F.lit(1.0)))
    joined = staged.join(F.broadcast(gaps), "_gp", "left")
    return (joined.groupBy(cal.period_start("order_date", period).alias("time_period"))
            .agg((F.avg(adjusted) * 100.0).alias("tip_percentage")))


def tip_rate_by_elapsed_week(orders: DataFrame, labelled: DataFrame, min_orders: int = 1000) -> DataFrame:
    """Labelled orders, tipped orders and percentage per whole week since the first valid order."""
    t0 = orders.agg(F.min("order_date")).scalar()
    week = F.floor(cal.elapsed_hours(t0, F.col("order_date")) / 168.0).cast("bigint")
    out = (labelled.groupBy(week.alias("week_index"))
           .agg(F.count(F.lit(1)).alias("total_orders"), F.count_if(F.col("tip")).alias("tipped_orders")))
    return (out.filter(F.col("total_orders") >= min_orders)
            .select("week_index", F.col("total_orders").cast("bigint"), F.col("tipped_orders").cast("bigint"),
                    (F.col("tipped_orders") * 100.0 / F.col("total_orders")).alias("tip_percentage")))


def busy_period_orders(orders: DataFrame, period: str, min_orders: int, start_col: str) -> Filtered:
    """Orders in periods holding at least ``min_orders`` rows of ``orders``, with the period start.

    The report row counts removed and remaining orders.
    """
    staged = orders.withColumn(start_col, cal.period_start("order_date", period))
    sizes = staged.groupBy(start_col).agg(F.count(F.lit(1)).alias("_n"))
    kept = staged.join(F.broadcast(sizes.filter(F.col("_n") >= min_orders).select(start_col)), start_col, "left_semi")
    report = sizes.agg(*[F.coalesce(F.sum(F.when(side, F.col("_n"))), F.lit(0)).cast("bigint").alias(name) for name, side in (
        ("removed", F.col("_n") < min_orders), ("remaining", F.col("_n") >= min_orders))])
    return Filtered(kept.select(*orders.columns, start_col), report)


def order_departments(lines: DataFrame) -> DataFrame:
    """Each order with every department among its lines, once.

    The lines may be raw: repeats fall away with the pairs, and lines of unknown orders when the pairs are joined with
    valid orders, so the lines need no such join of their own. The pairs stay together by order, as that join needs them.
    They get a fixed number of partitions, as ids compress so well that merged ones would hold very many rows.
    """
    return lines.select("order_id", "department_id").repartition(partitions_for(lines), "order_id").distinct()


def department_monthly_tip_rate(labelled: DataFrame, lines: DataFrame) -> DataFrame:
    """Per department id and month: distinct labelled orders and their tipped percentage.

    Lines are first reduced to distinct (order, department) pairs, so an order
    counts once per department however many lines it has there.
    """
    joined = order_departments(lines).join(labelled.select("order_id", "order_date", "tip"), "order_id")
    return (joined.groupBy("department_id", cal.month_start("order_date").alias("time_period"))
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("tip")).alias("_t"))
            .select("department_id", "time_period", F.col("n_orders").cast("bigint"),
                    (F.col("_t") * 100.0 / F.col("n_orders")).alias("tip_percentage")))
