"""Customers grouped by the month of their first order, followed month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipwise.functions import calendar as cal


def customer_cohort_tips(orders: DataFrame, labels: DataFrame) -> DataFrame:
    """Customers, orders and tipped percentage per cohort and month, up to the month of the latest order.

    The orders are read once and shrink to one row per customer and month before a customer's first month is looked
    up. Months without orders are filled in from a cohort's own list of months, which the calendar bounds.
    """
    months = (orders.join(labels.select("order_id", "tip"), "order_id", "left")
              .groupBy("user_id", cal.month_start("order_date").alias("order_month"))
              .agg(F.count(F.lit(1)).alias("n_orders"), F.count("tip").alias("labelled"), F.count_if("tip").alias("tipped")))
    cells = (months.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("user_id")))
             .groupBy("cohort_month", "order_month")
             .agg(F.count(F.lit(1)).alias("users"), *[F.sum(c).alias(c) for c in ("n_orders", "labelled", "tipped")]))
    by_month = F.map_from_entries(F.collect_list(F.struct(
        "order_month", F.struct("users", "n_orders", "labelled", "tipped"))))
    cohorts = (cells.groupBy("cohort_month").agg(by_month.alias("cells"), F.max("order_month").alias("last"))
               .withColumn("last", F.max("last").over(Window.partitionBy())))
    filled = cohorts.select("cohort_month", F.col("cells")[F.col("cohort_month")]["users"].alias("cohort_users"), "cells",
                            F.explode(F.sequence("cohort_month", "last", F.expr("interval 1 month"))).alias("order_month"))
    cell = F.col("cells")[F.col("order_month")]
    return filled.select("cohort_month", "order_month", "cohort_users",
                         F.coalesce(cell["users"], F.lit(0)).alias("active_users"),
                         F.coalesce(cell["n_orders"], F.lit(0)).alias("n_orders"),
                         F.try_divide(cell["tipped"] * 100.0, cell["labelled"]).alias("tip_percentage"))
