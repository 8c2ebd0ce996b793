"""Sales report over the product catalogue: months, departments and aisles with their subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipwise.functions import calendar as cal

LEVELS = ["month", "department", "aisle"]


def monthly_catalogue_report(lines_with_orders: DataFrame, labels: DataFrame) -> DataFrame:
    """Lines, orders, customers and tipped percentage by month, department and aisle, and in total per level.

    An order, and likewise a customer, counts once per group at each level, which sums over the level below would
    not give. So each is marked at its first row in every aisle, department and month, and sums of the marks are
    distinct counts. The lines are read once and shrink before each shuffle; the three levels are formed from the
    months' aisle totals.
    """
    baskets = (lines_with_orders.groupBy("order_id", "user_id", "order_date", "department_id", "aisle_id")
               .agg(F.count(F.lit(1)).alias("lines"))
               .join(labels.select("order_id", "tip"), "order_id", "left")
               .withColumn("month_start", cal.month_start("order_date")))

    def first_in(level: str, who: list[str]):
        if level == "aisle":  # one row each
            return F.lit(True)
        within = [*who, "department_id"] if level == "department" else who
        return F.row_number().over(Window.partitionBy(*within).orderBy("department_id", "aisle_id")) == 1

    marked = baskets.select("*", *[first_in(level, ["order_id"]).alias(level) for level in LEVELS])
    customers = marked.groupBy("month_start", "user_id", "department_id", "aisle_id").agg(
        F.sum("lines").alias("lines"),
        *[F.count_if(level).alias(f"orders_{level}") for level in LEVELS],
        *[F.count_if(F.col(level) & F.col("tip").isNotNull()).alias(f"labelled_{level}") for level in LEVELS],
        *[F.count_if(F.col(level) & F.col("tip")).alias(f"tipped_{level}") for level in LEVELS])
    counts = [f"{what}_{level}" for what in ("orders", "labelled", "tipped", "users") for level in LEVELS]
    aisles = (customers.select("*", *[first_in(level, ["month_start", "user_id"]).cast("int").alias(f"users_{level}")
                                      for level in LEVELS])
              .groupBy("month_start", "department_id", "aisle_id").agg(*[F.sum(c).alias(c) for c in ["lines", *counts]]))
    levels = [["month_start", "department_id", "aisle_id"], ["month_start", "department_id"], ["month_start"]]
    totals = aisles.groupingSets(levels, *levels[0]).agg(
        F.grouping("department_id").alias("_no_department"), F.grouping("aisle_id").alias("_no_aisle"),
        *[F.sum(c).alias(c) for c in ["lines", *counts]])

    def at_level(what: str):
        return (F.when(F.col("_no_department") == 1, F.col(f"{what}_month"))
                .when(F.col("_no_aisle") == 1, F.col(f"{what}_department")).otherwise(F.col(f"{what}_aisle")))

    return totals.select(*levels[0], F.col("lines").alias("n_lines"), at_level("orders").alias("n_orders"),
                         at_level("users").alias("n_users"),
                         F.try_divide(at_level("tipped") * 100.0, at_level("labelled")).alias("tip_percentage"))
