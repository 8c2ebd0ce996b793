"""The 32-column order feature table and the jobs that train and score on it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipwise.operators import features as feat
from tipwise.operators import shift
from tipwise.plans.tables import Inputs
from tipwise.session import new_run_dir, stage
from tipwise.sources.schemas import DEFAULT_TIP_RATE, FEATURE_COLUMNS


def stage_line_context(t: Inputs) -> DataFrame:
    """Write the labelled line context once to a fresh scratch folder, a row per order, and read it back.

    Six feature parts consume the deduplicated, joined lines; reading one
    written table replaces re-deriving it per part and cuts the lineage, so
    a lost executor never recomputes the line deduplication.
    """
    path = new_run_dir(t.spark, "line-context")
    feat.nest_lines(t.line_context).write.mode("overwrite").parquet(path)
    return t.spark.read.parquet(path)


def feature_table(t: Inputs, stage_lines: bool = True) -> DataFrame:
    """One row per valid order: basket, calendar, history and customer features, and the label.

    Each part is one aggregate (or windowed job) at its own grain, left-joined
    onto the valid orders on a unique key, so the row count equals the number
    of valid orders. Customer features use the whole history, later orders
    included. Orders without lines get NULL basket counts and rates but a 0
    alcohol flag, 0 customer counts and the default product rate. With
    ``stage_lines`` the line context is written once before the parts run, and
    each part that shuffles lines is written by itself, so that the shuffle
    files of only one of them lie on disk at a time.
    """
    def part(label: str, make: Callable[[], DataFrame]) -> DataFrame:
        return stage(t.spark, label, make) if stage_lines else make()

    orders = t.orders
    ctx = stage_line_context(t) if stage_lines else t.line_context
    basket = feat.order_basket_stats(orders, ctx, with_line_count=True)
    # Rates come back only for orders with a defined rate; defaults are placed below.
    dept = part("dept-rate", lambda: feat.order_dept_tip_rate(ctx, every_order=False))
    aisle = part("aisle-rate", lambda: feat.order_aisle_tip_rate(ctx, every_order=False))
    upp = part("product-rate", lambda: feat.user_product_tip_prob(ctx, every_order=False))
    cal_f = feat.order_calendar_features(orders)
    since = feat.order_time_since_last(t.gaps, t.median_gap)
    ubs = part("customer-baskets", lambda: feat.user_basket_stats(orders, ctx))
    habits = feat.user_purchase_habits(orders)
    intervals = feat.user_order_intervals(t.gaps, t.median_gap)
    # Each has one row per customer with an order. Joined first, the orders are shuffled by customer only once.
    customers = ubs.join(habits, "user_id").join(intervals, "user_id")
    out = (orders.select("order_id", "user_id")
           .join(basket, "order_id", "left")
           .join(dept, "order_id", "left")
           .join(aisle, "order_id", "left")
           .join(cal_f, "order_id", "left")
           .join(since, "order_id", "left")
           .join(upp, "order_id", "left")
           .join(t.labels, "order_id", "left")
           .join(customers, "user_id", "left"))
    has_lines = F.col("order_line_count").isNotNull()
    fills = {
        "order_has_alcohol": F.coalesce(F.col("order_has_alcohol"), F.lit(0)).cast("int"),
        "order_dept_tip_rate": F.when(has_lines, F.coalesce(F.col("order_dept_tip_rate"), F.lit(DEFAULT_TIP_RATE))),
        "order_aisle_tip_rate": F.when(has_lines, F.coalesce(F.col("order_aisle_tip_rate"), F.lit(DEFAULT_TIP_RATE))),
        "user_product_tip_prob": F.coalesce(F.col("user_product_tip_prob"), F.lit(DEFAULT_TIP_RATE)),
        "user_alcohol_purchase_count": F.coalesce(F.col("user_alcohol_purchase_count"), F.lit(0)).cast("bigint"),
        "user_total_product_purchase_count":
            F.coalesce(F.col("user_total_product_purchase_count"), F.lit(0)).cast("bigint"),
    }
    return out.select("order_id", "user_id",
                      *[fills.get(c, F.col(c)).alias(c) for c in FEATURE_COLUMNS], "tip")


def written_features(spark: SparkSession, data_dir: str, fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """The feature table, written to ``path`` (default: a fresh scratch folder); nothing else is left on disk."""
    t = Inputs(spark, data_dir, fmt)
    return stage(spark, "features", lambda: feature_table(t), t.lines_in, path)


def all_features(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The feature table, written to ``path`` (default: a fresh scratch folder) and checked.

    Fails unless the written table has exactly one row per valid order.
    """
    written = written_features(spark, data_dir, path=path)
    check_grain(written, Inputs(spark, data_dir).orders)
    return written


def feature_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: how far the orders to be predicted differ from the labelled ones that a model learns from."""
    targets = Inputs(spark, data_dir).template_in.select("order_id").distinct().withColumn("target", F.lit(True))
    rows = (all_features(spark, data_dir).join(targets, "order_id", "left")
            .select(*FEATURE_COLUMNS, F.col("tip").isNotNull().alias("train"), F.coalesce("target", F.lit(False)).alias("target")))
    return shift.feature_shift(rows.where("train or target"), FEATURE_COLUMNS)


def check_grain(features: DataFrame, orders: DataFrame) -> None:
    """Fail when the feature table does not have exactly one row per valid order."""
    got = features.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("order_id").alias("k")).first()
    want = orders.count()
    if got["n"] != want or got["k"] != want:
        raise ValueError(f"feature table has {got['n']} rows / {got['k']} orders, expected {want} valid orders")
