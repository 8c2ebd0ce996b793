"""Per-order and per-customer features of the tip model.

Inputs are the conformed tables: ``orders`` (order_id, user_id, order_date),
``lines`` (the basket lines of valid orders) and ``labels`` (order_id, tip).
Every function returns one row per entity key and leaves defaults for
missing entities to the caller that joins them (see ``plans.features``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipwise.functions import calendar as cal
from tipwise.operators.sequence import exact_median, keyed_lags, running_item_sums, running_sums
from tipwise.sources.schemas import ALCOHOL_DEPARTMENT, DEFAULT_TIP_RATE

USER_ORDER = ["order_date", "order_id"]
#: Array column of an order's lines.
LINES = "_lines"


def label_value(tip: Column) -> Column:
    """Tip as 1.0 / 0.0, an unlabelled order counting as 0."""
    return F.when(tip, F.lit(1.0)).otherwise(F.lit(0.0))


def label_lines(lines_with_orders: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the order's label ``tip`` and its value ``y`` (unlabelled counts as 0)."""
    return (lines_with_orders.join(labels.select("order_id", "tip"), "order_id", "left")
            .withColumn("y", label_value(F.col("tip"))))


def nest_lines(ctx: DataFrame) -> DataFrame:
    """One row per order with the product, department and aisle of its lines in the array ``LINES``.

    The features take such rows in place of lines, and then need not bring an order's lines together again.
    """
    return ctx.groupBy("order_id", "user_id", "order_date", "tip", "y").agg(
        F.collect_list(F.struct("product_id", "department", "aisle")).alias(LINES))


def unnest_lines(lines: DataFrame) -> DataFrame:
    """The lines of ``nest_lines``, one per row; other lines as they are."""
    if LINES not in lines.columns:
        return lines
    return lines.select(*[c for c in lines.columns if c != LINES], F.inline(LINES))


def _with_user(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines with user_id, joining orders only when the lines do not carry it yet."""
    if "user_id" in lines.columns:
        return lines
    return lines.join(orders.select("order_id", "user_id"), "order_id")


# ---------------------------------------------------------------- basket

def order_basket_stats(orders: DataFrame, lines: DataFrame, flag_department: str = ALCOHOL_DEPARTMENT,
                       with_line_count: bool = False) -> DataFrame:
    """Alcohol flag, product count, distinct departments and aisles, and their ratios.

    An order without lines gets NULL counts and ratios and a 0 alcohol flag.
    ``with_line_count`` adds ``order_line_count`` (lines of any kind, NULL without lines).
    """
    if LINES in lines.columns:
        products, departments, aisles = [F.array_compact(F.col(f"{LINES}.{c}")) for c in ("product_id", "department", "aisle")]
        per_order = lines.select(
            "order_id", F.size(LINES).alias("order_line_count"),
            F.array_contains(departments, flag_department).cast("int").alias("order_has_alcohol"),
            F.size(products).alias("order_product_count"),
            F.size(F.array_distinct(departments)).alias("order_unique_dept_count"),
            F.size(F.array_distinct(aisles)).alias("order_unique_aisle_count"))
    else:
        per_order = lines.groupBy("order_id").agg(
            F.count(F.lit(1)).alias("order_line_count"),
            F.max(F.when(F.col("department") == flag_department, 1).otherwise(0)).alias("order_has_alcohol"),
            F.count("product_id").alias("order_product_count"),
            # Baskets are small; a set each costs less than a copy of the lines per distinct count.
            F.size(F.collect_set("department")).alias("order_unique_dept_count"),
            F.size(F.collect_set("aisle")).alias("order_unique_aisle_count"),
        )
    out = orders.select("order_id").join(per_order, "order_id", "left")
    return out.select(
        "order_id",
        F.coalesce(F.col("order_has_alcohol"), F.lit(0)).cast("int").alias("order_has_alcohol"),
        F.col("order_product_count").cast("bigint"),
        F.col("order_unique_dept_count").cast("bigint"),
        F.col("order_unique_aisle_count").cast("bigint"),
        F.try_divide(F.col("order_unique_dept_count").cast("double"), F.col("order_product_count"))
        .alias("order_unique_dept_ratio"),
        F.try_divide(F.col("order_unique_aisle_count").cast("double"), F.col("order_product_count"))
        .alias("order_unique_aisle_ratio"),
        *([F.col("order_line_count").cast("bigint")] if with_line_count else []),
    )


def user_basket_stats(orders: DataFrame, lines: DataFrame, flag_department: str = ALCOHOL_DEPARTMENT) -> DataFrame:
    """Per customer over the whole basket history (later orders included).

    user_alcohol_purchase_count and user_total_product_purchase_count are 0
    for a customer without lines; the other columns are NULL.
    """
    per_user = _with_user(unnest_lines(lines), orders).groupBy("user_id").agg(
        F.count_if(F.col("department") == flag_department).alias("alc"),
        F.count("product_id").alias("total"),
        F.count_distinct("product_id").alias("uniq"),
    )
    users = orders.select("user_id").distinct()
    out = users.join(per_user, "user_id", "left")
    return out.select(
        "user_id",
        F.coalesce(F.col("alc"), F.lit(0)).cast("bigint").alias("user_alcohol_purchase_count"),
        F.col("total").cast("bigint").alias("user_total_purchase_count"),
        F.col("uniq").cast("bigint").alias("user_unique_product_count"),
        F.try_divide(F.col("uniq").cast("double"), F.col("total")).alias("user_unique_to_total_ratio"),
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("user_total_product_purchase_count"),
    )


def user_product_purchase_count(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines per (customer, product), products that are NULL left out."""
    return (_with_user(lines.filter(F.col("product_id").isNotNull()), orders)
            .groupBy("user_id", "product_id")
            .agg(F.count(F.lit(1)).alias("purchase_count")))


def user_unique_product_count_approx(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct products per customer, for very long histories.

    Repeated (customer, product) pairs fall away before and after one shuffle, and the pairs left are counted: the
    ids of a usual history take less room than a sketch of 1% error would, and the count is exact.
    """
    return (user_product_purchase_count(orders, lines).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("approx_unique_products")))


# ---------------------------------------------------------------- calendar

def order_calendar_features(orders: DataFrame) -> DataFrame:
    """Hour, weekday (Monday = 0), weekend flag and the cyclic hour and season of each order."""
    hour_sin, hour_cos = cal.cyclic(cal.hour_of_day("order_date"), 24)
    season_sin, season_cos = cal.cyclic(cal.month_of_year("order_date"), 12)
    return orders.select(
        "order_id",
        cal.hour_of_day("order_date").alias("order_placed_hour"),
        cal.day_of_week("order_date").alias("order_placed_dow"),
        cal.is_weekend("order_date").cast("int").alias("order_is_weekend"),
        hour_sin.alias("order_placed_hour_sin"), hour_cos.alias("order_placed_hour_cos"),
        season_sin.alias("order_placed_season_sin"), season_cos.alias("order_placed_season_cos"),
    )


def user_purchase_habits(orders: DataFrame) -> DataFrame:
    """Most frequent hour, weekday and month per customer (ties go to the smallest).

    ``mode`` keeps a small value -> count map per group and merges partial
    maps, so a customer with very many orders does not gather them.
    """
    per_user = orders.groupBy("user_id").agg(
        F.mode(cal.hour_of_day("order_date"), True).alias("user_frequent_purchase_hour"),
        F.mode(cal.day_of_week("order_date"), True).alias("user_frequent_purchase_dow"),
        F.mode(cal.month_of_year("order_date"), True).alias("user_frequent_purchase_month"),
    )
    hour_sin, hour_cos = cal.cyclic("user_frequent_purchase_hour", 24)
    season_sin, season_cos = cal.cyclic("user_frequent_purchase_month", 12)
    return per_user.select(
        "user_id",
        F.col("user_frequent_purchase_hour").cast("int"),
        F.col("user_frequent_purchase_dow").cast("int"),
        hour_sin.alias("user_frequent_hour_sin"), hour_cos.alias("user_frequent_hour_cos"),
        season_sin.alias("user_frequent_season_sin"), season_cos.alias("user_frequent_season_cos"),
    )


# ---------------------------------------------------------------- order gaps

def order_gaps(orders: DataFrame) -> DataFrame:
    """Each valid order with ``gap_hours`` since the same customer's previous order.

    Customers' orders are sorted by (order_date, order_id); the first order of
    a customer has a NULL gap.
    """
    lagged = keyed_lags(orders.select("order_id", "user_id", "order_date"), ["user_id"], USER_ORDER,
                        ["order_date"], 1)
    return lagged.withColumn("gap_hours", cal.elapsed_hours("order_date_lag1", "order_date")).drop("order_date_lag1")


def median_gap(gaps: DataFrame, fallback: float = 24.0) -> DataFrame:
    """One row: exact pooled median of the gaps (fallback when none) and n_gaps."""
    med = exact_median(gaps, "gap_hours", bucket_width=1.0)
    return med.select(F.coalesce(F.col("median"), F.lit(fallback)).alias("median_gap_hours"),
                      F.col("n").alias("n_gaps"))


def median_gap_approx(gaps: DataFrame, fallback: float = 24.0, accuracy: int = 100_000) -> DataFrame:
    """One row: ``percentile_approx`` median of the gaps (rank error about 1/accuracy)."""
    g = gaps.filter(F.col("gap_hours").isNotNull())
    return g.agg(
        F.coalesce(F.percentile_approx("gap_hours", 0.5, accuracy), F.lit(fallback)).alias("median_gap_hours_approx"),
        F.count(F.lit(1)).cast("bigint").alias("n_gaps"))


def order_time_since_last(gaps: DataFrame, median_row: DataFrame) -> DataFrame:
    """Hours since the previous order; the pooled median gap for a first order."""
    m = median_row.select("median_gap_hours").scalar()
    return gaps.select("order_id", F.coalesce(F.col("gap_hours"), m).alias("order_time_since_last_hours"))


def user_order_intervals(gaps: DataFrame, median_row: DataFrame) -> DataFrame:
    """Mean gap per customer; the pooled median gap for a customer with one order."""
    m = median_row.select("median_gap_hours").scalar()
    return (gaps.groupBy("user_id").agg(F.avg("gap_hours").alias("g"))
            .select("user_id", F.coalesce(F.col("g"), m).alias("user_avg_order_interval_hours")))


# ---------------------------------------------------------------- running tip rates

def _order_rate(per_block: DataFrame, ctx: DataFrame | None, out_col: str, default: float) -> DataFrame:
    """Mean of per-line prior rates per order from block sums.

    With ``ctx``, every order with lines gets a row (the default when no line
    has a prior rate); without it, only orders with a defined rate are
    returned and the caller places the default.
    """
    per_order = (per_block.groupBy("order_id").agg(F.sum("_rate_sum").alias("_s"), F.sum("_rate_n").alias("_n"))
                 .filter(F.col("_n") > 0))
    if ctx is None:
        return per_order.select("order_id", (F.col("_s") / F.col("_n")).alias(out_col))
    return (ctx.select("order_id").distinct().join(per_order, "order_id", "left")
            .select("order_id", F.when(F.col("_n") > 0, F.col("_s") / F.col("_n"))
                    .otherwise(F.lit(default)).alias(out_col)))


def running_tip_rate(ctx: DataFrame, keys: Sequence[str], out_col: str, default: float = DEFAULT_TIP_RATE,
                     every_order: bool = True) -> DataFrame:
    """Per order: mean over its lines of the tipped share of earlier lines of the same key.

    Within a key, lines are ordered by (order_date, order_id, add_to_cart_order,
    product_id); a line's prior rate is the mean ``y`` of all lines before it,
    including earlier lines of its own order. Lines with a NULL key have no
    prior rate and precede nothing.

    The lines of one order and key are consecutive in that order and share
    ``y``, so they are collapsed into one block (k lines). With C lines and S
    tipped before the block, its j-th line (j = 0..k-1) has rate
    (S + j*y) / (C + j). C and S come from running sums over blocks of equal
    size, so neither a key holding a third of all lines nor its busiest day
    sets the size of a task. ``user_id`` is a key of the order, all others are
    keys of its lines.
    """
    own, bought = [k for k in keys if k == "user_id"], [k for k in keys if k != "user_id"]
    if LINES in ctx.columns:
        named = F.filter(LINES, lambda line: reduce(Column.__and__, [line[k].isNotNull() for k in bought], F.lit(True)))
        item = F.transform(named, lambda line: line[bought[0]] if len(bought) == 1 else F.struct(*[line[k] for k in bought]))
        orders = ctx.select("order_id", "order_date", "y", *own, item.alias("_items")).where(F.size("_items") > 0)
    else:
        item = F.col(bought[0]) if len(bought) == 1 else F.struct(*bought, F.lit(0))
        orders = (ctx.na.drop(subset=list(keys)).groupBy("order_id", "order_date", *own)
                  .agg(F.max("y").alias("y"), F.collect_list(item).alias("_items")))
    ranked = running_item_sums(orders, own, USER_ORDER, "_items", "y")
    c = F.col("n_before").cast("double")
    s = F.col("y_before").cast("double")
    y = F.col("y")
    rate_sum = F.aggregate(
        F.sequence(F.lit(0), F.col("n").cast("int") - 1), F.lit(0.0),
        lambda acc, j: acc + F.when(c + j > 0, (s + j * y) / (c + j)).otherwise(F.lit(0.0)))
    rate_n = F.col("n") - F.when(F.col("n_before") == 0, 1).otherwise(0)
    per_block = ranked.select("order_id", rate_sum.alias("_rate_sum"), rate_n.alias("_rate_n"))
    return _order_rate(per_block, ctx if every_order else None, out_col, default)


def strict_running_tip_rate(ctx: DataFrame, keys: Sequence[str], out_col: str,
                            default: float = DEFAULT_TIP_RATE, every_order: bool = True) -> DataFrame:
    """Leak-free variant: the prior rate of a line counts only lines of strictly earlier order times.

    Lines of the same order, and of other orders placed in the same second,
    never count, so changing an order's own label cannot change its value.
    """
    kcols = list(keys)
    keyed = ctx.filter(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in kcols)))
    per_ts = (keyed.groupBy(*kcols, "order_date")
              .agg(F.count(F.lit(1)).alias("_k"), F.sum("y").alias("_ks")))
    ranked = running_sums(per_ts, kcols, ["order_date"], ["_k", "_ks"])
    rates = ranked.select(*kcols, "order_date",
                          F.when(F.col("_k_before") > 0, F.col("_ks_before") / F.col("_k_before")).alias("_rate"))
    blocks = keyed.groupBy(*kcols, "order_date", "order_id").agg(F.count(F.lit(1)).alias("_k"))
    per_block = (blocks.join(rates, [*kcols, "order_date"])
                 .select("order_id",
                         F.coalesce(F.col("_rate") * F.col("_k"), F.lit(0.0)).alias("_rate_sum"),
                         F.when(F.col("_rate").isNotNull(), F.col("_k")).otherwise(0).alias("_rate_n")))
    return _order_rate(per_block, ctx if every_order else None, out_col, default)


def order_dept_tip_rate(ctx: DataFrame, every_order: bool = True) -> DataFrame:
    return running_tip_rate(ctx, ["department"], "order_dept_tip_rate", every_order=every_order)


def order_aisle_tip_rate(ctx: DataFrame, every_order: bool = True) -> DataFrame:
    return running_tip_rate(ctx, ["aisle"], "order_aisle_tip_rate", every_order=every_order)


def user_product_tip_prob(ctx: DataFrame, every_order: bool = True) -> DataFrame:
    """Orders without a line that names a product have no value, and no row."""
    nested = LINES in ctx.columns
    named = ctx.filter(F.exists(LINES, lambda line: line["product_id"].isNotNull()) if nested else F.col("product_id").isNotNull())
    return running_tip_rate(named, ["user_id", "product_id"], "user_product_tip_prob", every_order=every_order)


def order_dept_tip_rate_strict(ctx: DataFrame) -> DataFrame:
    return strict_running_tip_rate(ctx, ["department"], "order_dept_tip_rate_strict")
