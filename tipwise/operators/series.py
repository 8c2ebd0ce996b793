"""Regular time series built from orders, and their classical decomposition.

A series is a long table ``(*keys, ts, value)``. Series operators take
optional ``keys`` so many series (per department, per region) are handled in
one job, one window partition per series. Series are aggregates with at most
one row per calendar period, so a series window holds a bounded number of
rows whatever the order volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipwise.functions import calendar as cal


def _w(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def time_grid(spans: DataFrame, keys: Sequence[str], start: str, end: str, step: str, ts: str = "ts") -> DataFrame:
    """Every period start from ``start`` to ``end`` per key, one row each."""
    return spans.select(*keys, F.explode(F.sequence(F.col(start), F.col(end), F.expr(f"INTERVAL {step}"))).alias(ts))


def hourly_tip_share(orders_labelled: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Orders and tipped share for every hour from the first to the last order hour.

    ``orders_labelled`` has a boolean ``tip`` where unlabelled counts as False.
    Empty hours have num_orders 0 and a NULL share.
    """
    keys = list(keys)
    hourly = (orders_labelled.groupBy(*keys, cal.hour_start("order_date").alias("ts"))
              .agg(F.count(F.lit(1)).alias("num_orders"), F.count_if(F.col("tip")).alias("_tipped")))
    spans = hourly.groupBy(*keys).agg(F.min("ts").alias("_a"), F.max("ts").alias("_b"))
    grid = time_grid(spans, keys, "_a", "_b", "1 HOUR")
    out = grid.join(hourly, [*keys, "ts"], "left")
    n = F.coalesce(F.col("num_orders"), F.lit(0)).cast("bigint")
    return out.select(*keys, "ts", F.when(n > 0, F.col("_tipped") / n).alias("tip_share"), n.alias("num_orders"))


def daily_tip_share(orders_labelled: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Orders and tipped share for every day from each key's first to last order day."""
    keys = list(keys)
    daily = (orders_labelled.groupBy(*keys, F.to_date("order_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("tip")).alias("_tipped")))
    spans = daily.groupBy(*keys).agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
    grid = time_grid(spans, keys, "_a", "_b", "1 DAY", ts="day")
    out = grid.join(daily, [*keys, "day"], "left")
    n = F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint")
    return out.select(*keys, "day", n.alias("n_orders"), F.when(n > 0, F.col("_tipped") / n).alias("tip_share"))


def hourly_percent_filled(labelled: DataFrame) -> DataFrame:
    """Hourly tipped percentage of labelled orders on a full grid; empty hours are 0."""
    share = hourly_tip_share(labelled)
    return share.select("ts", F.coalesce(F.col("tip_share") * 100.0, F.lit(0.0)).alias("tip_percentage"))


def trim_stable(series: DataFrame, count_col: str, min_count: int, keys: Sequence[str] = (), ts: str = "ts") -> DataFrame:
    """Keep the span from the first to the last bucket with at least ``min_count``.

    Thin buckets inside the span stay. A series where no bucket qualifies
    keeps no rows, so a scheduled run over thin data yields an empty span
    instead of failing.
    """
    keys = list(keys)
    ok_ts = F.when(F.col(count_col) >= min_count, F.col(ts))
    spans = series.groupBy(*keys).agg(F.min(ok_ts).alias("_a"), F.max(ok_ts).alias("_b"))
    if keys:
        joined = series.join(spans, keys)
    else:
        span = spans.select(F.struct("_a", "_b")).scalar()
        joined = series.withColumns({"_a": span["_a"], "_b": span["_b"]})
    return joined.filter((F.col(ts) >= F.col("_a")) & (F.col(ts) <= F.col("_b"))).drop("_a", "_b")


def first_difference(series: DataFrame, value: str, out: str, keys: Sequence[str] = (), ts: str = "ts") -> DataFrame:
    return series.withColumn(out, F.col(value) - F.lag(value).over(_w(keys).orderBy(ts)))


def forward_fill(series: DataFrame, value: str, out: str, keys: Sequence[str] = (), ts: str = "ts") -> DataFrame:
    frame = _w(keys).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    return series.withColumn(out, F.last(value, ignorenulls=True).over(frame))


def with_positions(series: DataFrame, keys: Sequence[str] = (), ts: str = "ts", pos: str = "pos") -> DataFrame:
    """Row position 0..n-1 per series and the series length ``n``."""
    w = _w(keys).orderBy(ts)
    return (series.withColumn(pos, F.row_number().over(w) - 1)
            .withColumn("n", F.count(F.lit(1)).over(_w(keys))))


def centred_trend(value: str, period: int, keys: Sequence[str], ts: str) -> Column:
    """Centred moving average of ``period`` rows; half weights at both ends for an even period.

    NULL where the full window does not exist (``period // 2`` rows at each end).
    """
    w = _w(keys).orderBy(ts)
    h = period // 2
    frame = w.rowsBetween(-h, h)
    full = F.lag(value, h).over(w).isNotNull() & F.lead(value, h).over(w).isNotNull()
    if period % 2:
        return F.when(full, F.avg(value).over(frame))
    total = F.sum(value).over(frame) - 0.5 * F.lag(value, h).over(w) - 0.5 * F.lead(value, h).over(w)
    return F.when(full, total / period)


def seasonal_decompose(series: DataFrame, value: str, period: int, keys: Sequence[str] = (), ts: str = "ts") -> DataFrame:
    """Additive decomposition by position: observed = trend + seasonal + resid.

    trend is the centred moving average; the seasonal part of phase
    ``pos % period`` is the mean detrended value of that phase minus the mean
    over all phases. Missing periods are not filled: positions count rows.
    Fails when a series has fewer than two full periods.
    """
    keys = list(keys)
    staged = with_positions(series, keys, ts)
    staged = (staged.withColumn("observed", F.col(value).cast("double"))
              .withColumn("trend", centred_trend("observed", period, keys, ts))
              .withColumn("_phase", F.col("pos") % period))
    phase_means = (staged.groupBy(*keys, "_phase")
                   .agg(F.avg(F.col("observed") - F.col("trend")).alias("_s")))
    phase_means = phase_means.withColumn("seasonal", F.col("_s") - F.avg("_s").over(_w(keys)))
    out = staged.join(phase_means.select(*keys, "_phase", "seasonal"), [*keys, "_phase"], "left")
    guard = F.when(F.col("n") < 2 * period,
                   F.raise_error(F.lit(f"decomposition needs at least {2 * period} rows"))).otherwise(F.lit(True))
    return (out.filter(guard)
            .withColumn("resid", F.col("observed") - F.col("trend") - F.col("seasonal"))
            .select(*keys, ts, "pos", "observed", "trend", "seasonal", "resid"))


def supervised_frame(residuals: DataFrame, n_lags: int = 3, ts: str = "time_period") -> DataFrame:
    """Lagged residuals t-1..t-n and whether the next row's raw value beats the series mean.

    Day t's own residual is not a feature; rows lacking a lag or a next row are dropped.
    """
    w = Window.orderBy(ts)
    m = residuals.agg(F.avg("raw")).scalar()
    staged = residuals.select(ts, *[F.lag("resid", i).over(w).alias(f"lag_{i}") for i in range(1, n_lags + 1)],
                              F.lead("raw", 1).over(w).alias("_next"))
    return (staged.filter(F.col("_next").isNotNull() & F.col(f"lag_{n_lags}").isNotNull())
            .select(ts, *[f"lag_{i}" for i in range(1, n_lags + 1)],
                    F.when(F.col("_next") > m, 1).otherwise(0).alias("target")))


def chronological_split(series: DataFrame, train_share: float = 0.8, keys: Sequence[str] = (),
                        ts: str = "ts") -> DataFrame:
    """Add ``is_train``: the first floor(train_share * n) rows of each series."""
    staged = with_positions(series, keys, ts)
    return staged.withColumn("is_train", F.col("pos") < F.floor(F.col("n") * F.lit(train_share)))
