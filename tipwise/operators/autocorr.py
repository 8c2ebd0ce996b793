"""Autocorrelation of the tip-label sequence, pooled over customers or within each.

The pooled sequence is all labelled orders sorted by (user_id, order_date,
order_id), so pairs may span two customers; the within-customer form only
pairs orders of one customer. Lag sums come from block-wise global lags, so
the sequence is never sorted in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipwise.operators.sequence import global_lags, keyed_lags

SEQUENCE_ORDER = ["user_id", "order_date", "order_id"]


def label_sequence(labelled: DataFrame) -> DataFrame:
    return labelled.select("user_id", "order_date", "order_id", F.col("tip").cast("double").alias("x"))


def lag_products(seq: DataFrame, max_lag: int = 30, within_user: bool = False) -> DataFrame:
    """One row per lag 0..K (K = min(max_lag, n // 2)): centred cross sum, n and the lag-0 sum.

    Fails when the sequence has fewer than 12 values or all values are equal.
    """
    if within_user:
        lagged = keyed_lags(seq, ["user_id"], ["order_date", "order_id"], ["x"], max_lag)
    else:
        lagged = global_lags(seq, SEQUENCE_ORDER, ["x"], max_lag)
    stats = seq.agg(F.avg("x").alias("m"), F.count(F.lit(1)).alias("n"))
    m = stats.select("m").scalar()
    n = stats.select("n").scalar()
    xc = F.col("x") - m
    sums = lagged.agg(F.sum(xc * xc).alias("s0"),
                      *[F.sum(xc * (F.col(f"x_lag{k}") - m)).alias(f"s{k}") for k in range(1, max_lag + 1)])
    rows = [F.struct(F.lit(k).alias("lag"), F.col(f"s{k}").alias("cross_sum")) for k in range(0, max_lag + 1)]
    out = sums.select(F.col("s0"), F.explode(F.array(*rows)).alias("r")).select("r.*", "s0")
    k_max = F.least(F.lit(max_lag), F.floor(n / 2))
    guard = (F.when(n < 12, F.raise_error(F.lit("autocorrelation needs at least 12 labels")))
             .when(F.col("s0") <= 0, F.raise_error(F.lit("all labels are equal")))
             .otherwise(F.lit(True)))
    return (out.filter(guard & (F.col("lag") <= k_max))
            .select(F.col("lag").cast("int"), F.coalesce(F.col("cross_sum"), F.lit(0.0)).alias("cross_sum"),
                    F.col("s0"), n.cast("bigint").alias("n")))


def autocorrelation(products: DataFrame) -> DataFrame:
    """acf_k = cross sum at lag k / cross sum at lag 0."""
    return products.select("lag", (F.col("cross_sum") / F.col("s0")).alias("acf"))


def _durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations from autocorrelations r_0..r_K (Yule-Walker)."""
    k_max = len(r) - 1
    pacf = np.zeros(k_max + 1)
    pacf[0] = 1.0
    phi = np.zeros(k_max + 1)
    for k in range(1, k_max + 1):
        prev = phi[1:k].copy()
        num = r[k] - np.dot(prev, r[1:k][::-1])
        den = 1.0 - np.dot(prev, r[1:k])
        pk = num / den if den != 0 else 0.0
        phi[1:k] = prev - pk * prev[::-1]
        phi[k] = pk
        pacf[k] = pk
    return pacf


def partial_autocorrelation(products: DataFrame) -> DataFrame:
    """PACF by Durbin-Levinson on r_k = c_k / c_0 with c_k = cross sum / (n - k).

    significant = |pacf| > 1.96 / sqrt(n); ar_order = the largest significant
    lag >= 1, or 1 when none is. The lag table has at most 31 rows and is
    solved in one small grouped task.
    """
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        n = int(pdf["n"].iloc[0])
        lags = pdf["lag"].to_numpy()
        c = pdf["cross_sum"].to_numpy() / (n - lags)
        pacf = _durbin_levinson(c / c[0])
        bound = 1.96 / np.sqrt(n)
        sig = np.abs(pacf) > bound
        hits = [int(k) for k, s in zip(lags, sig) if k >= 1 and s]
        order = max(hits) if hits else 1
        return pd.DataFrame({"lag": lags.astype("int32"), "pacf": pacf, "significant": sig,
                             "ar_order": np.full(len(lags), order, dtype="int32")})

    return (products.groupBy(F.lit(0).alias("_g")).applyInPandas(
        solve, "lag int, pacf double, significant boolean, ar_order int"))
