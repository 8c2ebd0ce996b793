"""Trend curves fitted to period series, one fit per series key.

Linear-in-parameters trends (linear, square root, logarithm) are closed-form
least squares from one aggregate of sums. Polynomial and nonlinear curves are
fitted per series with NumPy in ``applyInPandas``; series are small (one row
per calendar period) and many series fit in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipwise.functions.curves import CURVES, fit_curve, r_squared
from tipwise.operators.series import with_positions


def linear_fit(points: DataFrame, x: Column, y: str, keys: Sequence[str] = (), min_points: int = 1) -> DataFrame:
    """Least squares y = a + b*x per key from sums: a, b, r_squared, n_points.

    r_squared is 0 for a constant y; a and b are NULL with fewer than two
    distinct x values.
    """
    keys = list(keys)
    p = points.select(*keys, x.cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    s = p.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_points"), F.sum("_x").alias("sx"), F.sum("_y").alias("sy"),
        F.sum(F.col("_x") * F.col("_x")).alias("sxx"), F.sum(F.col("_x") * F.col("_y")).alias("sxy"),
        F.sum(F.col("_y") * F.col("_y")).alias("syy"), F.var_pop("_x").alias("vx"))
    n = F.col("n_points").cast("double")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    ok = F.col("vx") > 1e-12
    b = F.when(ok, F.try_divide(n * F.col("sxy") - F.col("sx") * F.col("sy"), den))
    a = F.when(ok, F.try_divide(F.col("sy") - b * F.col("sx"), n))
    ss_tot = F.coalesce(F.col("syy") - F.try_divide(F.col("sy") * F.col("sy"), n), F.lit(0.0))
    ss_res = (F.col("syy") - 2 * a * F.col("sy") - 2 * b * F.col("sxy") + n * a * a
              + 2 * a * b * F.col("sx") + b * b * F.col("sxx"))
    r2 = F.when(ss_tot <= 1e-12 * F.greatest(F.col("syy"), F.lit(1.0)), F.lit(0.0)).otherwise(1 - F.try_divide(ss_res, ss_tot))
    if keys:
        s = s.filter(F.col("n_points") >= min_points)
    s = s.select(*keys, "n_points", "vx", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
                                           for c in ("sx", "sy", "sxx", "sxy", "syy")])
    return (s
            .select(*keys, a.alias("a"), b.alias("b"), r2.alias("r_squared"), F.col("n_points").cast("bigint")))


BASIS = {
    "linear": (lambda pos: pos, 0),
    "sqrt": (lambda pos: F.sqrt(pos), 0),
    "log": (lambda pos: F.log(pos), 1),
}


def basis_trends(series: DataFrame, value: str, ts: str = "time_period", keys: Sequence[str] = ()) -> DataFrame:
    """Linear, square-root and logarithmic trends of a series by position."""
    staged = with_positions(series, keys, ts)
    parts = []
    for name, (transform, x0) in BASIS.items():
        x = transform(F.col("pos").cast("double") + F.lit(float(x0)))
        parts.append(linear_fit(staged, x, value, keys).withColumn("trend_type", F.lit(name)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*keys, "trend_type", "a", "b", "r_squared", "n_points")


FIT_SCHEMA = [
    T.StructField("trend_type", T.StringType()),
    T.StructField("a", T.DoubleType()), T.StructField("b", T.DoubleType()),
    T.StructField("c", T.DoubleType()), T.StructField("d", T.DoubleType()),
    T.StructField("r_squared", T.DoubleType()), T.StructField("n_points", T.LongType()),
    T.StructField("converged", T.BooleanType()),
]


def _fit_schema(series: DataFrame, keys: Sequence[str]) -> T.StructType:
    return T.StructType([series.schema[k] for k in keys] + FIT_SCHEMA)


def _grouped(series: DataFrame, keys: Sequence[str]):
    return series.groupBy(*keys) if keys else series.groupBy(F.lit(0).alias("_series"))


def polynomial_trends(series: DataFrame, value: str, ts: str = "time_period", keys: Sequence[str] = (),
                      degrees: Sequence[int] = (2, 3)) -> DataFrame:
    """Quadratic and cubic least squares by position (x from 0); a, b, c, d ascend in power."""
    keys = list(keys)
    names = {2: "quadratic", 3: "cubic"}

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        y = pdf[value].astype(float).to_numpy()
        x = np.arange(len(y), dtype=float)
        rows = []
        for deg in degrees:
            coef = [None] * 4
            r2 = None
            if len(y) > deg:
                c = np.polynomial.polynomial.polyfit(x, y, deg)
                coef[:deg + 1] = [float(v) for v in c]
                r2 = r_squared(y, np.polynomial.polynomial.polyval(x, c))
            rows.append({**{k: pdf[k].iloc[0] for k in keys}, "trend_type": names.get(deg, f"degree_{deg}"),
                         "a": coef[0], "b": coef[1], "c": coef[2], "d": coef[3],
                         "r_squared": r2, "n_points": len(y), "converged": r2 is not None})
        return pd.DataFrame(rows, columns=[*keys, *[f.name for f in FIT_SCHEMA]])

    cols = [*keys, ts, value]
    return _grouped(series.select(*cols), keys).applyInPandas(fit, _fit_schema(series, keys))


def nonlinear_trends(series: DataFrame, value: str, ts: str = "time_period", keys: Sequence[str] = (),
                     kinds: Sequence[str] = ("exponential", "power", "sigmoid", "sinus")) -> DataFrame:
    """Exponential, power, sigmoid and sine trends by Levenberg-Marquardt per series.

    exponential a*exp(b*x) and sinus a + b*sin(c*x + d) use x from 0; power
    a*x^b and sigmoid a / (1 + exp(-b*(-x - c))) use x from 1. Several
    data-driven starts are tried; ``converged`` flags a fit that stopped early.
    """
    keys = list(keys)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        y = pdf[value].astype(float).to_numpy()
        rows = []
        for kind in kinds:
            params, r2, ok = fit_curve(kind, y) if len(y) >= 2 else (None, None, False)
            params = (params or []) + [None] * (4 - len(params or []))
            rows.append({**{k: pdf[k].iloc[0] for k in keys}, "trend_type": kind,
                         "a": params[0], "b": params[1], "c": params[2], "d": params[3],
                         "r_squared": r2, "n_points": len(y), "converged": ok})
        return pd.DataFrame(rows, columns=[*keys, *[f.name for f in FIT_SCHEMA]])

    cols = [*keys, ts, value]
    return _grouped(series.select(*cols), keys).applyInPandas(fit, _fit_schema(series, keys))


#: Curves that are sums of fixed functions of the position, counted from 0: name -> those functions.
LINEAR_CURVES = {
    "linear": lambda i: [i],
    "sqrt": lambda i: [np.sqrt(i)],
    "log": lambda i: [np.log(i + 1)],
    "quadratic": lambda i: [i, i ** 2],
    "cubic": lambda i: [i, i ** 2, i ** 3],
}
#: Parameters of the other curves.
NONLINEAR_CURVES = {"exponential": 2, "power": 2, "sigmoid": 3, "sinus": 4}


def fitted_values(kind: str, y: np.ndarray) -> np.ndarray | None:
    """Least-squares curve of ``kind`` at every position of ``y``; None if it has more parameters than points.

    A nonlinear fit that ends worse than the mean gives way to the mean, which each of these curves can take.
    """
    i = np.arange(len(y), dtype=float)
    if kind in LINEAR_CURVES:
        basis = np.column_stack([np.ones(len(y)), *LINEAR_CURVES[kind](i / max(len(y) - 1, 1) if kind in ("quadratic", "cubic") else i)])
        return basis @ np.linalg.lstsq(basis, y, rcond=None)[0] if len(y) >= basis.shape[1] else None
    if len(y) < NONLINEAR_CURVES[kind]:
        return None
    params, _, _ = fit_curve(kind, y)
    curve, first = CURVES[kind]
    fitted = curve(i + first, params) if params else np.full(len(y), np.nan)
    mean = np.full(len(y), y.mean())
    return fitted if np.sum((y - fitted) ** 2) <= np.sum((y - mean) ** 2) else mean


def trend_curves(series: DataFrame, value: str, ts: str = "time_period", keys: Sequence[str] = ()) -> DataFrame:
    """Each row of a series beside the fitted value of nine trend curves, one column per curve.

    Rows count by position, absent periods not at all. A curve with more parameters than the series has rows is NULL.
    """
    keys = list(keys)
    kinds = [*LINEAR_CURVES, *NONLINEAR_CURVES]
    schema = T.StructType([series.schema[c] for c in [*keys, ts, value]] + [T.StructField(k, T.DoubleType()) for k in kinds])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts).reset_index(drop=True)
        y = pdf[value].astype(float).to_numpy()
        return pdf[[*keys, ts, value]].assign(**{kind: fitted_values(kind, y) for kind in kinds}).astype(
            {kind: "float64" for kind in kinds})

    return _grouped(series.select(*keys, ts, value), keys).applyInPandas(fit, schema)
