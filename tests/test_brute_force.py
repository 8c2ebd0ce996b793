"""Operators against direct brute-force computations on rows built here."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tipwise.operators import autocorr, features as feat
from tipwise.plans import reports


def _lines(rng, n_orders=300):
    """Orders share timestamps, baskets repeat products, some keys are NULL, one key is hot."""
    rows = []
    base = dt.datetime(2024, 3, 1)
    for o in range(n_orders):
        ts = base + dt.timedelta(hours=int(rng.integers(0, 120)))
        y = float(rng.integers(0, 2))
        user = int(rng.integers(0, 15))
        for pos in range(1, int(rng.integers(1, 6)) + 1):
            dept = "hot" if rng.random() < 0.5 else f"d{int(rng.integers(0, 4))}"
            aisle = None if rng.random() < 0.1 else f"a{int(rng.integers(0, 6))}"
            product = None if rng.random() < 0.05 else int(rng.integers(0, 8))
            rows.append((o, product, pos, aisle, dept, user, ts, y))
    return rows


def _brute_rows(rows, key_idx, strict=False):
    """Per order: mean of its lines' prior rates, by the definition."""
    def key(r):
        return tuple(r[i] for i in key_idx)
    by_key = defaultdict(list)
    for r in rows:
        if all(v is not None for v in key(r)):
            by_key[key(r)].append(r)
    prior = {}
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r[6], r[0], r[2], -1 if r[1] is None else r[1]))
        for i, r in enumerate(rs):
            earlier = [q[7] for q in rs if q[6] < r[6]] if strict else [q[7] for q in rs[:i]]
            prior[id(r)] = sum(earlier) / len(earlier) if earlier else None
    per_order = defaultdict(list)
    orders = set()
    for r in rows:
        orders.add(r[0])
        if prior.get(id(r)) is not None:
            per_order[r[0]].append(prior[id(r)])
    return {o: (sum(per_order[o]) / len(per_order[o]) if per_order[o] else 0.500111) for o in orders}


def test_running_rates_equal_the_definition(spark):
    rng = np.random.default_rng(11)
    rows = _lines(rng)
    ctx = spark.createDataFrame(rows, "order_id long, product_id long, add_to_cart_order int, aisle string, "
                                      "department string, user_id long, order_date timestamp_ntz, y double")
    cases = [
        (feat.running_tip_rate(ctx, ["department"], "r"), _brute_rows(rows, [4])),
        (feat.running_tip_rate(ctx, ["aisle"], "r"), _brute_rows(rows, [3])),
        (feat.running_tip_rate(ctx, ["user_id", "product_id"], "r"), _brute_rows(rows, [5, 1])),
        (feat.strict_running_tip_rate(ctx, ["department"], "r"), _brute_rows(rows, [4], strict=True)),
    ]
    for got_df, want in cases:
        got = {r["order_id"]: r["r"] for r in got_df.collect()}
        assert set(got) == set(want)
        for o, v in want.items():
            assert math.isclose(got[o], v, rel_tol=1e-9, abs_tol=1e-12), (o, got[o], v)


def test_pacf_equals_yule_walker_solutions(spark):
    rng = np.random.default_rng(5)
    x = (rng.random(400) < 0.3).astype(float)
    for i in range(1, len(x)):
        if rng.random() < 0.4:
            x[i] = x[i - 1]
    seq = spark.createDataFrame([(int(i // 7), dt.datetime(2024, 1, 1) + dt.timedelta(hours=int(i)), int(i), float(v))
                                 for i, v in enumerate(x)], "user_id long, order_date timestamp_ntz, order_id long, x double")
    got = {r["lag"]: r["pacf"] for r in autocorr.partial_autocorrelation(autocorr.lag_products(seq, 30)).collect()}
    n, m = len(x), x.mean()
    c = np.array([np.sum((x[: n - k] - m) * (x[k:] - m)) / (n - k) for k in range(31)])
    r = c / c[0]
    for k in range(1, 31):
        toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(toeplitz, r[1:k + 1])
        assert math.isclose(got[k], phi[-1], abs_tol=1e-9), k


def test_approximate_median_gap_within_rank_tolerance(spark, sf001):
    approx = reports.median_order_gap_approx(spark, sf001).first()
    gaps = [r["gap_hours"] for r in reports.Inputs(spark, sf001).gaps.filter(F.col("gap_hours").isNotNull())
            .select("gap_hours").collect()]
    n = len(gaps)
    v = approx["median_gap_hours_approx"]
    below = sum(g < v for g in gaps)
    above = sum(g > v for g in gaps)
    assert approx["n_gaps"] == n
    assert abs(below - n / 2) <= 0.005 * n and abs(above - n / 2) <= 0.005 * n


def test_running_rate_ignores_partitioning_and_strict_rate_ignores_own_label(spark):
    rng = np.random.default_rng(17)
    rows = _lines(rng, n_orders=150)
    schema = ("order_id long, product_id long, add_to_cart_order int, aisle string, department string, "
              "user_id long, order_date timestamp_ntz, y double")
    ctx = spark.createDataFrame(rows, schema)
    one = {r["order_id"]: r["r"] for r in feat.running_tip_rate(ctx.repartition(1), ["department"], "r").collect()}
    many = {r["order_id"]: r["r"] for r in feat.running_tip_rate(ctx.repartition(7, "aisle"), ["department"], "r")
            .collect()}
    assert one.keys() == many.keys() and all(math.isclose(one[k], many[k], abs_tol=1e-12) for k in one)
    strict = {r["order_id"]: r["r"] for r in feat.strict_running_tip_rate(ctx, ["department"], "r").collect()}
    for target in (0, 37, 149):
        flipped = [(r[:7] + (1.0 - r[7],)) if r[0] == target else r for r in rows]
        again = feat.strict_running_tip_rate(spark.createDataFrame(flipped, schema), ["department"], "r")
        value = again.filter(F.col("order_id") == target).first()["r"]
        assert math.isclose(value, strict[target], abs_tol=1e-12)
