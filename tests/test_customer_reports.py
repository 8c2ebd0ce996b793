"""Deliveries are taken once and whole, and shifts between groups equal a count by hand."""

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.frames import assert_same_rows
from tipwise.operators import cohorts, product_effect, shift
from tipwise.plans import features
from tipwise.sources import deliveries
from tipwise.sources.schemas import FEATURE_COLUMNS

REPORT = ["delivery", "n_rows", "new_orders", "new_users", "repeated_rows", "rejected_rows", "late_orders", "max_late_hours"]


def taken_one_by_one(frames):
    """The report and the stored orders, row by row."""
    stored, users, report = {}, set(), []
    for number, frame in enumerate(frames, 1):
        newest = max((date for date, _ in stored.values()), default=None)
        new, repeated, rejected = {}, 0, 0
        for order, user, date in frame.itertuples(index=False):
            if pd.isna(user) or pd.isna(date):
                rejected += 1
            elif order in stored or order in new:
                repeated += 1
            else:
                new[order] = (date, int(user))
        late = [date for date, _ in new.values() if newest is not None and date < newest]
        report.append((number, len(frame), len(new), len({u for _, u in new.values()} - users), repeated, rejected,
                       len(late), (newest - min(late)).total_seconds() / 3600 if late else None))
        stored |= new
        users |= {u for _, u in new.values()}
    return pd.DataFrame(report, columns=REPORT), stored


def as_frames(folder):
    return [pq.read_table(os.path.join(folder, f"order_delivery_{i}.parquet")).to_pandas()[["order_id", "user_id", "order_date"]]
            for i in range(1, 5)]


def test_first_row_of_an_order_counts_and_empty_deliveries_are_reported(spark, tmp_path):
    day = pd.Timestamp("2024-03-01")
    frames = [pd.DataFrame({"order_id": [7, 7, 8, 9], "user_id": [2, 1, None, 3], "order_date": [day, day, day, None]}),
              pd.DataFrame({"order_id": [], "user_id": [], "order_date": []}),
              pd.DataFrame({"order_id": [8, 7, 10], "user_id": [5, 5, 2], "order_date": [day - pd.Timedelta("90min"), day, day]})]
    expected, _ = taken_one_by_one(frames)
    schema = "order_id bigint, user_id bigint, order_date timestamp_ntz, _file string, _row bigint"
    for number, frame in enumerate(frames, 1):
        rows = [(int(o), None if pd.isna(u) else int(u), None if pd.isna(d) else d.to_pydatetime(), "f", i)
                for i, (o, u, d) in enumerate(frame.itertuples(index=False))]
        deliveries.load_delivery(spark.createDataFrame(rows[::-1], schema), str(tmp_path), number)
    assert_same_rows(deliveries.finished_loads(spark, str(tmp_path)).select(*REPORT).toPandas(), expected)
    first = deliveries.loaded_table(spark, str(tmp_path), "orders").where("order_id = 7").collect()
    assert [r["user_id"] for r in first] == [2]


def shift_by_hand(frame, names):
    rows = []
    for name in names:
        train, target = frame.loc[frame.train, name].astype(float), frame.loc[frame.target, name].astype(float)
        a, b = np.sort(train.dropna().round(6)), np.sort(target.dropna().round(6))
        values = np.union1d(a, b)
        gap = None
        if len(a) and len(b):
            gap = np.abs(np.searchsorted(a, values, "right") / len(a) - np.searchsorted(b, values, "right") / len(b)).max()
        rows.append((name, train.mean(), target.mean(), train.isna().mean(), target.isna().mean(), gap))
    return pd.DataFrame(rows, columns=["feature", "train_mean", "target_mean", "train_null_share", "target_null_share", "distance"])


def test_shift_equals_a_count_by_hand(spark):
    rng = np.random.default_rng(5)
    n = 400
    frame = pd.DataFrame({"many": rng.normal(size=n), "few": rng.integers(0, 3, n).astype(float), "empty": np.nan,
                          "train": rng.random(n) < 0.7, "target": rng.random(n) < 0.4})
    frame.loc[frame.target, "many"] += 0.5
    frame.loc[rng.random(n) < 0.2, "few"] = np.nan
    frame["one_sided"] = frame.few.where(~frame.target)
    names = ["many", "few", "empty", "one_sided"]
    rows = [tuple(None if isinstance(v, float) and np.isnan(v) else v for v in r) for r in frame[[*names, "train", "target"]]
            .astype(object).itertuples(index=False)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names) + ", train boolean, target boolean")
    got = shift.feature_shift(df, names).toPandas()
    assert_same_rows(got, shift_by_hand(frame, names))
    swapped = shift.feature_shift(df.select(*names, df.target.alias("train"), df.train.alias("target")), names).toPandas()
    assert_same_rows(swapped[["feature", "distance"]], got[["feature", "distance"]])
    none = shift.feature_shift(df.where("false"), names).toPandas()
    assert len(none) == 4 and none.drop(columns="feature").isna().all(axis=None)


def test_feature_shift_report_over_the_feature_table(spark, odd_dir):
    table = features.all_features(spark, odd_dir).toPandas()
    template = pq.read_table(os.path.join(odd_dir, "predict_template.parquet"))["order_id"].to_pylist()
    table = table.assign(train=table.tip.notna(), target=table.order_id.isin(template))
    assert_same_rows(features.feature_shift_report(spark, odd_dir).toPandas(), shift_by_hand(table, FEATURE_COLUMNS), 1e-5, 1e-5)


def test_cohorts_and_effects_of_empty_tables(spark):
    orders = spark.createDataFrame([], "order_id bigint, user_id bigint, order_date timestamp_ntz")
    labels = spark.createDataFrame([], "order_id bigint, tip boolean")
    assert cohorts.customer_cohort_tips(orders, labels).count() == 0
    lines = spark.createDataFrame([(1, 1)], "order_id bigint, product_id bigint")
    assert product_effect.product_tip_effect(lines, orders.join(labels, "order_id")).count() == 0


def test_inverted_labels_negate_the_effect(spark, sf001):
    from tipwise.plans.tables import Inputs
    t = Inputs(spark, sf001)
    labelled = t.labelled
    a = product_effect.product_tip_effect(t.lines_in, labelled).toPandas().set_index("product_id").tip_lift
    b = product_effect.product_tip_effect(t.lines_in, labelled.withColumn("tip", ~labelled.tip)).toPandas().set_index("product_id").tip_lift
    pd.testing.assert_series_equal(a.sort_index(), -b.sort_index())
