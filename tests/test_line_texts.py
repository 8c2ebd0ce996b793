"""Basket lines move without their texts, and an order's lines move together."""

from __future__ import annotations

import pytest

from tests.frames import normalise
from tipwise.operators import features as feat
from tipwise.operators.sequence import running_item_sums
from tipwise.sources import inputs, schemas

# Made up for the test: repeats, missing values, two spellings of a name, and a line of an unknown order.
LINES = [
    (1, 7, 1, "milk", 1, "dairy", 2, "chilled"), (1, 7, 1, "milk", 1, "dairy", 2, "chilled"),
    (1, 7, 1, "Milk", 1, "dairy", 2, "chilled"), (1, 7, 2, "milk", 1, "dairy", 2, "chilled"),
    (2, None, 1, None, 1, None, 2, "alcohol"), (2, None, 1, None, 1, None, 2, "alcohol"),
    (9, 7, 1, "milk", 1, "dairy", 2, "chilled"), (9, 7, 1, "milk", 1, "dairy", 2, "chilled"),
]


def rows_of(df):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in normalise(df.toPandas())]


@pytest.fixture
def tables(spark):
    orders = spark.sql("select id order_id, 5L user_id, timestamp_ntz'2024-01-01 10:00:00' order_date from range(1, 4)")
    return spark.createDataFrame(LINES, schemas.LINES), orders


def test_numbered_lines_keep_every_distinct_line_and_every_rejected_one(tables):
    lines, orders = tables
    conformed = inputs.conform_lines(lines, orders)
    assert rows_of(conformed.valid) == rows_of(lines.where("order_id < 9").distinct())
    assert [tuple(r)[:8] for r in conformed.rejected.collect()] == LINES[6:]
    plan = conformed.valid._jdf.queryExecution().optimizedPlan().toString().splitlines()
    distinct = [step for step in plan if "Aggregate [" in step and "add_to_cart_order" in step]
    assert distinct and not any("product_name" in step for step in distinct)
    assert inputs.number_lines(lines, most_entries=2) is None
    assert rows_of(inputs.lines_with_orders(lines, orders, None)) == rows_of(
        inputs.lines_with_orders(lines, orders, inputs.number_lines(lines)))


def test_nested_lines_give_the_features_of_single_lines(spark, tables):
    lines, orders = tables
    labels = spark.createDataFrame([(1, True), (2, False)], "order_id long, tip boolean")
    flat = feat.label_lines(inputs.lines_with_orders(lines, orders, None), labels)
    nested = feat.nest_lines(flat)
    assert nested.count() == 2
    for feature in (lambda x: feat.order_basket_stats(orders, x, with_line_count=True), lambda x: feat.user_basket_stats(orders, x),
                    feat.order_dept_tip_rate, feat.order_aisle_tip_rate, feat.user_product_tip_prob):
        assert rows_of(feature(nested)) == rows_of(feature(flat))


@pytest.mark.parametrize("keys", [[], ["user"]])
def test_item_sums_carry_over_blocks(spark, keys):
    """One user has most rows, so that it spans several blocks, some of which lack an item."""
    data = [(0 if i % 10 else i, i, [i % 3, i % 3, 7 if i > 150 else i % 5], float(i % 2)) for i in range(200)]
    rows = spark.createDataFrame(data, "user long, at long, items array<long>, y double")
    got = {(r["at"], r["item"]): (r["n"], r["n_before"], r["y_before"])
           for r in running_item_sums(rows, keys, ["at"], "items", "y").collect()}
    want = {}
    for user, at, items, _ in data:
        earlier = [(x, y) for u, a, xs, y in data for x in xs if a < at and (not keys or u == user)]
        for item in items:
            same = [y for x, y in earlier if x == item]
            want[at, item] = (items.count(item), len(same), sum(same))
    assert got == want
