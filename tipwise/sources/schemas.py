"""Declared schemas of the four inputs, the warehouse and the feature table."""

from __future__ import annotations

from pyspark.sql import types as T

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
])

LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("aisle_id", T.LongType()),
    T.StructField("aisle", T.StringType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("department", T.StringType()),
])

LABELS = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("tip", T.BooleanType()),
])

TEMPLATE = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
])

# Input name -> declared schema.
INPUTS = {
    "basket_orders": ORDERS,
    "basket_lines": LINES,
    "tip_labels": LABELS,
    "predict_template": TEMPLATE,
}

# Columns each job needs from each input; other columns are ignored.
REQUIRED_COLUMNS = {
    "basket_orders": ["order_id", "user_id", "order_date"],
    "basket_lines": ["order_id", "product_id", "add_to_cart_order", "product_name",
                     "aisle_id", "aisle", "department_id", "department"],
    "tip_labels": ["order_id", "tip"],
    "predict_template": ["row_index", "order_id"],
}

# Label rate used where a running rate has no earlier rows.
DEFAULT_TIP_RATE = 0.500111

# Department that flags alcohol in a basket.
ALCOHOL_DEPARTMENT = "alcohol"

# The 29 model features of the order feature table, in output order.
FEATURE_COLUMNS = [
    "order_has_alcohol", "order_product_count", "order_unique_dept_count", "order_unique_aisle_count",
    "order_unique_dept_ratio", "order_unique_aisle_ratio", "order_dept_tip_rate", "order_aisle_tip_rate",
    "order_placed_hour", "order_placed_dow", "order_is_weekend",
    "order_placed_hour_sin", "order_placed_hour_cos", "order_placed_season_sin", "order_placed_season_cos",
    "order_time_since_last_hours",
    "user_alcohol_purchase_count", "user_total_purchase_count", "user_unique_product_count",
    "user_unique_to_total_ratio", "user_frequent_purchase_hour", "user_frequent_purchase_dow",
    "user_avg_order_interval_hours",
    "user_frequent_hour_sin", "user_frequent_hour_cos", "user_frequent_season_sin", "user_frequent_season_cos",
    "user_total_product_purchase_count", "user_product_tip_prob",
]
