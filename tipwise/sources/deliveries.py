"""Order deliveries taken into the warehouse one after the other, each once.

Every load writes its new orders, new customers and rejected rows to folders of
its own and is then entered in the table of loads. Only entered loads count, so
a load that was stopped leaves nothing behind that is read, and can be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipwise.session import path_exists
from tipwise.sources.inputs import order_fault

TABLES = {
    "orders": "order_id bigint, date timestamp_ntz, user_id bigint",
    "user": "user_id bigint",
    "rejected_orders": "order_id bigint, user_id bigint, order_date timestamp_ntz, reason string",
}

LOADS = ("delivery int, load_id string, n_rows bigint, new_orders bigint, new_users bigint, repeated_rows bigint, "
         "rejected_rows bigint, late_orders bigint, max_late_hours double, newest_date timestamp_ntz")


def finished_loads(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished load: its delivery, folder name and counts."""
    path = f"{root}/loads"
    return spark.read.schema(LOADS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOADS)


def loaded_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All rows of ``table`` (orders, user or rejected_orders) from finished loads."""
    folders = [f"{root}/{table}/{row['load_id']}" for row in finished_loads(spark, root).select("load_id").collect()]
    return spark.read.schema(TABLES[table]).parquet(*folders) if folders else spark.createDataFrame([], TABLES[table])


def _not_stored(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not stored yet. The stored keys are cut to those sent again first, so that a small delivery
    is compared with a long history without shuffling the history."""
    again = stored.select(key).join(rows.select(key), key, "left_semi")
    return rows.join(again, key, "left_anti")


def load_delivery(delivery: DataFrame, root: str, number: int) -> None:
    """Add the new orders and customers of delivery ``number``, unless it is loaded already.

    ``delivery`` has the columns of the order file and ``_file`` and ``_row``, the place each row was read from. Rows
    without a customer or a date are set aside with a reason. Of the others, an order's first row counts, and only
    if no earlier delivery had the order.
    """
    spark = delivery.sparkSession
    loads = finished_loads(spark, root)
    if not loads.where(F.col("delivery") == number).isEmpty():
        return
    newest = loads.agg(F.max("newest_date")).first()[0]
    load_id = f"{number}-{uuid.uuid4().hex[:12]}"

    def store(table: str, rows: DataFrame) -> DataFrame:
        path = f"{root}/{table}/{load_id}"
        rows.write.parquet(path)
        return spark.read.schema(TABLES[table]).parquet(path)

    complete = F.col("user_id").isNotNull() & F.col("order_date").isNotNull()
    rejected = store("rejected_orders", delivery.where(~complete).select("order_id", "user_id", "order_date",
                                                                         order_fault().alias("reason")))
    first = F.min_by(F.struct(F.col("order_date").alias("date"), "user_id"), F.struct("_file", "_row"))
    sent = delivery.where(complete).groupBy("order_id").agg(first.alias("first")).select("order_id", "first.*")
    orders = store("orders", _not_stored(sent, loaded_table(spark, root, "orders"), "order_id"))
    users = store("user", _not_stored(orders.select("user_id").distinct(), loaded_table(spark, root, "user"), "user_id"))

    late = F.col("date") < F.lit(newest).cast("timestamp_ntz")
    found = orders.agg(F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late"),
                       F.min(F.when(late, F.col("date"))).alias("oldest_late"), F.max("date").alias("newest")).first()
    n_rows, n_rejected = delivery.count(), rejected.count()
    hours = (newest - found["oldest_late"]).total_seconds() / 3600 if found["late"] else None
    entry = (number, load_id, n_rows, found["n"], users.count(), n_rows - n_rejected - found["n"], n_rejected,
             found["late"], hours, found["newest"])
    # One row in one file: the load is entered as a whole or not at all.
    spark.createDataFrame([entry], LOADS).coalesce(1).write.mode("append").parquet(f"{root}/loads")
