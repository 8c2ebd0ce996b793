"""Whether customers tip more often when a product is in their basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipwise.session import partitions_for


def product_tip_effect(lines: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per product: labelled orders with it, their tipped percentage, and the tip lift within customers.

    A customer's orders with the product are compared with the same customer's orders without it, so the habits of
    those who buy it cancel out; customers who always buy it tell nothing. Orders without the product are never
    listed: their counts are the customer's totals less those with it. The lines and what customers bought get a fixed
    number of partitions, as ids compress so well that merged ones would hold very many rows.
    """
    partitions = partitions_for(lines)
    baskets = (lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").repartition(partitions, "order_id")
               .join(labelled.select("order_id", "user_id", "tip"), "order_id").distinct())
    bought = baskets.repartition(partitions, "user_id", "product_id").groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("n_with"),
                                                          F.count_if("tip").alias("tipped_with"))
    totals = labelled.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.count_if("tip").alias("tipped"))
    # NULL for customers without an order that lacks the product.
    lift = (F.col("tipped_with") * 100.0 / F.col("n_with")
            - F.try_divide((F.col("tipped") - F.col("tipped_with")) * 100.0, F.col("n") - F.col("n_with")))
    return (bought.join(totals, "user_id").withColumn("lift", lift).groupBy("product_id")
            .agg(F.sum("n_with").alias("n_orders"), (F.sum("tipped_with") * 100.0 / F.sum("n_with")).alias("tip_percentage"),
                 F.count("lift").alias("n_users"), F.avg("lift").alias("tip_lift")))
