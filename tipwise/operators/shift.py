"""How far two groups of rows differ in each of their numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipwise.operators.sequence import running_sums
from tipwise.session import new_run_dir

SIDES = ["train", "target"]


def feature_shift(rows: DataFrame, features: Sequence[str], places: int = 6) -> DataFrame:
    """Means, null shares and the largest gap between the two groups' cumulative shares, per feature.

    ``rows`` has a boolean column ``train`` and one ``target`` that say which groups a row belongs to: none, one or
    both. Values are rounded to ``places`` decimals and counted once for all features; the cumulative shares then
    come from running sums over these counts in blocks of equal size, so that a feature with many different values
    spreads over many tasks. A figure without values to compute it from is NULL.
    """
    spark = rows.sparkSession
    entries = rows.select(*SIDES, F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("exact")) for name in features])).alias("e"))
    counts = (entries.select(*SIDES, "e.*").groupBy("feature", F.round("exact", places).alias("value"))
              .agg(*[F.count_if(side).alias(side) for side in SIDES],
                   *[F.sum(F.when(F.col(side), F.col("exact"))).alias(f"{side}_sum") for side in SIDES]))
    path = new_run_dir(spark, "feature-values")
    counts.write.parquet(path)
    counts = spark.read.parquet(path)

    known = F.col("value").isNotNull()
    totals = counts.groupBy("feature").agg(
        *[F.sum(side).alias(f"{side}_rows") for side in SIDES],
        *[F.coalesce(F.sum(F.when(known, F.col(side))), F.lit(0)).alias(f"{side}_known") for side in SIDES],
        *[F.sum(f"{side}_sum").alias(f"{side}_sum") for side in SIDES])
    up_to = running_sums(counts.where(known).select("feature", "value", *SIDES), ["feature"], ["value"], SIDES)
    train, target = [F.try_divide((F.col(f"{side}_before") + F.col(side)).cast("double"), f"{side}_known") for side in SIDES]
    distances = (up_to.join(F.broadcast(totals), "feature").groupBy("feature")
                 .agg(F.max(F.abs(train - target)).alias("distance")))
    names = spark.createDataFrame([(name,) for name in features], "feature string")
    return names.join(totals, "feature", "left").join(distances, "feature", "left").select(
        "feature",
        *[F.try_divide(f"{side}_sum", f"{side}_known").alias(f"{side}_mean") for side in SIDES],
        *[F.try_divide((F.col(f"{side}_rows") - F.col(f"{side}_known")).cast("double"), f"{side}_rows")
          .alias(f"{side}_null_share") for side in SIDES],
        "distance")
