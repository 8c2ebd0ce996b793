"""Mixing sources to target weights by hash thresholds, without sorting documents.

Each document has a fixed place in [0, 2^60) by hash. A source takes all its documents a whole number of times, and
once more those placed below a threshold that makes up the rest of its target. The threshold is found from
histograms: words are summed by source and hash bucket, the bucket in which the target is reached is the boundary,
and only that one is divided again, until it is as narrow as the hash allows or holds one document's worth.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tipwise.operators.sequence import exclusive_running_sums
from tipwise.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
PLACE_BITS = 60
BUCKET_BITS = 10


def _written(df: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target of each source: ``sizes`` (``source``, ``source_size``) plus ``target``.

    Sources in code point order, null last, get the weights in turn and share ``budget`` times all words by weight.
    No target exceeds ``most`` times its source's size; what is cut off is shared again among the rest.
    """
    named = sizes.where("source is not null").withColumns({"_start": F.left("source", F.lit(2)), "_one": F.lit(1)})
    ranked = exclusive_running_sums(named, [], "_start", ["source"], ["_one"], "_before").select(
        "source", "source_size", F.col("_one_before").alias("rank"))
    last = sizes.where("source is null").select("source", "source_size",
                                                F.lit(named.count()).cast("long").alias("rank"))
    weight = reduce(lambda other, i: F.when(F.col("rank") % len(weights) == i, float(weights[i])).otherwise(other),
                    range(len(weights)), F.lit(0.0))
    weighted = _written(ranked.unionByName(last).select("source", "source_size", weight.alias("weight")), "sources")
    # Words per unit of weight rise with every round of capping and never fall, so a capped source stays capped.
    share, capped = 0.0, -1
    while True:
        full = F.col("weight") * share >= most * F.col("source_size")
        row = weighted.agg(F.sum("source_size").alias("all"), F.count_if(full).alias("capped"),
                           F.sum(F.when(full, most * F.col("source_size")).otherwise(0.0)).alias("used"),
                           F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if row["capped"] == capped or not row["open"]:
            break
        capped = row["capped"]
        share = (budget * row["all"] - row["used"]) / row["open"]
    return weighted.select("source", "source_size", F.least(
        F.col("weight") * share, most * F.col("source_size")).alias("target"))


def _thresholds(placed: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, whole passes over it (``passes``) and the place below which documents come once more (``below``)."""
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    open_ = targets.select("source", passes.alias("passes"),
                           (F.col("target") - passes * F.col("source_size")).alias("need"),
                           F.lit(0).cast("long").alias("low"))
    shift = PLACE_BITS
    while shift > 0:
        shift -= BUCKET_BITS
        # Documents of each source's boundary bucket; at first, of its whole range.
        inside = placed.join(open_, placed["source"].eqNullSafe(open_["source"])).where(
            (F.shiftright(placed["place"], shift + BUCKET_BITS) == F.shiftright("low", shift + BUCKET_BITS))
            & (F.col("need") > 0)).select(placed["source"], F.shiftright("place", shift).alias("bucket"), "size")
        histogram = inside.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.count("*").alias("n"))
        # At most 2^BUCKET_BITS rows per source.
        order = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        summed = histogram.withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0)))
        joined = open_.alias("o").join(summed.alias("h"), F.col("o.source").eqNullSafe(F.col("h.source"))
                                       & (F.col("h.before") < F.col("o.need"))
                                       & (F.col("h.before") + F.col("h.words") >= F.col("o.need")), "left")
        open_ = _written(joined.select(
            "o.source", "passes", F.coalesce(F.col("o.need") - F.col("h.before"), F.col("o.need")).alias("need"),
            F.coalesce(F.shiftleft(F.col("h.bucket"), shift), F.col("o.low")).alias("low"),
            F.coalesce(F.col("h.words"), F.lit(0)).alias("words"), F.coalesce("h.n", F.lit(0)).alias("n")), "boundary")
        width = 1 << shift
        if shift == 0 or open_.where("n > 1").isEmpty():
            break
        open_ = open_.drop("words", "n")
    # The boundary bucket's documents come in if that brings the source closer to its target.
    taken = (F.col("need") > 0) & (2 * F.col("need") >= F.col("words"))
    return open_.select("source", "passes", (F.col("low") + F.when(taken, width).otherwise(0)).alias("below"))


def plan_mix(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source",
             weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, most: int = 2,
             keep: bool = False) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` (words of the text; null texts 0), ``source_size``, ``target`` and ``copies``
    (0 to ``most``), or with ``keep`` all of ``docs`` and ``copies``. Rows with the same id and text share one place
    and are taken alike; every row is kept. Reruns give the same mix. A column of the table that is called ``copies``
    is replaced.
    """
    place: Column = F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.coalesce(F.col(text), F.lit(""))), 64 - PLACE_BITS)
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    measured = docs.select(F.struct(*[F.col(f"`{c}`") for c in (docs.columns if keep else [doc_id]) if c != "copies"]).alias("doc"),
                           F.col(source).alias("source"), size.alias("size"), place.alias("place"))
    measured = _written(measured, "document-sizes")
    targets = _written(source_targets(measured.groupBy("source").agg(F.sum("size").alias("source_size")),
                                      weights, budget, most), "source-targets")
    below = _thresholds(measured.select("source", "size", "place"), targets)
    plan = targets.join(below, targets["source"].eqNullSafe(below["source"])).select(
        targets["source"].alias("_source"), "source_size", "target", "passes", "below")
    plan = _written(plan, "mix-plan")
    copies = F.least(F.col("passes") + F.when(F.col("place") < F.col("below"), 1).otherwise(0), F.lit(most)).cast("int")
    mixed = measured.join(plan, measured["source"].eqNullSafe(plan["_source"]))
    return (mixed.select("doc.*", copies.alias("copies")) if keep else
            mixed.select("doc.*", "size", "source_size", "target", copies.alias("copies")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of all words takes from each document, with sources weighing 3, 1, 2 in turn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target",
                                 (F.col("size") * F.col("copies")).alias("taken"))
