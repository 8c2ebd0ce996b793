"""From raw documents to token ids: each stage works on all documents that the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tipwise.llm import mixing, near_duplicates, prefix_bpe, quality, substrings
from tipwise.session import new_run_dir, temporary_run_dirs


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the cutoffs certified on labelled documents."""
    # Texts are judged without being written again; the hash tells rows apart that share an id.
    keyed = docs.withColumn("_tag", F.xxhash64("text"))
    judged = quality.judge_quality(keyed.select("doc_id", "text", "lang", "_tag"),
                                   spark.read.parquet(f"{sf_dir}/labels.parquet"), keep_text=False)
    dropped = judged.where("not kept").select(F.col("doc_id").alias("_id"), F.col("_tag").alias("_dropped"))
    return keyed.join(dropped, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_tag") == F.col("_dropped")),
                      "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id; rows without an id all stay.

    Rows that share an id are told apart by their text's hash, and of exact repeats one row stays.
    """
    verdicts = near_duplicates.find_near_duplicates(docs).where("doc_id is not null").groupBy("doc_id", "text_hash").agg(
        F.min("kept").alias("_kept"), F.count("*").alias("_rows")).where("not _kept or _rows > 1")
    # Written, so that its size is known when the joins are planned.
    path = new_run_dir(spark, "near-duplicate-verdicts")
    verdicts.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_kept").write.parquet(path)
    verdicts = spark.read.parquet(path)
    keyed = docs.withColumn("_tag", F.xxhash64(F.coalesce("text", F.lit(""))))
    same = (F.col("doc_id") == F.col("_id")) & (F.col("_tag") == F.col("_hash"))
    once = keyed.join(verdicts, same, "left_anti")
    repeated = verdicts.where("_kept")
    if repeated.isEmpty():
        return once.select(*docs.columns)
    return once.union(keyed.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_tag"])).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 bytes or more that an earlier one has; characters cut in two go as well."""
    kept = substrings.remove_repeats(docs, whole_chars=True).withColumn("text", F.when(
        F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text")))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice."""
    planned = mixing.plan_mix(docs, keep=True)
    return planned.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian 32-bit numbers."""
    return prefix_bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``, each written to the scratch folder and read by the next.

    A stage's own intermediate tables are removed once its documents are written.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        with temporary_run_dirs(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
