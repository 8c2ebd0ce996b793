"""Filter interaction audit: what each quality filter removes, alone and behind others, in every order of use.

A byte transducer measures each text in one pass. Its table gives every byte a class, and as a byte's class alone
decides whether the machine stands inside a word afterwards, whole blocks of a text are run at once. The spans of
finished words go into a hash table that compares the words behind equal hashes, so distinct words are exact.
All orders are then derived from counts per combination of failed filters, never from the texts again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tipwise.session import new_run_dir

#: A: too few words, B: too repetitive, C: too many capitals, D: holds a symbol, E: text of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = b"#$%&*|"

#: Bytes run through the machine at once.
BLOCK_BYTES = 1 << 20
SPACE, CAPITAL, SYMBOL, CONTINUED, OTHER = range(5)
#: Class of each byte; continued ones lie inside a UTF-8 character and start no code point.
BYTE_CLASS = np.array([SPACE if b == 32 or 9 <= b <= 13 else CAPITAL if 65 <= b <= 90 else SYMBOL if b in SYMBOLS
                       else CONTINUED if 128 <= b < 192 else OTHER for b in range(256)], np.uint8)


def measure(text: bytes, block_bytes: int = BLOCK_BYTES) -> tuple[int, int, int, int, int]:
    """(words, distinct words, capitals, symbols, code points) of a UTF-8 text."""
    counts = np.zeros(OTHER + 1, np.int64)
    table: set[bytes] = set()
    n_words, inside, start = 0, False, 0
    for at in range(0, len(text), block_bytes):
        classes = BYTE_CLASS[np.frombuffer(text, np.uint8, min(block_bytes, len(text) - at), at)]
        counts += np.bincount(classes, minlength=OTHER + 1)
        edges = (np.flatnonzero(np.diff(classes != SPACE, prepend=inside)) + at).tolist()
        if inside:
            edges.insert(0, start)
        inside = len(edges) % 2 == 1
        if inside:
            start = edges.pop()
        n_words += len(edges) // 2
        table.update(map(text.__getitem__, map(slice, edges[::2], edges[1::2])))
    if inside:
        n_words += 1
        table.add(text[start:])
    return n_words, len(table), int(counts[CAPITAL]), int(counts[SYMBOL]), int(counts.sum() - counts[CONTINUED])


def failed_filters(text: bytes) -> int:
    """Filters A to D that a text fails, as bits from the lowest on."""
    words, distinct, capitals, symbols, chars = measure(text)
    failed = (words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * words,
              100 * capitals > MAX_CAPITAL_PERCENT * chars, symbols > 0)
    return sum(bit << i for i, bit in enumerate(failed))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [value or b"" for value in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(map(failed_filters, texts), pa.int32()),
             pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary())],
            ["_id", "part", "failed", "digest"])


def _total(groups: str, condition, value: str = "n") -> Column:
    return F.aggregate(groups, F.lit(0).cast("long"),
                       lambda total, g: total + F.when(condition(g["failed"]), g[value]).otherwise(0))


def audit_filters(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  part: str = "source") -> DataFrame:
    """Per part, order of the five filters and step: what the step's filter keeps, removes and wastes.

    ``labels`` marks some documents as good (``quality`` 1) or toxic (``toxic`` 1); of several rows per document
    the largest marks count, and documents without a row bear no mark. Columns: part, filter_order, step (1 to 5),
    kept, removed, redundant (fail the filter, but were gone), unique_fails (fail no other), good_lost, toxic_lost,
    and shapley: what the filter removes, summed over all orders.

    A null text is an empty one and a null part an empty string. Of rows with equal texts, that with the smallest
    id is no repeat, null ids coming last; among rows that share this id too, one. An empty table has no parts,
    so no rows. Other columns are ignored.
    """
    judged = docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                         F.col(text).cast("binary").alias("_text"))
    schema = judged.select("_id", "part", F.lit(0).alias("failed"), F.col("_text").alias("digest")).schema
    path = new_run_dir(docs.sparkSession, "filter-audit")
    # Written, since the totals and the search for repeats both read it; it holds no texts.
    judged.mapInArrow(_judge, schema).write.parquet(path)
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"),
        F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic"))
    marked = docs.sparkSession.read.parquet(path).join(marks, "_id", "left").select(
        "_id", "digest", F.struct("part", "failed", F.coalesce("good", F.lit(False)).alias("good"),
                                  F.coalesce("toxic", F.lit(False)).alias("toxic")).alias("kind"))
    # Equal texts fail the same of A to D, so repeats are counted as all documents less the first of each text.
    everyone = marked.groupBy("kind").agg(F.count("*").alias("n_all"), F.lit(0).cast("long").alias("n_first"))
    firsts = (marked.groupBy("digest").agg(F.min_by("kind", F.struct(F.col("_id").isNull(), "_id")).alias("kind"))
              .groupBy("kind").agg(F.lit(0).cast("long").alias("n_all"), F.count("*").alias("n_first")))
    repeat = 1 << FILTERS.index("E")
    kinds = everyone.unionByName(firsts).groupBy("kind").agg(F.sum("n_all").alias("n_all"), F.sum("n_first").alias("n_first"))
    groups = kinds.select("kind.*", F.explode(F.array(
        F.struct(F.lit(0).alias("e"), F.col("n_first").alias("n")),
        F.struct(F.lit(repeat).alias("e"), (F.col("n_all") - F.col("n_first")).alias("n")))).alias("_side"))
    combined = groups.groupBy("part", (F.col("failed") + F.col("_side.e")).alias("failed")).agg(
        F.sum("_side.n").alias("n"), F.sum(F.when(F.col("good"), F.col("_side.n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("_side.n")).otherwise(0)).alias("toxic"))
    # At most 32 combinations a part.
    parts = combined.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("groups"))

    steps = []
    for order in permutations(FILTERS):
        bits = [1 << FILTERS.index(name) for name in order]
        steps += [("".join(order), i + 1, bits[i], sum(bits[:i])) for i in range(len(bits))]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int")
    listed = orders.agg(F.collect_list(F.struct(*orders.columns)).alias("orders"))
    own, before = F.col("s.own"), F.col("s.before")
    in_order = parts.select("part", "groups", F.explode(listed.scalar()).alias("s"))

    def here(failed):
        return (failed.bitwiseAND(own) != 0) & (failed.bitwiseAND(before) == 0)

    # Of the orders, a filter comes first among k failed ones in one of k.
    share = F.aggregate("groups", F.lit(0).cast("long"), lambda total, g: total + F.when(
        g["failed"].bitwiseAND(own) != 0, (g["n"] * (len(steps) // len(FILTERS)) / F.bit_count(g["failed"])).cast("long"))
        .otherwise(0))
    return in_order.select(
        "part", "s.filter_order", "s.step",
        _total("groups", lambda failed: failed.bitwiseAND(own.bitwiseOR(before)) == 0).alias("kept"),
        _total("groups", here).alias("removed"),
        _total("groups", lambda failed: (failed.bitwiseAND(own) != 0) & (failed.bitwiseAND(before) != 0)).alias("redundant"),
        _total("groups", lambda failed: failed == own).alias("unique_fails"),
        _total("groups", here, "good").alias("good_lost"), _total("groups", here, "toxic").alias("toxic_lost"),
        share.alias("shapley"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit over all documents, per source."""
    return audit_filters(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/labels.parquet"))
