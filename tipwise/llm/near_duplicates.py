"""Near-duplicate documents: fast similarity sketches, banding, and links confirmed on full shingle sets.

Texts with equal shingle sets are one node from the start, so copies cost nothing later on. Nodes that agree in a
band of their sketches share a bucket. Each node of a bucket is first compared with the bucket's best-connected node
only. Where a bucket then still holds several groups, its nodes are compared across groups if they share one of their
rarest shingles early enough for the link to be possible. That condition holds for every link, so none that a bucket
offers between groups is lost, and neither copies nor texts around one common passage are expanded into all their pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tipwise.llm.words import mix, shingle_hashes, word_hashes
from tipwise.session import new_run_dir

SHINGLE_WORDS = 5
#: Two sets with a similarity of 0.75 miss all bands with a probability of (1 - 0.75^3)^32, about 2 in 10^8.
BANDS = 32
ROWS = 3
#: Shingles are counted in so many slots, to tell rare ones from common ones. The table has this size for any input.
SLOTS = 1 << 18
#: Nodes that share a rare shingle are compared in blocks of about this size, each a task's own key.
BLOCK_NODES = 256
_SEEDS = mix(np.arange(2 * BANDS * ROWS, dtype=np.uint64))


def sketch(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of hashes.

    In each round every element falls into one bin by a fresh hash, and a bin keeps its smallest value; values of
    earlier rounds are smaller. After ``size`` rounds of free choice, round i of the next ``size`` rounds puts all
    elements into bin i, so that every bin is filled. Later rounds never change a filled bin; rounds are computed
    in groups until all bins are full.
    """
    bins = np.full(size, np.iinfo(np.uint64).max)
    at = 0
    while at < 2 * size and bins.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(at, min(2 * size, at + max(1, 1024 // len(shingles))))
        hashes = mix(shingles[None, :] ^ _SEEDS[rounds][:, None])
        chosen = np.where(rounds[:, None] < size, (hashes % np.uint64(size)).astype(np.int64), rounds[:, None] - size)
        np.minimum.at(bins, chosen.ravel(),
                      ((rounds.astype(np.uint64) << np.uint64(48))[:, None] | (hashes >> np.uint64(16))).ravel())
        at = int(rounds[-1]) + 1
    return bins


def band_keys(shingles: np.ndarray) -> list[int]:
    bins = sketch(shingles).reshape(BANDS, ROWS)
    keys = bins[:, 0]
    for i in range(1, ROWS):
        keys = mix(keys) + bins[:, i]
    return mix(keys).view(np.int64).tolist()


def _shingle_set(text: bytes) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(text), SHINGLE_WORDS))


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, keys = [], [], []
        for data in batch.column("data"):
            shingles = _shingle_set(data.as_py())
            sizes.append(len(shingles))
            nodes.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            keys.append(band_keys(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()),
             pa.array(keys, pa.list_(pa.int64()))], ["id", "text_hash", "n_shingles", "node", "bands"])


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [_shingle_set(data.as_py()).view(np.int64) for data in batch.column("data")]
        yield pa.RecordBatch.from_arrays(
            [pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
             pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def _written(df: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connect(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (``a``, ``b``): ``node``, ``component``.

    Alternates two steps until nothing changes: each node's larger neighbours, then its smaller ones, are linked to
    the smallest node next to it. The number of rounds grows with the logarithm of the size of a component.
    """
    edges = _written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                     "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = _written(smaller.select("e.*").where("a != b").distinct(), "links")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose shared shingles make up ``percent`` of all of theirs at least."""
    a, b = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    common = F.size(F.array_intersect("a_set", "b_set"))
    every: Column = F.size("a_set") + F.size("b_set") - F.col("common")
    return pairs.join(a, "a").join(b, "b").withColumn("common", common).where(
        100 * F.col("common") >= percent * every).select("a", "b")


def _rarest_first(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, as many as hold one of every set that is ``percent`` similar."""
    order = np.lexsort((shingles, counts[shingles & (SLOTS - 1)]))
    return shingles[order[: len(shingles) + 1 - -(-percent * len(shingles) // 100)]]


def _pairs_across(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes of different components that may be ``percent`` similar; every pair that is so is among them.

    All sets are sorted by one order, rare shingles first. The first shingle that two sets share then bounds what they
    have in common: it and what follows it in the shorter rest.
    """
    slots = apart.select(F.explode("shingles").alias("shingle")).groupBy(
        F.col("shingle").bitwiseAND(SLOTS - 1).alias("slot")).count().collect()
    counts = np.zeros(SLOTS, np.int64)
    for slot, count in slots:
        counts[slot] = count
    shared = apart.sparkSession.sparkContext.broadcast(counts)

    def rare_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.values.to_numpy() for s in batch.column("shingles")]
            rare = [_rarest_first(s, shared.value, percent) for s in sets]
            row = np.repeat(np.arange(len(sets)), [len(r) for r in rare])
            rest = [np.arange(len(s), len(s) - len(r), -1) for s, r in zip(sets, rare)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.empty(0, np.int64), *rare])), batch.column("node").take(pa.array(row)),
                 batch.column("component").take(pa.array(row)),
                 pa.array(np.array([len(s) for s in sets], np.int64)[row]),
                 pa.array(np.concatenate([np.empty(0, np.int64), *rest]))],
                ["shingle", "node", "component", "size", "rest"])

    rare = _written(apart.mapInArrow(rare_rows, "shingle long, node binary, component binary, size long, rest long"),
                    "rare-shingles")
    meeting = rare.groupBy("shingle").agg(
        F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low != high").select("shingle", F.ceil(F.col("members") / BLOCK_NODES).cast("int").alias("blocks"))
    rare = rare.join(meeting, "shingle")
    a = rare.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    b = rare.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    possible = (100 + percent) * F.least("a.rest", "b.rest") >= percent * (F.col("a.size") + F.col("b.size"))
    return a.alias("a").join(b.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.block") == F.col("b.block"))
                             & (F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component")) & possible
                             ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def find_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = 75) -> DataFrame:
    """Near-duplicate group of each document: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of five-word shingles (A-Z as a-z; a shorter text is one shingle) have
    ``percent`` of all their members in common. ``component_id`` is the smallest id reachable over links, and only
    that document is ``kept``. ``text_hash`` (``xxhash64``) tells texts apart that share an id; of those in one group
    the smallest hash is kept. Null and blank texts have no shingles and are linked with nothing; rows without an id
    are kept and never stand for a group. Every row is returned, exact repeats with the verdict of the first.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))
    hashed = source.withColumn("text_hash", F.xxhash64(F.col("data")))
    sketched = _written(hashed.mapInArrow(
        _sketch_rows, "id long, text_hash long, n_shingles long, node binary, bands array<long>"), "sketches")
    nodes = _written(sketched.where("node is not null and id is not null").groupBy("node").agg(
        F.min(F.struct("id", "text_hash")).alias("least"), F.first("bands").alias("bands")).select(
        "node", "least.id", "least.text_hash", "bands"), "sketch-nodes")

    entries = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    crowded = entries.groupBy("band", "key").agg(F.count("*").alias("members")).where("members > 1")
    entries = _written(entries.join(crowded, ["band", "key"]), "sketch-buckets")
    # A node that meets many others is likely to be what they were copied from.
    met = _written(entries.groupBy("node").agg(F.sum("members").alias("met")), "sketch-meetings")
    sets = _written(source.join(nodes.join(met, "node", "left_semi").select("id"), "id", "left_semi").mapInArrow(
        _set_rows, "node binary, shingles array<long>").dropDuplicates(["node"]), "shingle-sets")

    centres = entries.join(met, "node").groupBy("band", "key").agg(F.max(F.struct("met", "node")).alias("centre"))
    pairs = entries.join(centres, ["band", "key"]).select(F.col("node").alias("a"), F.col("centre.node").alias("b"))
    links = _written(_confirmed(pairs.where("a != b").distinct(), sets, percent), "near-links")
    groups = connect(links)

    # Nodes of buckets in which several groups meet.
    grouped = entries.join(groups, "node", "left").select("band", "key", "node", F.coalesce("component", "node").alias("component"))
    mixed = grouped.groupBy("band", "key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
    apart = grouped.join(mixed, ["band", "key"], "left_semi").select("node", "component").distinct()
    apart = _written(apart.join(sets, "node"), "sets-apart")
    more = _confirmed(_pairs_across(apart, percent), sets, percent)
    groups = connect(links.union(more))

    named = nodes.select("node", "id", "text_hash").join(groups, "node", "left").select(
        "node", "id", "text_hash", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min(F.struct("id", "text_hash")).alias("least"))
    ids = named.join(smallest, "component").select(
        "node", F.col("least.id").alias("component_id"), F.col("least.text_hash").alias("kept_hash"))
    found = sketched.join(ids, "node", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    kept = component.eqNullSafe(F.col("id")) & F.coalesce(F.col("kept_hash") == F.col("text_hash"), F.lit(True))
    return found.select(F.col("id").alias("doc_id"), "text_hash", "n_shingles", component.alias("component_id"),
                        kept.alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, at a similarity of 0.75 or more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_near_duplicates(docs).drop("text_hash")
