"""SimHash fingerprints of documents, their likeness, and a search for all fingerprints within a Hamming radius."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tipwise.llm.words import mix, shingle_hashes, word_hashes
from tipwise.session import new_run_dir

BITS = 128
#: Terms are runs of so many words.
TERM_WORDS = 2
#: Near copies, with three quarters of all their five-word shingles in common, differ in 28 bits at most: 638 of 654
#: measured pairs in 17 or fewer, half of them in 12. Unrelated texts differ in about 64.
RADIUS = 17
#: A query key costs about as much as so many comparisons of two fingerprints.
COMPARISONS_PER_KEY = 100
#: Documents that share a key are compared in parts of about this size, each a task's own key.
KEY_MEMBERS = 8192
PAIRS_AT_ONCE = 1 << 18
#: Terms of a text whose votes are counted at once.
TERMS_AT_ONCE = 255 * 256
_SECOND_HALF = np.uint64(0xD1B54A32D192ED03)


def simhash(text: bytes | None) -> bytes:
    """128-bit fingerprint of a UTF-8 text.

    Each two-word term votes for or against every bit by its own hash, weighted by how often it occurs. A text
    without words has all bits off.
    """
    terms = shingle_hashes(word_hashes(text), TERM_WORDS)
    if not len(terms):
        return bytes(BITS // 8)
    totals = np.zeros(BITS, np.int64)
    for at in range(0, len(terms), TERMS_AT_ONCE):
        some = terms[at: at + TERMS_AT_ONCE]
        # Up to 255 votes add up within a byte.
        padded = np.zeros((-(-len(some) // 255) * 255, 2), np.uint64)
        padded[: len(some), 0] = some
        padded[: len(some), 1] = mix(some ^ _SECOND_HALF)
        votes = np.unpackbits(padded.view(np.uint8), axis=1).reshape(-1, 255, BITS)
        totals += np.add.reduce(votes, axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * totals > len(terms)).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Share of equal bits: 1 for equal fingerprints, about 0.5 for unrelated texts."""
    return 1 - (int.from_bytes(a) ^ int.from_bytes(b)).bit_count() / BITS


_RESULT = {"doc_id": "long", "n_chars": "long", "edited_sha256": "string", "fingerprint": "string",
           "edited_fingerprint": "string", "near_edited": "double", "near_next": "double"}
_EDGE = {"edge": "int", "tie": "long", "text": "string"}
_ARROW = {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "int": pa.int32()}


def _compare(doc_id: int | None, text: str, own: bytes, following: str, next_fingerprint: bytes) -> tuple:
    cut = len(text) // 2
    edited = (text[: len(text) - cut] + following[:cut]).encode()
    changed = simhash(edited)
    return (doc_id, len(text), hashlib.sha256(edited).hexdigest(), own.hex(), changed.hex(), likeness(own, changed),
            likeness(own, next_fingerprint))


def _to_batch(rows: list[tuple], names: dict[str, str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[k]) for c, k in zip(columns, names.values())], list(names))


def compare_with_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint of each text, of its edited form, and its likeness to that and to the next document.

    ``docs`` has ``doc_id`` and ``text``. The next document is the one with the next larger id, after the last the
    first; null ids come first, and equal ids are ordered by their text's hash. The edited form replaces the last
    half of the characters by the start of the next text. Null texts count as empty, repeated rows are compared
    with each other.

    Documents are range-partitioned by id and read in order; the first and last document of each partition are set
    aside and paired across partitions afterwards.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    names = _RESULT | _EDGE
    nothing = (None,) * len(_EDGE)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, tie in zip(*(c.to_pylist() for c in batch.columns)):
                own = simhash(text.encode())
                if last is None:
                    rows.append((doc_id, *(None,) * (len(_RESULT) - 1), 0, tie, text))
                else:
                    rows.append(_compare(last[0], last[1], last[3], text, own) + nothing)
                last = (doc_id, text, tie, own)
            yield _to_batch(rows, names)
        if last is not None:
            yield _to_batch([(last[0], *(None,) * (len(_RESULT) - 1), 1, last[2], last[1])], names)

    path = new_run_dir(spark, "fingerprints")
    ordered.mapInArrow(compare, ", ".join(f"{c} {k}" for c, k in names.items())).write.parquet(path)
    done = spark.read.parquet(path)

    # Two rows per partition: each last document with the first one of the partition behind it.
    edges = done.where("edge is not null").select("doc_id", "tie", "edge", "text")
    order = Window.orderBy("doc_id", "tie", "edge")
    pairs = edges.select("doc_id", "text", "edge", F.coalesce(
        F.lead("text").over(order), F.first("text").over(order)).alias("following")).where("edge = 1")

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _to_batch([_compare(i, text, simhash(text.encode()), following, simhash(following.encode()))
                             for i, text, _, following in zip(*(c.to_pylist() for c in batch.columns))], _RESULT)

    rest = pairs.mapInArrow(compare_pairs, ", ".join(f"{c} {k}" for c, k in _RESULT.items()))
    return done.where("edge is null").select(*_RESULT).unionByName(rest)


def _blocks(radius: int, flips: int) -> list[tuple[int, int, int]]:
    """(first bit, last bit, bits that may differ) of the blocks that share out a fingerprint.

    The last numbers, ``flips`` at most, plus one each exceed the radius in sum, so whatever lies within it keeps to
    one of them at least.
    """
    count = max(2, -(-(radius + 1) // (flips + 1)))
    ends = [i * BITS // count for i in range(count + 1)]
    spare = radius + 1 - count  # differing bits to share out
    return [(start, end - 1, max(0, min(flips, spare - flips * i))) for i, (start, end) in enumerate(zip(ends, ends[1:]))]


def _cheapest_flips(radius: int, n_fingerprints: int) -> int:
    """Flips for which a query's keys and the comparisons they lead to cost least, with so many fingerprints.

    More flips allow for fewer, longer blocks: more keys, each of which fewer unrelated fingerprints share.
    """
    def cost(flips: int) -> float:
        keys = [(sum(math.comb(end - start + 1, i) for i in range(free + 1)), end - start + 1)
                for start, end, free in _blocks(radius, flips)]
        return sum(n * (COMPARISONS_PER_KEY + n_fingerprints / 2**bits) for n, bits in keys)

    return min((1, 2), key=cost)


def _halves(bits: int) -> tuple[int, int]:
    """The high and the low 64 bits as signed numbers."""
    return tuple(int.from_bytes(half, signed=True) for half in (bits.to_bytes(16)[:8], bits.to_bytes(16)[8:]))


def _mask(start: int, end: int) -> tuple[int, int]:
    return _halves((1 << (end + 1)) - (1 << start))


def _with_keys(rows: DataFrame, radius: int, flips: int, changed: bool) -> DataFrame:
    """Each row once per block, with the block's bits as ``key``; if ``changed``, also with those flipped that may differ."""
    blocks = F.array(*[F.struct(*[F.lit(x).cast("long").alias(c) for x, c in zip(
        (block, start, end, free, *_mask(start, end)), ("block", "start", "end", "free", "mask_high", "mask_low"))])
        for block, (start, end, free) in enumerate(_blocks(radius, flips))])
    none, keyed = F.lit(-1).cast("long"), rows.withColumn("at", F.explode(blocks)).withColumn("_flip0", F.lit(-1).cast("long"))
    for i in range(1, flips + 1 if changed else 1):
        # Each further bit lies behind the one before; once there is none, none follows.
        first = F.greatest(F.col("at.start"), F.col(f"_flip{i - 1}") + 1)
        may = (F.col("at.free") >= i) & (first <= F.col("at.end")) & (F.lit(i == 1) | (F.col(f"_flip{i - 1}") >= 0))
        keyed = keyed.withColumn(f"_flip{i}", F.explode(
            F.when(may, F.concat(F.array(none), F.sequence(first, F.col("at.end")))).otherwise(F.array(none))))

    def bits(half: str, lowest: int):
        value = F.col(half)
        for i in range(1, flips + 1 if changed else 1):
            at = F.col(f"_flip{i}") - lowest
            value = value.bitwiseXOR(F.when(at.between(0, 63), F.expr(f"shiftleft(1L, cast(_flip{i} - {lowest} as int))"))
                                     .otherwise(F.lit(0).cast("long")))
        return value.bitwiseAND(F.col(f"at.mask_{half}"))

    # A block has 64 bits at most, so its parts of both halves do not overlap.
    return keyed.select("high", "low", "n", F.col("at.block").alias("block"), bits("high", 64).bitwiseOR(bits("low", 0)).alias("key"))


def _count_pairs(radius: int, flips: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts, for the queries (``n`` = 0) among the members of a key, the documents within the radius."""
    masks = [(*np.array(_mask(start, end), np.int64).view(np.uint64), free) for start, end, free in _blocks(radius, flips)]

    def distance(high: np.ndarray, low: np.ndarray) -> np.ndarray:
        return np.bitwise_count(high) + np.bitwise_count(low)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((3, 0), np.int64)]
            for block, members in zip(batch.column("block").to_pylist(), batch.column("members")):
                high, low, n = (members.values.field(c).to_numpy().view(np.uint64) for c in ("high", "low", "n"))
                asked, there = np.flatnonzero(n == 0), np.flatnonzero(n)
                for some in np.array_split(asked, -(-len(asked) * len(there) // PAIRS_AT_ONCE)):
                    a, b = high[some, None] ^ high[there], low[some, None] ^ low[there]
                    query, doc = np.nonzero(distance(a, b) <= radius)
                    a, b = a[query, doc], b[query, doc]
                    # A pair may meet in several blocks: it counts in the first of them only.
                    first = np.ones(len(query), bool)
                    for mask_high, mask_low, free in masks[:block]:
                        first &= distance(a & mask_high, b & mask_low) > free
                    total = np.bincount(query[first], n[there[doc[first]]], len(some)).astype(np.int64)
                    found.append(np.stack([high[some].view(np.int64), low[some].view(np.int64), total])[:, total > 0])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], ["high", "low", "n"])

    return count


def count_within_radius(fingerprints: DataFrame, queries: DataFrame, radius: int = RADIUS,
                        flips: int | None = None) -> DataFrame:
    """How many documents lie within ``radius`` bits of each query's fingerprint, the query's own included.

    Both tables have ``fingerprint`` (32 hex digits). The bits are cut into blocks, so many that whatever lies within
    the radius differs from the query in ``flips`` bits at most in one of them. Documents are keyed by the bits of each
    block, queries also by those with up to ``flips`` bits flipped, and only what shares a key is compared. By default
    the size of the table decides on one or two flips: the counts are the same, but of large tables two let a query
    meet less than a thousandth. Equal fingerprints are counted first, so that copies meet a query once, and crowded
    keys are split. Returns one row per distinct query fingerprint that has a document near it; null fingerprints
    have none.
    """
    def halves(rows: DataFrame) -> DataFrame:
        return rows.where("fingerprint is not null").select(*[
            F.conv(F.substring("fingerprint", at, 16), 16, -10).cast("long").alias(c) for at, c in ((1, "high"), (17, "low"))])

    spark = fingerprints.sparkSession
    path = new_run_dir(spark, "distinct-fingerprints")
    halves(fingerprints).groupBy("high", "low").agg(F.count("*").alias("n")).write.parquet(path)
    distinct = spark.read.parquet(path)
    flips = flips or _cheapest_flips(radius, distinct.count())
    there = _with_keys(distinct, radius, flips, changed=False)
    asked = _with_keys(halves(queries).distinct().withColumn("n", F.lit(0).cast("long")), radius, flips, changed=True)

    # At most one row per so many keyed documents.
    crowded = F.broadcast(there.groupBy("block", "key").agg(F.count("*").alias("members")).where(
        F.col("members") > KEY_MEMBERS).select("block", "key", F.ceil(F.col("members") / KEY_MEMBERS).alias("parts")))
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    there = there.join(crowded, ["block", "key"], "left").withColumn("part", F.pmod(F.xxhash64("high", "low"), parts))
    asked = asked.join(crowded, ["block", "key"], "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    columns = ["block", "key", "part", "high", "low", "n"]
    met = there.select(columns).union(asked.select(columns)).groupBy("block", "key", "part").agg(
        F.collect_list(F.struct("high", "low", "n")).alias("members"), F.min("n").alias("least"), F.max("n").alias("most"))
    counts = met.where("least = 0 and most > 0").select("block", "members").mapInArrow(
        _count_pairs(radius, flips), "high long, low long, n long")
    digits = [F.lpad(F.lower(F.hex(c)), 16, "0") for c in ("high", "low")]
    return counts.groupBy("high", "low").agg(F.sum("n").alias("n_within_radius")).select(
        F.concat(*digits).alias("fingerprint"), "n_within_radius")


def document_fingerprints(spark: SparkSession, data_dir: str, radius: int = RADIUS) -> DataFrame:
    """Fingerprints of all documents; each whose id is divisible by 20 also gets the number of documents near it."""
    path = new_run_dir(spark, "document-fingerprints")
    compare_with_neighbours(spark.read.parquet(f"{data_dir}/documents.parquet")).write.parquet(path)
    found = spark.read.parquet(path)
    near = count_within_radius(found, found.where("doc_id % 20 = 0"), radius)
    return found.join(near, "fingerprint", "left").select(
        *_RESULT, F.when(F.col("doc_id") % 20 == 0, F.col("n_within_radius")).alias("n_within_radius"))
