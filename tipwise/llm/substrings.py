"""Removal of passages that already stand in an earlier document, by refining buckets of suffixes.

Suffixes fall into buckets by their first 16 bytes. A suffix alone in its bucket repeats nothing and is done. The
others are refined by the bucket identifiers of later offsets: those of offsets 0 and 16 give the bucket of the
first 32 bytes, those of 0 and 18 of that the bucket of all 50. Two suffixes in one such bucket start with the same
50 bytes, and all but those of the smallest document id are removed.

Not every suffix is dealt out at first: of the 35 places at which a 16-byte string lies within a 50-byte one, that
with the smallest identifier is an anchor. Equal 50-byte strings have equal anchors, so that only the surroundings
of anchors met in several documents need refining.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tipwise.llm.words import mix

LENGTH = 50
GRAM = 16
PLACES = LENGTH - GRAM + 1
#: Bytes taken into NumPy arrays at a time, but for longer texts.
BLOCK = 1_000_000
#: 48 bits of an identifier tell nearly all first buckets apart; later ones are compared in full.
BUCKET_BITS = ~np.uint64(0xFFFF)
_ODD = np.uint64(0x9FB21C651E98DF25)


def _refine(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of joint buckets from those of two offsets."""
    return mix(first * _ODD + later)


def gram_buckets(data: bytes) -> np.ndarray:
    """Bucket identifier of the 16 bytes from each offset on."""
    n = len(data) - GRAM + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    eight = np.lib.stride_tricks.as_strided(np.frombuffer(data, np.uint64, 1), (n + 8,), (1,))
    return _refine(eight[:n], eight[8:n + 8])


def string_buckets(data: bytes) -> np.ndarray:
    """Bucket identifier of the 50 bytes from each offset on, refined from those of 16 and 32 bytes."""
    grams = gram_buckets(data)
    longer = _refine(grams[:-GRAM], grams[GRAM:])
    step = LENGTH - 2 * GRAM
    return _refine(longer[:-step], longer[step:])


def _sliding(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``PLACES`` neighbours."""
    width = 1
    result = values
    while width * 2 <= PLACES:
        result = pick(result[:-width], result[width:])
        width *= 2
    rest = PLACES - width
    return pick(result[:-rest], result[rest:]) if rest else result


def find_anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets of the anchors of a text, all bucket identifiers, and the smallest one of each 50-byte string."""
    grams = gram_buckets(data)
    if len(grams) < PLACES:
        return np.empty(0, np.int64), grams, np.empty(0, np.uint64)
    smallest = _sliding(grams, np.minimum)
    # An anchor is the smallest of one string at least: then the largest minimum around it is its own value.
    edge = np.zeros(PLACES - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, smallest, edge]), np.maximum) == grams), grams, smallest


def _surroundings(data: bytes, shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Bucket, first and last start of the strings that belong to each shared anchor."""
    anchors, grams, smallest = find_anchors(data)
    starts = np.arange(len(smallest))
    owner = np.searchsorted(anchors, starts)
    while len(late := np.flatnonzero(grams[anchors[owner]] != smallest)):
        owner[late] += 1
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    last = np.append(first[1:], len(starts)) - 1
    use = np.isin(anchors[owner[first]], shared)
    buckets = grams[anchors[owner[first]]].view(np.int64)
    return zip(buckets[use].tolist(), first[use].tolist(), last[use].tolist())


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, ids, places, size = [], [], [], 0

        def packed() -> pa.RecordBatch:
            # In this order, all bytes that change from row to row lie together, and shuffled rows compress best.
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (buckets, places, ids)],
                                              ["bucket", "place", "id"])

        for doc_id, tag, data in zip(*(batch.column(c) for c in ("id", "tag", "data"))):
            data = data.as_py()
            if len(data) < LENGTH:
                continue
            anchors, grams, _ = find_anchors(data)
            buckets.append((grams[anchors] & BUCKET_BITS).view(np.int64))
            ids.append(np.full(len(anchors), doc_id.as_py(), np.int64))
            # 15 bits of tag, 32 of the offset, 8 of each neighbouring bucket.
            sides = [(grams[np.clip(anchors + by, 0, len(grams) - 1)] & np.uint64(255)).view(np.int64) for by in (-GRAM, GRAM)]
            places.append((np.int64(tag.as_py()) << np.int64(48)) | (anchors << 16) | (sides[0] << 8) | sides[1])
            size += len(data)
            if size >= 8 * BLOCK:
                yield packed()
                buckets, ids, places, size = [], [], [], 0
        if buckets:
            yield packed()


def _several_documents(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each row's key occurs with more than one id."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    several = np.minimum.reduceat(ids[order], first) != np.maximum.reduceat(ids[order], first)
    found = np.empty(len(keys), bool)
    found[order] = np.repeat(several, np.diff(np.append(first, len(keys))))
    return found


def _shared_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by bucket, those that may share a 50-byte string with another document.

    Such a string holds the 16 bytes before the anchor or the 16 bytes behind it, so one of these buckets must be
    shared too. A bucket that may go on in the next batch is kept back while all its rows are of one document;
    after that its rows pass as they are.
    """
    held = None  # rows of the last bucket while it has one document
    passing = None  # the last bucket, once it has several
    for batch in batches:
        bucket, ids, places = (batch.column(c).to_numpy() for c in ("bucket", "id", "place"))
        if held is not None:
            bucket, ids, places = (np.concatenate(x) for x in zip(held, (bucket, ids, places)))
        if not len(bucket):
            continue
        use = _several_documents(bucket, ids)
        at_end = bucket == bucket[-1]
        held = None if use[-1] or passing == bucket[-1] else (bucket[at_end], ids[at_end], places[at_end])
        inner = np.flatnonzero(use & ~at_end & (bucket != passing))
        if len(inner):
            use[inner] = np.logical_or(*[_several_documents(
                bucket[inner] | ((places[inner] >> shift) & 255), ids[inner]) for shift in (8, 0)])
        use |= bucket == passing
        passing = None if held is not None else bucket[-1]
        yield pa.RecordBatch.from_arrays([pa.array(ids[use]), pa.array(places[use])], ["id", "place"])


def _string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the texts with shared anchors, each run of 50-byte strings that belong to one such anchor.

    32 bits of the bucket are enough to deal the strings out: they are then compared in full.
    """
    names = ["id", "bucket", "place", "data"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    for batch in batches:
        rows, size = [], 0
        for doc_id, tag, data, wanted in zip(*(batch.column(c) for c in ("id", "tag", "data", "anchors"))):
            doc_id, tag, data = doc_id.as_py(), tag.as_py() << 48, data.as_py()
            for bucket, first, last in _surroundings(data, (wanted.values.to_numpy() >> 16) & 0xFFFFFFFF):
                rows.append((doc_id, bucket & 0xFFFFFFFF, tag | first, data[first:last + LENGTH]))
            size += len(data)
            if rows and size >= 4 * BLOCK:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _repeat_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From strings sorted by bucket and document, the byte spans that a smaller document has too.

    Of the last bucket, the refined buckets seen so far go over to the next batch, with their smallest document.
    """
    seen_bucket, seen, seen_ids = None, np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("data")
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
        data = texts.buffers()[2].to_pybytes()[ends[0]: ends[-1]]
        ends -= ends[0]
        bucket, ids, places = (batch.column(c).to_numpy() for c in ("bucket", "id", "place"))
        counts = np.diff(ends) - LENGTH + 1
        row = np.repeat(np.arange(len(counts)), counts)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = _refine(string_buckets(data)[ends[row] + offset], bucket[row].view(np.uint64))
        if bucket[0] != seen_bucket:
            seen, seen_ids = seen[:0], seen_ids[:0]
        every, every_ids = np.concatenate([seen, found]), np.concatenate([seen_ids, ids[row]])
        values, at, inverse = np.unique(every, return_index=True, return_inverse=True)
        repeated = (every_ids[at][inverse] < every_ids)[len(seen):]
        last = np.concatenate([np.full(len(seen), bucket[0]), bucket[row]])[at] == bucket[-1]
        seen_bucket, seen, seen_ids = bucket[-1], values[last], every_ids[at][last]

        hit = np.flatnonzero(repeated)
        if not len(hit):
            continue
        new = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(row[hit], prepend=-1) != 0))
        stop = np.append(new[1:], len(hit)) - 1
        start = places[row[hit[new]]] + offset[hit[new]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[row[hit[new]]]), pa.array(start), pa.array(offset[hit[stop]] - offset[hit[new]] + LENGTH)],
            ["id", "place", "length"])


def cut_spans(data: bytes, spans: list[tuple[int, int]], whole_chars: bool = False) -> tuple[bytes, int]:
    """The text without the given (start, length) spans, which may overlap, and how many runs were removed.

    With ``whole_chars``, what a cut leaves of a UTF-8 character goes too.
    """
    kept, at, runs = [], 0, 0
    for start, length in sorted(spans):
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
        at = max(at, start + length)
    kept.append(data[at:])
    if whole_chars:
        kept = [part.decode("utf-8", "ignore").encode() for part in kept]
    return b"".join(kept), runs


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", whole_chars: bool = False) -> DataFrame:
    """``docs`` with each byte removed that lies in a 50-byte string found in a document of a smaller id.

    Adds ``kept`` (the remaining bytes), ``n_bytes`` and ``n_removed`` (of UTF-8) and ``n_spans`` (removed runs);
    columns of these names are replaced. Strings are judged on the input, overlaps count, matches never cross
    documents and repeats within one document stay. Null texts count as empty. Documents without an id stay whole
    and remove nothing; rows that share an id do not remove each other. The text column stays as it was. A span may
    begin or end inside a character; with ``whole_chars`` the rest of such a character is removed as well.
    """
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    # The tag tells texts apart that share an id.
    every = docs.select(F.col(doc_id).cast("long").alias("id"), F.shiftrightunsigned(F.xxhash64(data), 49).cast("int").alias("tag"),
                        data.alias("data"), F.struct(*[F.col(f"`{c}`") for c in docs.columns
                                                       if c not in (*added, text)]).alias("rest"))
    # All uses of these rows by id take the same columns, so that texts are shuffled once.
    keyed = every.where("id is not null")

    # A whole copy of an earlier text goes as one span and needs no anchors.
    digests = keyed.where(F.length("data") >= LENGTH).select("id", "tag", F.md5("data").alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("last > first")
    copies = digests.join(firsts.select("digest", "first"), "digest").where("id > first").select("id", "tag").distinct()

    anchors = keyed.join(copies, ["id", "tag"], "left_anti").mapInArrow(_anchor_rows, "bucket long, place long, id long")
    shared = anchors.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _shared_rows, "id long, place long")
    tag = F.shiftright("place", 48).cast("int").alias("tag")
    wanted = shared.groupBy("id", tag).agg(F.collect_list("place").alias("anchors"))
    strings = keyed.join(wanted, ["id", "tag"]).mapInArrow(
        _string_rows, "id long, bucket long, place long, data binary")
    repeats = strings.repartition("bucket").sortWithinPartitions("bucket", "id").mapInArrow(
        _repeat_rows, "id long, place long, length long")
    whole = copies.select("id", F.shiftleft(F.col("tag").cast("long"), 48).alias("place"),
                          F.lit(1 << 32).alias("length"))
    spans = repeats.unionByName(whole).groupBy("id", tag).agg(
        F.collect_list(F.struct(F.col("place").bitwiseAND(0xFFFFFFFF).alias("start"), "length")).alias("spans"))
    nameless = every.where("id is null").withColumn("spans", F.lit(None).cast("array<struct<start:bigint,length:bigint>>"))
    joined = keyed.join(spans, ["id", "tag"], "left").unionByName(nameless)
    passed = joined.select("rest", "data", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, found in zip(batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)):
                value = value.as_py()
                spans = [(s["start"], s["length"]) for s in found.as_py() or ()]
                kept, runs = cut_spans(value, spans, whole_chars and bool(spans))
                rows.append((value, kept, len(value), len(value) - len(kept), runs))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.binary()),
                 *[pa.array(c, pa.int64()) for c in columns[2:]]], ["rest", "data", *added])

    schema = passed.select("rest", "data", F.col("data").alias("kept"),
                           *[F.lit(None).cast("long").alias(c) for c in added[1:]]).schema
    return passed.mapInArrow(cut, schema).select("rest.*", F.col("data").cast("string").alias(text), *added)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that each document repeats from earlier ones, and a digest of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
