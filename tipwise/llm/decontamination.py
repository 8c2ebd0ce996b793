"""Benchmark passages in training text, found through a positional inverted index.

The index is dealt by document: each of its rows is a shard that lists, for every word of some documents, the places
where it stands. It is written once and answers any number of benchmarks. A passage is looked up from its rarest
word in the shard: that word's places, moved back by its offset in the passage, are where the passage may begin, and
each further word, rarest first, strikes out the beginnings that its own places do not bear out. The texts are not
read again, and no word's places ever leave their shard, however frequent the word is.

Words are runs of letters, digits and characters outside ASCII; A-Z count as a-z. They are kept as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tipwise.llm.words import known_word_hashes
from tipwise.session import new_run_dir

#: Words of a passage that count as copied when they stand in a row.
WINDOW = 10
#: Bytes of text indexed in one shard; a longer document has its own.
SHARD_BYTES = 2 << 20
#: Benchmark words sent to all tasks at once. A larger benchmark is searched in several passes over the index.
BLOCK_WORDS = 1_000_000
#: Places left free between documents, so that no passage reaches from one into the next.
GAP = 64

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))
_PLACE_BITS = np.int64(32)


def words_of(text: bytes) -> np.ndarray:
    return known_word_hashes(text.translate(_WORD_BYTES).split())


def index_shard(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first place of each document, terms in order, places per term, places by term) of documents' words."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    firsts = np.cumsum(sizes + GAP) - sizes
    words = np.concatenate(texts)
    places = np.arange(len(words)) + np.repeat(firsts - np.cumsum(sizes) + sizes, sizes)
    order = np.argsort(words, kind="stable")
    terms, counts = np.unique(words[order], return_counts=True)
    return firsts, terms, counts.astype(np.int32), places[order].astype(np.int32)


def build_index(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text",
                shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write the index of all words of ``docs`` to ``path`` and return it.

    Every document is in it, those without words (null and empty texts) too, repeated rows each for itself. Only
    the id is kept beside the words; it may be null.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    columns = ["terms", "counts", "places"]
    schema = source.select(F.lit(0).cast("long").alias("shard"), F.array("id").alias("ids"),
                           F.array(F.lit(0).cast("long")).alias("sizes"),
                           *[F.col("text").alias(c) for c in columns]).schema

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            start, words, size = 0, [], 0
            for i, value in enumerate(texts):
                data = value.as_py() or b""
                words.append(words_of(data))
                size += len(data)
                if size < shard_bytes and i + 1 < len(texts):
                    continue
                _, *posting = index_shard(words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), pa.ListArray.from_arrays([0, i + 1 - start], ids[start:i + 1]),
                     pa.array([list(map(len, words))], pa.list_(pa.int64())),
                     *[pa.array([part.tobytes()], pa.binary()) for part in posting]], ["shard", "ids", "sizes", *columns])
                number, start, words, size = number + 1, i + 1, [], 0

    source.mapInArrow(shards, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class Passages:
    """Windows of the words of some benchmark items, with the item of each."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int = WINDOW):
        self.ids = [item for item, _ in items]
        sizes = np.fromiter((len(words) for _, words in items), np.int64, len(items))
        windows = np.maximum(sizes - window, 0) + 1
        self.item = np.repeat(np.arange(len(items)), windows)
        first = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        self.length = np.repeat(np.minimum(sizes, window), windows)
        self.terms, number = np.unique(np.concatenate([words for _, words in items]), return_inverse=True)
        # A short item's only window is filled up with -1, which stands for no word.
        at = first[:, None] + np.arange(window)
        self.words = np.where(np.arange(window) < self.length[:, None], number[np.minimum(at, len(number) - 1)], -1)

    def find(self, terms: np.ndarray, counts: np.ndarray, places: np.ndarray,
             slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(window, beginning) of each occurrence in a shard; a word may stand up to ``slack`` places off."""
        spot = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        known = terms[spot] == self.terms
        frequency = np.append(np.where(known, counts[spot], 0), np.iinfo(np.int32).max)  # the last stands for no word
        seen = frequency[self.words]
        window = np.flatnonzero(seen.min(axis=1) > 0)
        rarest = np.argsort(seen[window], axis=1, kind="stable")
        lists = np.cumsum(counts, dtype=np.int64) - counts
        # One ascending array of all places, each led by the number of its term.
        keys = (np.repeat(np.arange(len(terms)), counts) << _PLACE_BITS) + places
        offset = rarest[:, 0]
        term = spot[self.words[window, offset]]
        number = counts[term].astype(np.int64)
        row = np.repeat(np.arange(len(window)), number)
        nth = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        begin = places[lists[term][row] + nth].astype(np.int64) - offset[row]
        for rank in range(1, rarest.shape[1]):
            offset = rarest[row, rank]
            word = self.words[window[row], offset]
            wanted = (spot[word].astype(np.int64) << _PLACE_BITS) + begin + offset
            near = np.minimum(np.searchsorted(keys, wanted - slack), len(keys) - 1)
            stays = (word < 0) | ((keys[near] >= wanted - slack) & (keys[near] <= wanted + slack))
            row, begin = row[stays], begin[stays]
        return window[row], begin


def _blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    block, size = [], 0
    for item, text in items.toLocalIterator():
        words = words_of(bytes(text or b""))
        if len(words):
            block.append((item, words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def _runs(covered: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(covered, prepend=False, append=False)).tolist()
    return [{"first": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]


def _matches(index: DataFrame, passages: Passages, slack: int) -> DataFrame:
    """Per document with a match: its shard and number there, runs of matched words, and the items exact and near."""
    sent = index.sparkSession.sparkContext.broadcast(passages)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sent.value
        for batch in batches:
            for shard, sizes, *posting in zip(*(column for column in batch.columns)):
                terms, counts, places = (np.frombuffer(part.as_buffer(), kind)
                                         for part, kind in zip(posting, (np.uint64, np.int32, np.int32)))
                if not len(terms):
                    continue
                sizes = sizes.values.to_numpy()
                firsts = np.cumsum(sizes + GAP) - sizes
                found = {}
                for kind, off in (("items", 0), ("near_items", slack)):
                    if kind == "items" or slack:
                        window, begin = wanted.find(terms, counts, places, off)
                    doc = np.searchsorted(firsts, begin + off, "right") - 1
                    found[kind] = window, begin, doc
                window, begin, doc = found["items"]
                depth = np.zeros(int(firsts[-1] + sizes[-1]) + 1, np.int32)
                np.add.at(depth, begin, 1)
                np.add.at(depth, begin + wanted.length[window], -1)
                covered = np.cumsum(depth) > 0
                rows = []
                for d in np.unique(found["near_items"][2]).tolist():
                    names = {kind: [wanted.ids[i] for i in np.unique(wanted.item[w[ds == d]])]
                             for kind, (w, _, ds) in found.items()}
                    rows.append({"shard": shard.as_py(), "number": d, **names,
                                 "runs": _runs(covered[firsts[d]: firsts[d] + sizes[d]])})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    runs = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
    arrow = pa.schema([("shard", pa.int64()), ("number", pa.int32()), ("items", pa.list_(pa.string())),
                       ("near_items", pa.list_(pa.string())), ("runs", runs)])
    return index.select("shard", "sizes", "terms", "counts", "places").mapInArrow(
        search, "shard long, number int, items array<string>, near_items array<string>, "
                "runs array<struct<first: long, end: long>>")


def find_passages(index: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text",
                  window: int = WINDOW, slack: int = 2, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per indexed document: id, n_words, n_hit, items and near_items.

    ``n_hit`` counts the words inside any run of ``window`` words that an item has too; an item of fewer words must
    occur whole, and one without words (a null text, for one) never does. ``items`` names the items with such a run,
    as sorted strings. ``near_items`` also allows each word to stand up to ``slack`` places from where the rarest
    one puts it, so a word put in or left out does not hide a passage. Items that share an id are named once, and
    those with a null id are searched as the item "". Without items no word is hit.
    """
    if not 0 <= slack < GAP - window:
        raise ValueError(f"slack and window together must stay below {GAP} words")
    wanted = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text).cast("binary"))
    found = [_matches(index, Passages(block, window), slack) for block in _blocks(wanted, block_words)]
    docs = index.select("shard", F.posexplode(F.arrays_zip("ids", "sizes")).alias("number", "doc"))
    docs = docs.select("shard", "number", "doc.ids", "doc.sizes")
    none = F.array().cast("array<string>")
    if not found:
        return docs.select(F.col("ids").alias("id"), F.col("sizes").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                           none.alias("items"), none.alias("near_items"))
    # One row a document and block of items; the runs of several blocks may overlap.
    matches = reduce(DataFrame.unionByName, found).groupBy("shard", "number").agg(
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("items", "near_items")],
        F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs"))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    n_hit = F.aggregate("runs", start, lambda done, run: F.struct(
        (done["n"] + F.greatest(F.lit(0), run["end"] - F.greatest(run["first"], done["end"]))).alias("n"),
        F.greatest(done["end"], run["end"]).alias("end")), lambda done: done["n"])
    return docs.join(matches.withColumn("n_hit", n_hit), ["shard", "number"], "left").select(
        F.col("ids").alias("id"), F.col("sizes").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    index = build_index(docs, new_run_dir(spark, "word-index"))
    found = find_passages(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))
