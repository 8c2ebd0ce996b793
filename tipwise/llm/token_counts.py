"""Token counts under a SentencePiece model, with huge documents encoded in overlapping chunks.

A text is encoded whole up to ``CHUNK_CHARS``. Longer ones are encoded chunk by chunk; two neighbouring chunks
share an overlap and are spliced at a token boundary that both have and that is proven stable: no piece of the
vocabulary contains the two characters beside it in a row, so no merge can ever cross it and the tokens on either
side do not depend on the other side. Where an overlap has no such boundary, it is widened, in the end to the
whole text. The counts therefore equal those of encoding the text at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512
#: Characters of short texts handed to the encoder in one call.
BATCH_CHARS = 1_000_000
SPACE = "▁"


class ChunkedCounter:
    """Counts tokens of whole texts; holds the piece lengths and the character pairs found inside pieces."""

    def __init__(self, model: bytes, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        import sentencepiece

        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk_chars, self.overlap_chars = chunk_chars, overlap_chars
        ids = range(self.encoder.get_piece_size())
        pieces = self.encoder.id_to_piece(list(ids))
        self.joined = {piece[i: i + 2] for piece in pieces for i in range(len(piece) - 1)}
        # A character outside the vocabulary becomes its UTF-8 bytes; its first byte stands for the character.
        self.lengths = np.array([self._byte_length(piece) if self.encoder.is_byte(i) else len(piece)
                                 for i, piece in zip(ids, pieces)], np.int64)
        # Offsets are only known when the model leaves the text's characters as they are.
        self.keeps_text = self.encoder.normalize("ﬁ  Ⅳ x ") == f"{SPACE}ﬁ{SPACE * 2}Ⅳ{SPACE}x{SPACE}"

    @staticmethod
    def _byte_length(piece: str) -> int:
        return 0 if 0x80 <= int(piece[1:-1], 16) < 0xC0 else 1

    def count(self, texts: list[str]) -> list[int]:
        counts = [0] * len(texts)
        batch: list[int] = []
        size = 0
        for i, text in enumerate(texts):
            if len(text) > self.chunk_chars and self.keeps_text:
                counts[i] = self.count_long(text)
                continue
            batch.append(i)
            size += len(text)
            if size >= BATCH_CHARS:
                self._count_batch(texts, batch, counts)
                batch, size = [], 0
        self._count_batch(texts, batch, counts)
        return counts

    def _count_batch(self, texts: list[str], batch: list[int], counts: list[int]) -> None:
        for i, ids in zip(batch, self.encoder.encode([texts[i] for i in batch], num_threads=1) if batch else []):
            counts[i] = len(ids)

    def _token_ends(self, text: str, start: int, end: int) -> np.ndarray:
        """Offset in the text at which each token of one chunk ends; the encoder puts one space before a chunk."""
        ids = self.encoder.encode(text[start:end], num_threads=1)
        return np.cumsum(self.lengths[ids]) - 1 + start

    def _stable(self, text: str, at: int) -> bool:
        return text[at - 1: at + 1].replace(" ", SPACE) not in self.joined

    def count_long(self, text: str) -> int:
        total, done, start, end = 0, 0, 0, min(self.chunk_chars, len(text))
        ends = self._token_ends(text, start, end)
        overlap = self.overlap_chars
        while end < len(text):
            again = end - overlap
            if again <= done:  # the overlap has outgrown the chunk: a longer chunk comes before the splice
                end = min(len(text), end + 2 * overlap)
                ends = self._token_ends(text, start, end)
                continue
            far = min(len(text), again + max(self.chunk_chars, 2 * overlap))
            following = self._token_ends(text, again, far)
            common = np.intersect1d(ends[(ends > again) & (ends < end)], following)
            cut = next((int(at) for at in common[::-1] if self._stable(text, int(at))), None)
            if cut is None:
                overlap *= 2
                continue
            total += self._tokens_between(ends, done, cut)
            done, start, end, ends, overlap = cut, again, far, following, self.overlap_chars
        return total + self._tokens_between(ends, done, len(text))

    @staticmethod
    def _tokens_between(ends: np.ndarray, low: int, high: int) -> int:
        """Tokens that end after ``low``, up to ``high``; from the text's start on, the leading space counts too."""
        first = np.searchsorted(ends, low, "right") if low else 0
        return int(np.searchsorted(ends, high, "right") - first)


@lru_cache(maxsize=2)
def _counter(model: bytes) -> ChunkedCounter:
    return ChunkedCounter(model)


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """``docs`` without its text, plus ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    Null and empty texts count 0. Every row is kept, repeated ones included; other columns pass through, except
    that columns of the three result names are replaced.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens", "over_limit")]
    # Names of no other column, whatever the table holds.
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).alias("n_bytes"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value)
        for batch in batches:
            texts = [value or "" for value in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(counter.count(texts), pa.int64())], [*kept, "n_bytes", "n_tokens"])

    schema = source.select(*[F.col(f"`{c}`") for c in kept], F.lit(0).cast("long").alias("n_bytes"),
                           F.lit(0).cast("long").alias("n_tokens")).schema
    return source.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count of every document under the 32k SentencePiece model: doc_id, n_bytes, n_tokens, over_limit."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, model_path)
