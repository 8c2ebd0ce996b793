"""Byte-level BPE by dynamic programming over prefixes, and its inverse.

For every prefix of a piece of text exactly one token can stand last in the prefix's encoding. Storing that token
per byte gives the encoding of every prefix at once: the tokens are read from the end backwards, appended bytes
only add entries, and after an edit only the entries near it are computed again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: How a text is divided before encoding: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces and checked token pairs remembered per worker before the memory is emptied.
REMEMBERED = 250_000
#: Longer pieces are encoded each time, so that the memory stays small.
REMEMBERED_BYTES = 64


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks from the text form: a base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class Vocabulary:
    """Token ranks with the two facts the prefix table needs: how a token came about, and what may follow it."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.tails = {token[i:] for token in ranks for i in range(len(token))}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.halves: dict[int, tuple[int, int] | None] = {}
        for rank in sorted(self.tokens):
            self.halves[rank] = self._find_halves(rank)
        self.pairs.clear()

    def _find_halves(self, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for single bytes and tokens that no merge reaches."""
        token = self.tokens[rank]
        for i in range(1, len(token)):
            left, right = self.ranks.get(token[:i], rank), self.ranks.get(token[i:], rank)
            if left < rank and right < rank and self._adjoin(left, right, rank):
                return left, right
        return None

    def reachable(self, rank: int) -> bool:
        return self.halves[rank] is not None or len(self.tokens[rank]) == 1

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the encoding of both tokens' bytes is just these two tokens."""
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            found = self.pairs[left, right] = self._adjoin(left, right, len(self.tokens) + 1)
        return found

    def _adjoin(self, left: int, right: int, limit: int) -> bool:
        """Undo merges beside the boundary, latest first; a merge across it that was due earlier breaks the pair.

        Of merges of equal rank the left one comes first, so a token on the right gives way at its own rank.
        """
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < limit:
                return False
            left_halves, right_halves = self.halves[left], self.halves[right]
            if left_halves and (not right_halves or left > right):
                limit, left = left, left_halves[1]
            elif right_halves:
                limit, right = right + 1, right_halves[0]
            else:
                return True


class PrefixTable:
    """The last token of every prefix of one piece, kept under appends and edits."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary, self.piece = vocabulary, b""
        self.last: list[int] = []
        self.append(piece)

    def append(self, more: bytes) -> None:
        self.piece += more
        self._extend(len(self.piece))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of the bytes from ``start`` to ``end``; returns how many entries were computed.

        Behind the edit, old entries hold again once as many in a row agree as the longest token reached has bytes:
        an entry looks back no further than that.
        """
        old, shift = self.last[end:], start + len(new)
        self.piece = self.piece[:start] + new + self.piece[end:]
        del self.last[start:]
        agree = 0
        while len(self.last) < len(self.piece):
            at = len(self.last) + 1
            self._extend(at)
            agree = agree + 1 if at > shift and self.last[-1] == old[at - shift - 1] else 0
            if agree > self.longest:
                self.last += old[at - shift:]
                return at - start
        return len(self.piece) - start

    @property
    def longest(self) -> int:
        return max(map(len, self.vocabulary.ranks))

    def _extend(self, length: int) -> None:
        """Entries up to ``length``: of the tokens that end a prefix, the one that may follow the shorter prefix."""
        vocabulary, piece, last = self.vocabulary, self.piece, self.last
        tails, ranks, pairs, may_follow = vocabulary.tails, vocabulary.ranks.get, vocabulary.pairs.get, vocabulary.may_follow
        for end in range(len(last) + 1, length + 1):
            for start in range(end - 1, -1, -1):
                token = piece[start:end]
                rank = ranks(token)
                if rank is None:
                    if token in tails:
                        continue
                    raise ValueError("The vocabulary lacks single bytes of this text")
                if start:
                    before = last[start - 1]
                    found = pairs((before, rank))
                    if found or found is None and may_follow(before, rank):
                        last.append(rank)
                        break
                elif vocabulary.reachable(rank):
                    last.append(rank)
                    break

    def tokens(self, end: int | None = None) -> list[int]:
        """Encoding of the first ``end`` bytes, by default of all."""
        end = len(self.piece) if end is None else end
        found = []
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class _KnownPieces(dict):
    """Ids of each piece as little-endian 32-bit numbers, computed when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        rank = self.vocabulary.ranks.get(data)
        ids = np.array([rank] if rank is not None else PrefixTable(self.vocabulary, data).tokens(), "<u4").tobytes()
        if len(data) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class Encoder:
    """Encodes whole texts piece by piece; a piece that is a token itself keeps that token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import regex

        self.vocabulary = Vocabulary(ranks)
        self.split = regex.compile(pattern).findall
        self.known = _KnownPieces(self.vocabulary)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.split(text))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, pattern: str) -> Encoder:
    return Encoder(read_ranks(ranks), pattern)


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with its text replaced by ``token_ids``: little-endian unsigned 32-bit ids in one binary value.

    Null and empty texts have an empty value. Every row is kept, repeated ones included; other columns pass
    through, and a column already named ``token_ids`` is replaced.
    """
    return _with_tokens(docs, ranks_path, text, pattern, digests=False)


def encode_and_decode(docs: DataFrame, ranks_path: str, text: str = "text",
                      pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Like ``encode_texts``, but with ``n_tokens`` and the SHA-256 of the ids and of the text decoded from them."""
    return _with_tokens(docs, ranks_path, text, pattern, digests=True)


def _with_tokens(docs: DataFrame, ranks_path: str, text: str, pattern: str, digests: bool) -> DataFrame:
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    added = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"} if digests else {
        "token_ids": "binary"}
    kept = [c for c in docs.columns if c != text and c not in added]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).alias(next(iter(added))))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value, pattern)
        for batch in batches:
            rows = []
            for value in batch.column(len(kept)):
                ids = encoder.encode(value.as_py() or "")
                packed = ids.tobytes()
                rows.append((len(ids), hashlib.sha256(packed).hexdigest(),
                             hashlib.sha256(encoder.decode(ids)).hexdigest()) if digests else (packed,))
            columns = list(zip(*rows)) or [[] for _ in added]
            kinds = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[k] for k in added.values()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], *[pa.array(c, k) for c, k in zip(columns, kinds)]], [*kept, *added])

    schema = source.select(*[F.col(f"`{c}`") for c in kept],
                           *[F.lit(None).cast(kind).alias(c) for c, kind in added.items()]).schema
    return source.mapInArrow(encode, schema)


def document_encodings(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Byte-level BPE round trip of every document: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, ranks_path)
