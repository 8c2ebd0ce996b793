"""Licence detection: one Aho-Corasick pass for notices and identifier tags, and a parser for tag expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Phrases that by themselves count as a licence notice, and the label of each.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: More notices, with the label of each. They add labels only.
NOTICE_PHRASES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
IDENTIFIER_TAG = "spdx license identifier"
TAG_LINE = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)

#: How much a licence asks of those who reuse a text, from public domain (0) to no reuse (5), by label prefix.
DEMANDS = {"cc0": 0, "public-domain": 0, "unlicense": 0, "0bsd": 0, "mit": 1, "apache": 1, "bsd": 1, "isc": 1,
           "cc-by-nc": 4, "cc-by-nd": 4, "cc-by-sa": 3, "cc-by": 1, "mpl": 2, "lgpl": 2, "epl": 2,
           "gpl": 3, "agpl": 3, "all-rights-reserved": 5}
#: Demand of a licence not listed.
UNKNOWN_DEMAND = 5
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# A-Z count as a-z; digits and every byte outside ASCII belong to words; all else parts them.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def demand(label: str) -> int:
    """Demand of one licence; the longest listed prefix decides."""
    known = [prefix for prefix in DEMANDS if label.startswith(prefix)]
    return DEMANDS[max(known, key=len)] if known else UNKNOWN_DEMAND


def parse_expression(expression: str) -> list[str] | None:
    """Postfix order of a licence expression, by the shunting-yard method; None if it is malformed.

    Operators are OR, AND and WITH (binding in this order, ever tighter), in any case, with parentheses.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand_due = True
    for token in re.findall(r"[()]|[^\s()]+", expression.lower()):
        if token in PRECEDENCE:
            if operand_due:
                return None
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[token]:
                output.append(waiting.pop())
            waiting.append(token)
            operand_due = True
        elif token == "(":
            if not operand_due:
                return None
            waiting.append(token)
        elif token == ")":
            if operand_due:
                return None
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif re.fullmatch(r"[a-z0-9][a-z0-9.+\-:]*", token) and operand_due:
            output.append(token)
            operand_due = False
        else:
            return None
    if operand_due or "(" in waiting:
        return None
    return output + waiting[::-1]


def evaluate_expression(expression: str) -> tuple[set[str], int] | None:
    """Licences named by an expression and its demand: the lighter side of OR, the heavier of AND.

    An exception after WITH lightens its licence by one, and is not a licence itself. None if malformed.
    """
    postfix = parse_expression(expression)
    if postfix is None:
        return None
    stack: list[tuple[set[str], int]] = []
    for token in postfix:
        if token not in PRECEDENCE:
            stack.append(({token}, demand(token)))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left[0], max(0, left[1] - 1)))
        else:
            stack.append((left[0] | right[0], (min if token == "or" else max)(left[1], right[1])))
    return stack[0]


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *NOTICE_PHRASES, IDENTIFIER_TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: bytes) -> dict:
    """Notices and tags of one UTF-8 text.

    ``score`` is how freely the text may be reused: 1 for public domain down to 0 for none, by the most demanding
    notice or tag; a text without any has 0.5. Equal phrases at several places count each time.
    """
    # Words parted by single spaces, in Latin-1, so that a character is a byte.
    words = text.translate(_WORD_BYTES).split()
    flat = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, demands = [], set(), set(), []
    tagged = False
    counted, at = 0, 0
    for end, phrase in sorted((end - len(phrase), phrase) for end, phrase in _automaton().iter(flat)):
        counted, at = counted + flat.count(" ", at, end), end
        if phrase == IDENTIFIER_TAG:
            tagged = True
            continue
        label = BASE_PHRASES.get(phrase) or NOTICE_PHRASES[phrase]
        if phrase in BASE_PHRASES:
            places.append(counted - 1)
            base.add(label)
        labels.add(label)
        demands.append(demand(label))
    for line in TAG_LINE.findall(text) if tagged else []:
        # A tag often stands in a comment, whose closing signs are no part of the expression.
        found = evaluate_expression(re.sub(r"\s*(\*/|-->|#+|\.)\s*$", "", line.decode("utf-8", "replace").strip()))
        if found:
            labels |= found[0]
            demands.append(found[1])
    return {"n_words": len(words), "n_base": len(places), "first_word": min(places, default=None),
            "last_word": max(places, default=None), "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(labels)), "score": 1 - max(demands) / 5 if demands else 0.5}


_RESULT = {"n_words": ("long", pa.int64()), "n_base": ("long", pa.int64()), "first_word": ("long", pa.int64()),
           "last_word": ("long", pa.int64()), "base_labels": ("string", pa.string()),
           "labels": ("string", pa.string()), "score": ("double", pa.float64())}


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus what ``scan`` finds in it.

    Null and empty texts have no words and no labels (empty strings). Every row is kept, repeated ones included;
    other columns pass through, except that columns of the result names are replaced.
    """
    kept = [c for c in docs.columns if c != text and c not in _RESULT]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).cast("binary").alias("n_words"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan(value.as_py() or b"") for value in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], *[pa.array([r[c] for r in rows], kind[1]) for c, kind in _RESULT.items()]],
                [*kept, *_RESULT])

    schema = source.select(*[F.col(f"`{c}`") for c in kept],
                           *[F.lit(None).cast(kind[0]).alias(c) for c, kind in _RESULT.items()]).schema
    return source.mapInArrow(find, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and tags of every document."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
