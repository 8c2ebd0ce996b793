"""Spelling variants: words that differ by one letter, grouped under the form that is written most often.

Two words one edit apart are found through pivotal bigrams. A word's bigrams are ranked from the rarest on, and its
prefix is the first three. Two disjoint ones of them are its pivots, chosen by dynamic programming as the rarest
such pair: one edit cannot hurt both. So of two near words, the one whose prefix ends earlier in the ranking has a
pivot that the other's prefix holds too, at the same place or one beside it. Words meet only in the bucket of such a
bigram, place and length; there they are verified all at once, by what is left of them without the edited letter.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tipwise.session import new_run_dir

LETTERS = "A-Za-zÀ-ÿ"
RUN = re.compile(f"[{LETTERS}]+")
BREAK = re.compile(f"[^{LETTERS}]")
#: Letters of text split into words at once; a longer word is still taken whole.
SLICE_CHARS = 1_000_000
#: Distinct words counted in a task before their counts are handed on.
COUNTED_WORDS = 300_000

#: Bigrams in a word's prefix: any three hold two disjoint ones.
PREFIX = 3
#: Bigrams are counted in this many classes, so that the table sent to all tasks has a fixed size in any script.
GRAM_CLASSES = 1 << 16
#: Rows verified in one group, on average.
GROUP_ROWS = 200_000
#: How a word's length and a pivot's place may differ from a near word's: (place, length).
SHIFTS = ((0, 0), (0, 1), (1, 1), (0, -1), (-1, -1))


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def _slices(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        end = BREAK.search(text, start + SLICE_CHARS) if start + SLICE_CHARS < len(text) else None
        stop = end.start() if end else len(text)
        yield text[start:stop]
        start = stop


def count_words(docs: DataFrame, text: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) of each run of Latin letters, A-Z as a-z, of enough letters that occurs often enough in all texts.

    Null and empty texts have no words; repeated rows count each time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            long_enough = [(word, n) for word, n in counts.items() if len(word) >= min_letters]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long_enough], pa.string()),
                                               pa.array([n for _, n in long_enough], pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                for part in _slices(lower_ascii(value.as_py() or "")):
                    counts.update(RUN.findall(part))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    return (docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def gram_classes(words: list[str]) -> np.ndarray:
    """Class of each bigram of each word, one word after another."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    classes = (codes[:-1] * 8191 + codes[1:]) % GRAM_CLASSES
    return np.delete(classes, ends[:-1] - 1)


def _class_counts(words: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(GRAM_CLASSES, np.int64)
        for batch in batches:
            if len(batch):
                total += np.bincount(gram_classes(batch.column(0).to_pylist()), minlength=GRAM_CLASSES)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["class", "n"])

    counts = np.zeros(GRAM_CLASSES, np.int64)
    for row in words.select("word").mapInArrow(count, "class int, n long").groupBy("class").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def prefix_and_pivots(grams: list[str], counts: list[int]) -> tuple[list[int], tuple[int, int]]:
    """Places of a word's prefix bigrams, and of its two pivots.

    Equal bigrams share a rank, so all places of the prefix's last bigram belong to it.
    """
    ranked = sorted(zip(counts, grams))
    last = ranked[PREFIX - 1]
    prefix = [i for i, gram in enumerate(zip(counts, grams)) if gram <= last]
    # The cheapest pair that ends in each place takes the cheapest first pivot that lies two places before or more.
    best, first, behind = None, None, 0
    for place in prefix:
        while prefix[behind] <= place - 2:
            if first is None or counts[prefix[behind]] < counts[first]:
                first = prefix[behind]
            behind += 1
        if first is not None and (best is None or counts[first] + counts[place] < best[0]):
            best = counts[first] + counts[place], first, place
    return prefix, best[1:]


def verify_bucket(pivots: dict[int, list[tuple[str, int]]], others: list[tuple[str, int]]) -> set[tuple[str, str]]:
    """Pairs one edit apart, smaller word first, of words that share a bigram.

    ``pivots`` holds (word, place of the bigram) by how much longer the ``others`` are, all of one length.
    """
    def without(word: str, gram: int, mark: str) -> Iterator[str]:
        for i in range(len(word)):
            if not gram <= i <= gram + 1:
                yield word[:i] + mark + word[i + 1:]

    found = set()
    for longer, words in pivots.items():
        left: defaultdict[str, list[str]] = defaultdict(list)
        for word, gram in others:
            for rest in [word] if longer < 0 else without(word, gram, "" if longer else "\0"):
                left[rest].append(word)
        for word, gram in words:
            for rest in [word] if longer > 0 else without(word, gram, "" if longer else "\0"):
                found.update((min(word, other), max(word, other)) for other in left.get(rest, ()) if other != word)
    return found


def near_words(words: DataFrame) -> DataFrame:
    """(a, b), a < b: the pairs of ``words`` that differ by one inserted, deleted or replaced code point.

    ``words`` is read several times; each must have four code points or more.
    """
    session = words.sparkSession
    sent = session.sparkContext.broadcast(_class_counts(words))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            counts = sent.value[gram_classes(texts)].tolist() if texts else []
            rows, at = [], 0
            for word in texts:
                grams = [word[i:i + 2] for i in range(len(word) - 1)]
                prefix, pivots = prefix_and_pivots(grams, counts[at:at + len(grams)])
                at += len(grams)
                rows += [(grams[i], i, len(word), None, word, i) for i in prefix]
                rows += [(grams[i], i + place, len(word) + longer, longer, word, i)
                         for i in pivots for place, longer in SHIFTS]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows) if rows else [[]] * len(arrow), arrow.types)], schema=arrow)

    arrow = pa.schema([("gram", pa.string()), ("place", pa.int32()), ("letters", pa.int32()), ("longer", pa.int32()),
                       ("word", pa.string()), ("at", pa.int32())])

    def verify(table: pa.Table) -> pa.Table:
        buckets = defaultdict(lambda: (defaultdict(list), []))
        for gram, place, letters, longer, word, at in zip(*(table.column(c).to_pylist() for c in arrow.names)):
            pivots, others = buckets[gram, place, letters]
            (others if longer is None else pivots[longer]).append((word, at))
        pairs = set().union(*(verify_bucket(*bucket) for bucket in buckets.values()))
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.string()), "b": pa.array([b for _, b in pairs], pa.string())})

    groups = 1 + words.count() * (PREFIX + 2 * len(SHIFTS)) // GROUP_ROWS
    dealt = words.select("word").mapInArrow(
        entries, "gram string, place int, letters int, longer int, word string, at int")
    return (dealt.groupBy(F.pmod(F.xxhash64("gram", "place", "letters"), F.lit(groups)).alias("group"))
            .applyInArrow(verify, "a string, b string").distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms, found in steps of doubling length."""
    spark, chains = forms.sparkSession, forms.select("word", F.col("form").alias("root"))
    while True:
        path = new_run_dir(spark, "spelling-roots")
        chains.write.parquet(path)
        chains = spark.read.parquet(path)
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if chains.join(onward, "root", "left_semi").isEmpty():
            return chains
        chains = chains.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Each of ``words`` (word, n) with its form: word, form, root, n, n_near, form_n.

    Near words differ by one inserted, deleted or replaced code point; ``n_near`` counts them. The form is the near
    word of largest n, the first in code-point order of equal ones, if that n is ``times`` the word's own or more;
    else null, as is ``form_n``. The root is where the forms lead, the word itself without any. As n grows along
    them, forms never lead in a circle (``times`` above 1). Null words and those of fewer than four code points are
    left out; rows of one word count together.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants")
    spark = words.sparkSession
    path = new_run_dir(spark, "spelling-words")
    words.where(F.char_length("word") >= 4).groupBy("word").agg(F.sum("n").cast("long").alias("n")).write.parquet(path)
    words = spark.read.parquet(path)
    pairs = near_words(words)
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    near = (both.select(F.col("p.a").alias("word"), F.col("p.b").alias("near"))
            .join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"),
                                 F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("top")))
    is_form = -F.col("top.n") >= times * F.col("n")
    path = new_run_dir(spark, "spelling-forms")
    words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("top.n")).alias("form_n")).write.parquet(path)
    forms = spark.read.parquet(path)
    return forms.join(_roots(forms.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of all texts of ``docs``: five letters or more, three times or more."""
    return group_variants(count_words(docs))
