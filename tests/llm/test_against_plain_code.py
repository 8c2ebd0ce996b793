"""Corpus operators against plain Python that does the same work one text at a time. All texts are made up."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tipwise.llm import archives, fingerprints, licenses, mixing, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string"


def test_notices_are_counted_at_every_place(spark):
    rng = random.Random(2)
    parts = ["under the MIT license", "Apache License, Version 2", "CC-BY-NC", "cc by", "nc", "under", "the", "é", "license9", "...", "\n"]
    texts = [rng.choice(["", " ", "-"]).join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(300)] + [None, "", "İ CC BY NC ſ"]
    found = {r["doc_id"]: r for r in licenses.find_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(at, label) for phrase, label in licenses.BASE_PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        got = found[i]
        assert (got["n_words"], got["n_base"]) == (len(words), len(places)), text
        assert (got["first_word"], got["last_word"]) == (min(starts, default=None), max(starts, default=None)), text
        assert got["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(got["base_labels"].split(",")) <= set(got["labels"].split(",")) and 0 <= got["score"] <= 1


def shared_out(sizes, weights, budget, most):
    """Targets by weight; what exceeds a source's limit is shared among the others until none does."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        rest = budget * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_ = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / open_ for s in order}
        over = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 900, None: 5}, {"é": 3, "z": 3, "Z": 4000, "ab": 70, "aa": 7},
                                   {None: 8}, {"x": 100, "y": 0, "": 40}])
def test_excess_of_capped_sources_is_shared_again(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(shared_out(sizes, (3, 1, 2), 1.5, 2))


def test_measures_of_texts(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a ", "b ", "c ", "# ", "|x", "\n", "\t", "é ", " ", "<>", " \n"], k=rng.randint(0, 60)))
             for _ in range(300)] + [None, "", "\n\n", "a\na\n a\na"]
    got = {r["doc_id"]: r for r in quality.measure(
        spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        repeated = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = text.split("\n")
        again = sum(bool(WORD.search(line)) and line in lines[:j] for j, line in enumerate(lines))
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated))
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected, text


def test_archived_records_refer_to_the_largest_page(spark, tmp_path):
    rng = random.Random(6)
    bodies = ["é" * 500, "x" * 1000, "x" * 999, "y" * 4000, "", None]
    pages = [(i, f"http://a.example/{i}", rng.choice(bodies)) for i in rng.sample(range(1000), 80)]
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "out"))
    got = {r["page_id"]: r for r in archives.read_archives(spark, str(tmp_path / "out")).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        original = max(p for p, _, h in pages if (h or "") == (html or "")) if len(payload) >= 1000 else page
        row = got[page]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("response", None) if original == page else ("revisit", original))


def test_edited_texts_take_their_second_half_from_the_next_document(spark):
    texts = ["", "a", "äbc", "long enough 𝒳 text here", None, "zz top"]
    ids = [3, 10, 11, 40, 41, 90]
    table = spark.createDataFrame([(i, t) for i, t in zip(ids, texts)], "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r for r in fingerprints.compare_with_neighbours(table).collect()}
    for at, (i, text) in enumerate(zip(ids, texts)):
        text, following = text or "", texts[(at + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1
        if edited == text:
            assert got[i]["edited_fingerprint"] == got[i]["fingerprint"] and got[i]["near_edited"] == 1
