"""Benchmark passages, spelling variants and the filter audit against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from tipwise.llm import decontamination, filter_audit, spelling
from tipwise.session import new_run_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _sentence(rng, n):
    return " ".join(rng.choice(["The", "the", "of", "été", "x1", "ox", "日本", "run", "a", "Ünit"]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """(documents, benchmark items) with copied, cut, shuffled and repeated passages and odd rows."""
    rng = random.Random(3)
    items = [(i, _sentence(rng, n)) for i, n in enumerate([25, 12, 10, 4, 1, 30])] + [(7, None), (8, " .. "), (5, "zebra ox")]
    texts = [_sentence(rng, rng.randint(0, 300)) for _ in range(40)]
    texts += [f"{_sentence(rng, 20)}. {items[0][1].upper()}! {items[1][1]}", items[5][1] * 2, None, "", " \n", "ox zebra ox"]
    texts += [items[0][1][:60] + " inserted " + items[0][1][60:], "a" * 70_000 + " " + items[2][1]]
    rows = [(i, t, 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[41], (None, texts[41], None)], "doc_id long, text string, n_words int")
    return docs, spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("shard_bytes, block_words", [(1 << 20, 1000), (500, 20)])
def test_passages_equal_brute_force(spark, corpus, shard_bytes, block_words):
    docs, items = corpus
    index = decontamination.build_index(docs, new_run_dir(spark, "test-index"), shard_bytes=shard_bytes)
    found = decontamination.find_passages(index, items, block_words=block_words).collect()
    wanted = []
    for row in docs.collect():
        words, hit, names = _words(row["text"]), set(), set()
        for item, text in items.collect():
            passage = _words(text)
            size = min(10, len(passage))
            for at in range(len(passage) - size + 1 if size else 0):
                places = [i for i in range(len(words) - size + 1) if words[i:i + size] == passage[at:at + size]]
                hit.update(i + k for i in places for k in range(size))
                names |= {str(item)} if places else set()
        wanted.append((row["doc_id"], len(words), len(hit), sorted(names)))
    assert Counter(map(str, wanted)) == Counter(str((r["id"], r["n_words"], r["n_hit"], r["items"])) for r in found)
    assert all(set(r["items"]) <= set(r["near_items"]) for r in found)


def test_near_passages_allow_for_an_inserted_word(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, passage.replace("six", "six more")), (2, passage[::-1])], "doc_id long, text string")
    index = decontamination.build_index(docs, new_run_dir(spark, "test-index"))
    found = {r["id"]: r for r in decontamination.find_passages(
        index, spark.createDataFrame([(1, passage)], "item_id long, text string")).collect()}
    assert found[1]["near_items"] == ["1"] and not found[1]["items"] and not found[2]["near_items"]


def test_passages_of_empty_tables(spark, corpus):
    docs, items = corpus
    nothing = decontamination.build_index(docs.limit(0), new_run_dir(spark, "test-index"))
    assert decontamination.find_passages(nothing, items).count() == 0
    index = decontamination.build_index(docs, new_run_dir(spark, "test-index"))
    without = decontamination.find_passages(index, items.limit(0))
    assert without.count() == docs.count() and without.where("n_hit > 0").isEmpty()


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abé" if i % 2 else "aabcdefgh") for _ in range(rng.randint(4, 9))) for i in range(700)}
    counted = {word: rng.choice([3, 3, 4, 6, 8, 20, 50]) for word in words | {"aaaa", "aaaaa", "aaaaaa", "日本語文字", "日本語文"}}
    rows = [(w, n - 1, "x") for w, n in counted.items()] + [(w, 1, None) for w in counted] + [(None, 4, "x"), ("abc", 9, "x")]
    found = {r["word"]: r for r in spelling.group_variants(
        spark.createDataFrame(rows, "word string, n long, form string")).collect()}
    assert found.keys() == counted.keys()
    near = {a: [b for b in counted if _near(a, b)] for a in counted}
    forms = {}
    for word, n in counted.items():
        top = min(near[word], key=lambda other: (-counted[other], other), default=None)
        forms[word] = top if top and counted[top] >= 2 * n else None
    for word, row in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert (row["form"], row["root"], row["n"], row["n_near"], row["form_n"]) == (
            forms[word], root, counted[word], len(near[word]), counted.get(forms[word]))
    assert any(found[form]["form"] for form in forms.values() if form)


def test_word_counts(spark, monkeypatch):
    texts = ["Straße straße STRASSE", "don't Überfluß×÷ über1überzug", None, "", "y" * 5000 + " words words", "words" + "z" * 9]
    docs = spark.createDataFrame([(t,) for t in texts * 3], "text string")
    expected = Counter(w for t in texts * 3 for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    found = {r["word"]: r["n"] for r in spelling.count_words(docs, min_letters=1, min_count=1).collect()}
    assert found == expected
    monkeypatch.setattr(spelling, "SLICE_CHARS", 7)
    assert ["".join(spelling._slices(t or "")) for t in texts] == [t or "" for t in texts]
    assert [w for part in spelling._slices(texts[1]) for w in spelling.RUN.findall(part)] == spelling.RUN.findall(texts[1])
    assert spelling.word_variants(docs.limit(0)).count() == 0


def test_measures_do_not_depend_on_blocks():
    rng = random.Random(6)
    for _ in range(200):
        text = "".join(rng.choice(["a", "B", " ", "\n", "é", "日", "#", "ab ", "\x0b", "\x1c"]) for _ in range(rng.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        expected = len(words), len(set(words)), text.count("B"), text.count("#"), len(text)
        assert all(filter_audit.measure(text.encode(), size) == expected for size in (1, 7, 1 << 20))


def test_filter_audit_equals_brute_force(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choice(["w%d" % rng.randint(0, 90), "Ab", "#", "x"]) for _ in range(rng.choice([5, 60, 90])))
             for _ in range(60)]
    clean = " ".join(f"word{i}" for i in range(60))
    texts += [clean, clean, clean + " $", None, "", texts[0], texts[1]]
    rows = [(i, t, rng.choice(["a", "b", "", None]), 1) for i, t in enumerate(texts)]
    marks = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)] + [(None, 1, 1), (0, 0, 0)]
    found = filter_audit.audit_filters(spark.createDataFrame(rows, "doc_id long, text string, source string, step int"),
                                       spark.createDataFrame(marks, "doc_id long, quality int, toxic int")).collect()
    judged, seen = [], set()
    for i, text, part, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        failed = {name for name, fails in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text or "")) > 5 * len(text or ""), re.search(r"[#$%&*|]", text or ""),
            (text or "") in seen)) if fails}
        seen.add(text or "")
        judged.append((part or "", failed, any(m[0] == i and m[1] == 1 for m in marks), any(m[0] == i and m[2] == 1 for m in marks)))
    expected, shapley = {}, Counter()
    for part in {row[0] for row in judged}:
        mine = [row[1:] for row in judged if row[0] == part]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                left = [row for row in mine if not row[0] & set(order[:step - 1])]
                gone = [row for row in left if name in row[0]]
                failing = sum(name in row[0] for row in mine)
                shapley[part, name] += len(gone)
                expected[part, "".join(order), step] = (len(left) - len(gone), len(gone), failing - len(gone), sum(
                    row[0] == {name} for row in mine), sum(row[1] for row in gone), sum(row[2] for row in gone))
    assert {tuple(row[:3]): tuple(row[3:9]) for row in found} == expected and len(found) == len(expected)
    assert all(row["shapley"] == shapley[row["part"], row["filter_order"][row["step"] - 1]] for row in found)
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit_filters(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
