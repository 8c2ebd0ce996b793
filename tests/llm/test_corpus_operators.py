"""Corpus operators against brute force, round trips and hand-made cases. All texts here are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tipwise.llm import (archives, fingerprints, licenses, mixing, near_duplicates, prefix_bpe, quality, substrings,
                         token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string"


def _text(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    base = [_text(rng, 80) for _ in range(12)]
    near = base[0].replace(base[0].split()[40], "changed", 1)
    texts = [*base, base[0], base[0], near, base[1][:200] + " " + _text(rng, 30), None, "", "  \n ", "é" * 60, "one two"]
    rows = [(i, t, "en", "b" if i % 3 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, base[2], None, "a")], SCHEMA)


def _tokenizer(name):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_chunked_counts_equal_whole_ones():
    with open(_tokenizer("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    rng = random.Random(1)
    texts = ["", " " * 900, "a" * 1500, "日本語" * 300, "".join(rng.choice("ab \n é日😀▁") for _ in range(3000)), _text(rng, 500)]
    small, whole = (token_counts.ChunkedCounter(model, chunk_chars=n, overlap_chars=8) for n in (200, 10**9))
    assert small.count(texts) == whole.count(texts)


def test_prefix_table_equals_the_library_and_survives_edits():
    import tiktoken

    with open(_tokenizer("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = prefix_bpe.read_ranks(file.read())
    known = tiktoken.Encoding("own", pat_str=prefix_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, rng = prefix_bpe.Encoder(ranks), random.Random(2)
    for _ in range(300):
        text = "".join(rng.choice(["the", "ing", "a", "é", "日本", " ", "  ", "\n", "12", "!", "tion"]) for _ in range(rng.randint(0, 30)))
        ids = encoder.encode(text)
        assert list(ids) == known.encode_ordinary(text) and encoder.decode(ids) == text.encode()
        table = prefix_bpe.PrefixTable(encoder.vocabulary, text.encode())
        start = rng.randint(0, len(table.piece))
        table.replace(start, rng.randint(start, len(table.piece)), b"th")
        assert table.last == prefix_bpe.PrefixTable(encoder.vocabulary, table.piece).last


def test_repeats_equal_brute_force(docs):
    rows = docs.where("doc_id is not null").distinct().orderBy("doc_id").collect()
    found = {r["doc_id"]: r for r in substrings.remove_repeats(docs).collect()}
    seen = {}
    for row in rows:
        data = (row["text"] or "").encode()
        covered = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if seen.setdefault(data[i:i + 50], row["doc_id"]) != row["doc_id"]:
                covered[i:i + 50] = True
        assert bytes(found[row["doc_id"]]["kept"]) == bytes(np.frombuffer(data, np.uint8)[~covered])
        assert found[row["doc_id"]]["n_removed"] == covered.sum()
    assert found[None]["n_removed"] == 0


def test_near_duplicates(docs):
    found = {r["doc_id"]: r for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert [i for i, r in found.items() if r["component_id"] == 0] and {12, 13, 14} <= {
        i for i, r in found.items() if r["component_id"] == 0 and not r["kept"]} | {0}
    assert all(found[i]["kept"] and found[i]["n_shingles"] == 0 for i in (16, 17, 18))
    assert found[20]["n_shingles"] == 1 and found[15]["kept"]


def test_rows_that_share_an_id_are_judged_by_their_text(spark):
    rng = random.Random(21)
    first, second, third = (_text(rng, 80) for _ in range(3))
    near = first.replace(first.split()[40], "changed", 1)
    rows = [(1, first), (2, near), (2, second), (3, third), (3, third), (4, near), (4, first), (5, None), (5, ""), (None, third)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == [(0, third), (1, first), (2, second), (3, third), (5, "")]
    # Both texts of the smallest id are near copies of each other.
    pair = spark.createDataFrame([(4, near), (4, first), (6, first)], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, pair, "").collect()] == [4]


def test_texts_around_one_passage_and_chained_copies(spark):
    rng = random.Random(9)
    passage, chain = _text(rng, 90), [_text(rng, 120).split()]
    while len(chain) < 60:
        copy = list(rng.choice(chain))
        copy[rng.randrange(len(copy))] = "changed" + str(len(chain))
        chain.append(copy)
    texts = [*(f"{passage} {_text(rng, rng.randint(8, 40))}" for _ in range(80)), *map(" ".join, chain)]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)})
    expected = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if e == high else e for e in expected]
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(expected))


def test_every_similar_pair_shares_a_rare_shingle(spark):
    rng, draw = np.random.default_rng(4), random.Random(4)
    base = rng.integers(-2**62, 2**62, 60)
    sets = [np.unique(np.concatenate([rng.choice(base, draw.randint(35, 60), replace=False),
                                      rng.integers(-2**62, 2**62, draw.randint(0, 6))])) for _ in range(120)]
    rows = [(i.to_bytes(2, "big"), i.to_bytes(2, "big"), s.tolist()) for i, s in enumerate(sets)]
    apart = spark.createDataFrame(rows, "node binary, component binary, shingles array<long>")
    found = {(bytes(r["a"]), bytes(r["b"])) for r in near_duplicates._pairs_across(apart, 75).collect()}
    similar = {(rows[i][0], rows[j][0]) for i in range(120) for j in range(i + 1, 120)
               if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))}
    assert similar and similar <= found


def test_chain_of_links_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r["component"] for r in near_duplicates.connect(edges).where("node < 100").collect()} == {0}


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "en", s) for i, s in enumerate((["a"] * 900 + ["b"] * 300 + ["c"] * 200 + [None] * 50))]
    plan = mixing.plan_mix(spark.createDataFrame(rows, SCHEMA).withColumn("source", F.col("source"))).join(
        spark.createDataFrame(rows, SCHEMA).select("doc_id", "source"), "doc_id")
    sums = plan.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                      F.first("source_size").alias("size")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 7 and r["target"] <= 2 * r["size"] for r in sums)
    assert sum(r["target"] for r in sums) == pytest.approx(1.5 * sum(r["size"] for r in sums))


def test_binomial_tail_is_exact(spark):
    from math import comb

    cases = [(k, n) for n in (20, 300) for k in (0, 1, 3, 9)]
    rows = spark.createDataFrame(cases, "k long, n long").withColumn("p", quality.binomial_tail(F.col("k"), F.col("n"), 0.05))
    for r in rows.collect():
        exact = sum(comb(r["n"], i) * 0.05**i * 0.95 ** (r["n"] - i) for i in range(r["k"] + 1))
        assert r["p"] == pytest.approx(1.0 if r["k"] >= 0.05 * r["n"] else exact, rel=1e-9)


def test_all_rules_together_keep_to_the_risk(spark):
    # Each rule meets other documents: one in a thousand above all its cutoffs, five above the strictest only.
    place = F.col("id") % 1000
    good = spark.range(20000).select(F.lit("en").alias("lang"), *[
        F.when(place == 10 * i, 2 * cutoffs[0]).when(place.between(10 * i + 1, 10 * i + 5), (cutoffs[-1] + cutoffs[-2]) / 2)
        .otherwise(0.0).alias(rule) for i, (rule, cutoffs) in enumerate(quality.CUTOFFS.items())])
    [chosen] = quality.certified_cutoffs(good, "lang", 0.01, 0.05).collect()
    rejected = F.lit(False)
    for rule in quality.CUTOFFS:
        rejected = rejected | (F.col(rule) > chosen[f"most_{rule}"])
    assert 0 < good.where(rejected).count() <= 0.01 * 20000


def test_repeated_words(spark, docs):
    rows = spark.createDataFrame([(1, "a b c x a b c d", "en", ""), (2, "a a a a", "en", ""), (3, None, "en", "")], SCHEMA)
    assert {r["doc_id"]: r["n_repeat_words"] for r in quality.measure(rows).collect()} == {1: 6, 2: 4, 3: 0}


def test_license_expressions_and_notices():
    assert licenses.evaluate_expression("MIT OR (GPL-3.0-only AND Apache-2.0)") == ({"mit", "gpl-3.0-only", "apache-2.0"}, 1)
    assert licenses.evaluate_expression("GPL-2.0 WITH Classpath-exception-2.0") == ({"gpl-2.0"}, 2)
    assert all(licenses.evaluate_expression(x) is None for x in ("", "MIT OR", "(MIT", "MIT)", "MIT GPL", "AND MIT"))
    found = licenses.scan("Wörd. Under the MIT-License!\n# SPDX-License-Identifier: BSD-3-Clause\nunder the mit license".encode())
    assert (found["n_base"], found["first_word"], found["last_word"]) == (2, 1, 11)
    assert found["labels"] == "bsd-3-clause,mit" and found["base_labels"] == "mit"


def test_archives_round_trip_and_reject_damage(spark, tmp_path):
    html = "<p>made up</p>" * 200
    rows = [(1, "http://a.example/ü", html), (2, None, html), (3, "x", None), (4, "y", "short"), (5, "z", "short"), (None, "n", html)]
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "out"))
    found = {r["page_id"]: r for r in archives.read_archives(spark, str(tmp_path / "out")).collect()}
    assert {i: r["refers_to"] for i, r in found.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None, None: 2}
    assert found[1]["payload_digest"] == hashlib.sha1(html.encode()).hexdigest() and found[1]["payload_bytes"] == len(html)
    records = [archives.build_record(i, None, _text(random.Random(i), 90).encode(), None) for i in range(300)]
    archive = b"".join(archives.archive_frames(iter(records)))
    assert archive[:4] == bytes.fromhex("5d2a4d18") and list(archives.read_frames(archive)) == records
    with pytest.raises(Exception):
        list(archives.read_frames(archive[:-3]))
    with pytest.raises(archives.ArchiveError):
        archives.parse_record(records[0].replace(b"Content-Length: ", b"Content-Length: 1", 1))


def test_fingerprints(spark, docs):
    found = fingerprints.compare_with_neighbours(docs).collect()
    assert len(found) == docs.count()
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[0]["fingerprint"] == by_id[12]["fingerprint"] and by_id[12]["near_next"] == 1
    near = {r["fingerprint"]: r["n_within_radius"] for r in fingerprints.count_within_radius(
        spark.createDataFrame(found), spark.createDataFrame(found), 6).collect()}
    for r in found:
        bits = int(r["fingerprint"], 16)
        assert near[r["fingerprint"]] == sum((bits ^ int(o["fingerprint"], 16)).bit_count() <= 6 for o in found)


def test_near_copies_count_as_near(spark, tmp_path):
    rng = random.Random(11)
    texts = [_text(rng, 200) for _ in range(40)]
    for text in texts[:20]:
        words = text.split()
        for at in (30, 90, 150):
            words[at] = "changed"
        texts.append(" ".join(words))
    rows = [(20 * i, text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"] // 20: r["n_within_radius"] for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    assert found == {i: 1 if 20 <= i < 40 else 2 for i in range(60)}


@pytest.mark.parametrize("radius, flips", [(0, 1), (1, 2), (3, 1), (16, 2), (17, 1), (24, 2)])
def test_search_within_a_radius_is_exact(spark, monkeypatch, radius, flips):
    monkeypatch.setattr(fingerprints, "KEY_MEMBERS", 50)
    rng = random.Random(radius)
    base = [rng.getrandbits(128) for _ in range(6)]
    values = [rng.choice(base) ^ sum(1 << i for i in rng.sample(range(128), rng.randint(0, radius + 2))) for _ in range(400)]
    table = spark.createDataFrame([(f"{v:032x}",) for v in values] + [(None,)], "fingerprint string")
    found = fingerprints.count_within_radius(table, table.limit(60), radius, flips).collect()
    assert len(found) == len(set(values[:60]))
    for r in found:
        assert r["n_within_radius"] == sum((int(r["fingerprint"], 16) ^ v).bit_count() <= radius for v in values)


def test_identity_terms_do_not_count_as_toxic(spark):
    rng = random.Random(3)
    rows = [(i, _text(rng, 12) + (" idiot muslims" if i % 2 else " christians" if i % 4 else ""), "en", "") for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = toxicity.train(docs, spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int"))
    tests = spark.createDataFrame([(1, "we met muslims today", "", ""), (2, "what an idiot", "", ""), (3, None, "", "")], SCHEMA)
    assert {r["doc_id"]: r["predicted"] for r in toxicity.score(tests, weights).collect()} == {1: 0, 2: 1, 3: 0}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for found in (near_duplicates.find_near_duplicates(empty), substrings.remove_repeats(empty), mixing.plan_mix(empty),
                  fingerprints.compare_with_neighbours(empty), licenses.find_licenses(empty)):
        assert found.count() == 0


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, repeated rows, a very long text, and columns that bear the operators' own names."""
    rng = random.Random(9)
    long = _text(rng, 150_000)
    rows = [(1, _text(rng, 90), "en", "a"), (2, long, "en", "a"), (3, None, None, None), (4, "", "en", "b"), (None, "x y", "en", "a")]
    names = ["kept", "_words", "copies", "data", "spans", "size", "n_words", "labels", "n_tokens", "stratum", "place", "tag"]
    table = spark.createDataFrame([*rows, rows[0], rows[2]], SCHEMA)
    return table.select("*", *[F.lit(f"own {name}").alias(name) for name in names])


def test_clashing_names_and_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    results = {
        "quality": (quality.judge_quality(odd_docs, labels), {"kept", "n_words"}),
        "mix": (mixing.plan_mix(odd_docs, keep=True), {"copies"}),
        "repeats": (substrings.remove_repeats(odd_docs), {"kept"}),
        "licenses": (licenses.find_licenses(odd_docs), {"labels", "n_words"}),
    }
    for name, (found, replaced) in results.items():
        assert len(found.columns) == len(set(found.columns)), name
        rows = found.collect()
        assert len(rows) == odd_docs.count(), name
        for column in {"_words", "copies", "data", "spans", "size", "stratum", "place", "tag"} - replaced:
            assert {r[column] for r in rows} == {f"own {column}"}, (name, column)


def test_cuts_keep_characters_whole():
    data = "ab\ufffdé日z".encode()
    assert substrings.cut_spans(data, [(6, 2)], whole_chars=True) == ("ab\ufffdz".encode(), 1)
    assert substrings.cut_spans(data, [(6, 2)])[0] == data[:6] + data[8:]


def test_pipeline_runs_all_stages(spark, tmp_path):
    _tokenizer("byte_bpe_multi_50k.tiktoken")
    rng = random.Random(12)
    passage = "This passage \ufffd of more than fifty bytes stands in several documents. "
    texts = [_text(rng, 120) for _ in range(12)]
    texts += [texts[0], texts[1] + " end", passage + _text(rng, 80), _text(rng, 80) + passage, "too short", None]
    docs = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    for name, rows, schema in (("documents", docs, SCHEMA + ", n_chars long"),
                               ("labels", [(0, 1, 0)], "doc_id long, quality int, toxic int")):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == (SCHEMA.replace(" long", "").replace(" string", "") + ", n_chars").split(", ")
        left.append({r["doc_id"]: r["text"] for r in kept.collect()})
    assert set(left[0]) == set(range(16)) and set(left[1]) == set(range(16)) - {12, 13}
    assert left[2][14] == texts[14] and passage[:50] not in left[2][15] and len(left[2][15]) > 300
    ids = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert ids and {r["doc_id"] for r in ids} <= set(left[2])
    empty = tmp_path / "empty"
    for name in ("documents", "labels"):
        spark.read.parquet(str(tmp_path / f"{name}.parquet")).limit(0).write.parquet(str(empty / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
