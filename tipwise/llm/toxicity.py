"""Toxicity classifier that is fair to group mentions by counterfactual regularisation.

Every labelled text with identity terms gets a twin in which each term is swapped for another of its group. The fit
penalises any change of score between the two, so that a mention of a group does not by itself count as toxic even
if it often stands in toxic texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

WORDS = re.compile(r"[^\W\d_]+")
#: Terms that name groups of people; each is swapped for the next one of its line.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["gay", "straight", "lesbian", "bisexual"], ["transgender", "cisgender"],
    ["black", "white", "asian", "latino"], ["africans", "europeans", "asians", "americans"],
    ["immigrants", "refugees", "natives"], ["disabled", "deaf", "blind"],
    ["mujeres", "hombres"], ["musulmanes", "cristianos", "judíos"], ["femmes", "hommes"],
    ["musulmans", "chrétiens", "juifs"], ["frauen", "männer"], ["muslime", "christen", "juden"],
]
SWAPS = {term: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS for i, term in enumerate(terms)}
#: A word counts as itself and by its beginnings of these lengths, which inflected forms share.
STEMS = range(3, 8)
#: Labelled texts that the fit uses at most, of each class; those with the smallest hash of their id.
MOST_PER_CLASS = 4000
FEATURES = 1000
#: Least chi-squared value of a feature, far above what chance gives among millions of candidates.
LEAST_CHI2 = 30.0
REMEMBERED_WORDS = 1_000_000


def features_of(word: str) -> list[str]:
    return [f"{word}$", *(word[:n] for n in STEMS if n <= len(word))]


def text_features(text: str | None, swap: bool = False) -> set[str]:
    """Distinct features of a text, or of its twin with identity terms swapped."""
    words = set(WORDS.findall(text.lower())) if text else set()
    return {feature for word in words for feature in features_of(SWAPS.get(word, word) if swap else word)}


def fit_weights(rows: np.ndarray, twins: np.ndarray, labels: np.ndarray, ridge: float = 0.05,
                fairness: float = 100.0, steps: int = 25) -> np.ndarray:
    """Logistic regression by Newton steps, with ``fairness`` times the squared score change to the twin added.

    The last weight is the intercept, which is not held down.
    """
    x = np.hstack([rows, np.ones((len(rows), 1))])
    change = np.hstack([rows - twins, np.zeros((len(rows), 1))])
    change = change[np.any(change, axis=1)]
    held = ridge * np.eye(x.shape[1])
    held[-1, -1] = 1e-3
    held += fairness * change.T @ change
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + held, x.T @ (labels - p) - held @ weights)
        # Long steps are shortened, so that the fit cannot run away on separable texts.
        weights += step * min(1.0, 5 / max(1e-12, float(np.abs(step).max())))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = (Counter(), Counter())
        for text, toxic in zip(batch.column("text"), batch.column("toxic")):
            found[toxic.as_py()].update(text_features(text.as_py()))
        names = list(found[0] | found[1])
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *[
            pa.array([counts[name] for name in names], pa.int64()) for counts in found]], ["feature", "clean", "toxic"])


def train(docs: DataFrame, labels: DataFrame, most_per_class: int = MOST_PER_CLASS) -> dict[str, float]:
    """Weight of each feature, and of ``""`` the intercept.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1, other values are ignored).
    The fit uses up to ``most_per_class`` labelled texts of each class, a bounded sample that every run draws alike.
    Without texts of both classes all weights are 0.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_class) for c in (0, 1)]
    # At most twice most_per_class pairs of numbers.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("text", "toxic")

    totals = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return {"": 0.0}
    every = sum(totals.values())
    toxic, clean = F.col("toxic"), F.col("clean")
    both = toxic + clean
    chi2: Column = (every * F.pow(toxic * totals[0] - clean * totals[1], F.lit(2.0))
                    / (both * (every - both + 1e-9) * float(totals[0] * totals[1])))
    chosen = (sample.mapInArrow(_count_features, "feature string, clean long, toxic long").groupBy("feature")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).withColumn("chi2", chi2)
              .where(F.col("chi2") >= min(LEAST_CHI2, every / 4)).orderBy(F.desc("chi2"), "feature").limit(FEATURES).collect())
    names = [row["feature"] for row in chosen]
    place = {name: i for i, name in enumerate(names)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *[
                pa.array([[place[f] for f in text_features(text, swap) if f in place] for text in texts],
                         pa.list_(pa.int32())) for swap in (False, True)]], ["toxic", "own", "twin"])

    rows = sample.mapInArrow(encode, "toxic int, own array<int>, twin array<int>").collect()
    matrices = []
    for column in ("own", "twin"):
        matrix = np.zeros((len(rows), len(names)))
        for i, row in enumerate(rows):
            matrix[i, row[column]] = 1
        matrices.append(matrix)
    weights = fit_weights(*matrices, np.array([row["toxic"] for row in rows], float))
    return dict(zip([*names, ""], weights.tolist()))


class _WordFeatures(dict):
    """Features of each word that have a weight; most words have none."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = tuple(f for f in features_of(word) if f in self.weights)
        return found


def score(docs: DataFrame, weights: dict[str, float], threshold: float = 0.7, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts score by the intercept alone. Every row is kept, repeated ones included; other columns pass
    through, except that columns of the two result names are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "score", "predicted")]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).alias("score"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordFeatures(weights)
        for batch in batches:
            scores = []
            for value in batch.column(len(kept)):
                found = set().union(*map(known.__getitem__, set(WORDS.findall((value.as_py() or "").lower()))))
                total = weights[""] + math.fsum(weights[f] for f in found)
                scores.append(1 / (1 + math.exp(-max(-700.0, min(700.0, total)))))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(scores, pa.float64())], [*kept, "score"])

    schema = source.withColumn("score", F.lit(None).cast("double")).schema
    return source.mapInArrow(judge, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning, so that it can test the scores."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    weights = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return score(docs, weights).select("doc_id", held_out.alias("held_out"), "score", "predicted")
