"""Quality rules whose cutoffs are certified on labelled documents.

Fixed base rules reject documents that are too short or mostly repeat themselves. Further rules compare a share or
mean with a cutoff. Their cutoffs form one path of steps, from lenient to strict, and each stratum (language) goes as
far along it as labelled good documents prove that all rules of a step together reject at most ``max_risk`` of the
good ones. The proof is an exact binomial test per step. Steps are tested in order, up to the first that fails, which
needs no correction among them; across strata the error level is shared out equally (Bonferroni). About 440 good
documents can certify a step; a stratum with fewer rejects nothing more.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tipwise.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Cutoffs of each rule at each step, from lenient to strict; a document is rejected above the cutoff.
CUTOFFS = {
    "symbol_share": (0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.12, 0.1, 0.08, 0.06, 0.05, 0.04),
    "dup_line_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1),
    "repeat_share": (0.48, 0.46, 0.44, 0.42, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05),
    "mean_word_chars": (40.0, 30.0, 25.0, 20.0, 18.0, 16.0, 15.0, 14.0, 13.0, 12.0, 11.0, 10.0),
}
STEPS = len(CUTOFFS["symbol_share"])
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Terms of a binomial tail summed one by one; the rest, which shrinks ever faster, counts at its upper bound.
TAIL_TERMS = 100_000


def _repeat_words(words: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words that lie in a three-word run found at least twice in ``_words``.

    Each run's hash gets its position in its lowest bits; after sorting, equal runs are neighbours, and neighbours
    count as equal when their whole hashes are. Every step is a column of its own, as a lambda would compute an
    expression again for each element.
    """
    # The last two runs are one and two words long and equal no other.
    runs = F.transform("_words", lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)))
    unit = F.coalesce(F.pow(2.0, F.ceil(F.log2(F.size("_words") + 1.0))).cast("long"), F.lit(1))
    words = words.withColumns({"_runs": runs, "_unit": unit})
    packed = F.sort_array(F.transform(
        "_runs", lambda run, i: run.bitwiseAND(-F.col("_unit")).bitwiseOR(i.cast("long"))))
    words = words.withColumn("_packed", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), packed)
                             .otherwise(F.array().cast("array<bigint>")))

    def place(entry: Column) -> Column:
        return entry.bitwiseAND(F.col("_unit") - 1)

    def same(a: Column, b: Column) -> Column:
        return F.coalesce((a.bitwiseAND(-F.col("_unit")) == b.bitwiseAND(-F.col("_unit")))
                          & (F.get("_runs", place(a).cast("int")) == F.get("_runs", place(b).cast("int"))), F.lit(False))

    repeated = F.filter("_packed", lambda x, k: same(x, F.get("_packed", k - 1)) | same(x, F.get("_packed", k + 1)))
    words = words.withColumn("_starts", F.sort_array(F.transform(repeated, place)))
    new_words = F.transform("_starts", lambda at, k: F.least(
        F.lit(3).cast("long"), F.coalesce(F.get("_starts", k + 1) - at, F.lit(3).cast("long"))))
    return words.withColumn("n_repeat_words", F.aggregate(new_words, F.lit(0).cast("long"), lambda total, n: total + n))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus the five counts and the four shares and means that the rules use; null texts count as empty."""
    # The table's own columns travel in one, so that their names meet no others on the way.
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in (*MEASURES, *CUTOFFS)]).alias("_rest")
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD))
    words = docs.select(rest, F.regexp_extract_all(body, F.lit(WORD), F.lit(0)).alias("_words"),
                        lines.alias("_lines"), F.regexp_count(body, F.lit(SYMBOL)).cast("long").alias("n_symbols"))
    counts = _repeat_words(words).select(
        "_rest", "n_symbols", "n_repeat_words", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").alias("_n_lines"))
    some = F.greatest("n_words", F.lit(1))
    return counts.select(
        "_rest.*", *MEASURES, (F.col("n_symbols") / F.greatest("word_chars", F.lit(1))).alias("symbol_share"),
        (F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1))).alias("dup_line_share"),
        (F.col("n_repeat_words") / some).alias("repeat_share"), (F.col("word_chars") / some).alias("mean_word_chars"))


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _log_factorial(n: Column) -> Column:
    """Stirling's series, eight steps up, where it is exact to double precision."""
    x = n + 9.0
    y = 1 / (x * x)
    rest = (1 / 12 - y * (1 / 360 - y * (1 / 1260 - y / 1680))) / x
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + rest
    return series - sum((F.log(n + float(i)) for i in range(1, 9)), F.lit(0.0))


def binomial_tail(hits: Column, trials: Column, rate: float) -> Column:
    """Probability of at most ``hits`` in ``trials`` at the given rate; 1 where hits reach their expected number."""
    k, n = hits.cast("double"), trials.cast("double")
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                + k * math.log(rate) + (n - k) * math.log1p(-rate))

    def step(state: Column, i: Column) -> Column:
        term = state["term"] * (k - i + 1) / (n - k + i) * ((1 - rate) / rate)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    steps = F.when(hits > 0, F.sequence(F.lit(1), F.least(hits, F.lit(TAIL_TERMS)).cast("int"))).otherwise(
        F.array().cast("array<int>"))
    shrinks = (k - TAIL_TERMS) / (n - k + TAIL_TERMS + 1) * ((1 - rate) / rate)
    total = F.aggregate(steps, F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")), step, lambda state: (
        state["total"] + F.when(k > TAIL_TERMS, state["term"] * shrinks / (1 - shrinks)).otherwise(0.0)))
    return F.when(k >= n * rate, 1.0).otherwise(F.least(top * total, F.lit(1.0)))


def rejected_at(step: int) -> Column:
    """Whether any rule rejects a measured document at a step of the path."""
    return F.greatest(*[(F.col(rule) > cutoffs[step]).cast("int") for rule, cutoffs in CUTOFFS.items()]) == 1


def certified_cutoffs(good: DataFrame, stratum: str, max_risk: float, error: float) -> DataFrame:
    """One row per stratum with a certified step: the stratum and the cutoff of each rule at its last such step.

    ``good`` holds the measures of labelled good documents.
    """
    counted = good.groupBy(F.col(f"`{stratum}`").alias("stratum")).agg(
        F.count("*").alias("n"), F.array(*[F.count_if(rejected_at(i)) for i in range(STEPS)]).alias("hits"))
    path = new_run_dir(good.sparkSession, "cutoff-counts")
    counted.write.parquet(path)
    counted = good.sparkSession.read.parquet(path)
    level = error / max(1, counted.count())
    tested = counted.select("stratum", "n", F.posexplode("hits").alias("step", "hits"))
    failed = F.when(binomial_tail(F.col("hits"), F.col("n"), max_risk) > level, F.col("step"))
    held = tested.groupBy("stratum").agg(F.coalesce(F.min(failed), F.lit(STEPS)).alias("held")).where("held > 0")
    return held.select("stratum", *[F.get(F.array(*map(F.lit, cutoffs)), F.col("held") - 1).alias(f"most_{rule}")
                                    for rule, cutoffs in CUTOFFS.items()])


def judge_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  stratum: str = "lang", max_risk: float = 0.01, error: float = 0.05,
                  keep_text: bool = True) -> DataFrame:
    """``docs`` plus the measures, ``base_failed`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good); a document counts as good if any of its rows says so. Every
    row is kept, repeated ones included. Documents of a null or unlabelled stratum, and null ids, are judged by the
    base rules and whatever cutoffs their stratum has. Columns of the result names are replaced. The measured rows
    are written once to the scratch folder, without the text if ``keep_text`` is off.
    """
    spark = docs.sparkSession
    measured = measure(docs.drop("base_failed", "kept"), text)
    measured = measured if keep_text else measured.drop(text)
    path = new_run_dir(spark, "measured-quality")
    measured.write.parquet(path)
    measured = spark.read.parquet(path).withColumn("base_failed", base_failed())

    good = labels.where(F.col("quality") == 1).select(F.col("doc_id").alias("_good_id"))
    judged = measured.where(~F.col("base_failed")).select(doc_id, stratum, *CUTOFFS)
    cutoffs = certified_cutoffs(judged.join(good, judged[doc_id] == good["_good_id"], "left_semi"),
                                stratum, max_risk, error)
    # Written, so that its size is known when the join is planned: at most one row per several hundred labels.
    path = new_run_dir(spark, "cutoffs")
    cutoffs.write.parquet(path)
    cutoffs = spark.read.parquet(path)
    rejected = F.lit(False)
    for rule in CUTOFFS:
        rejected = rejected | F.coalesce(F.col(rule) > F.col(f"most_{rule}"), F.lit(False))
    joined = measured.join(cutoffs, measured[stratum].eqNullSafe(cutoffs["stratum"]), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & ~rejected).select(
        *[measured[f"`{c}`"] for c in measured.columns], "kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with cutoffs certified per language."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judge_quality(docs, labels, keep_text=False).select("doc_id", *MEASURES, "base_failed", "kept")
