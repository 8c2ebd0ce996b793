"""Model jobs over a data folder: split, train, evaluate and score; each takes (spark, data_dir)."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipwise.functions import calendar as cal
from tipwise.operators import autocorr, features as feat, history, labels as labels_ops, metrics, models, rates, series
from tipwise.plans.features import stage_line_context, written_features
from tipwise.plans.series_reports import residual_daily_series
from tipwise.plans.tables import Inputs
from tipwise.session import free_shuffle_files, new_run_dir, stage
from tipwise.sources.schemas import FEATURE_COLUMNS

log = logging.getLogger("tipwise.models")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the labelled valid orders by a hash of order_id."""
    return models.holdout_split(Inputs(spark, data_dir).labels.select("order_id"))


class ForestRun(NamedTuple):
    model: PipelineModel
    features: DataFrame
    report: DataFrame


def materialise(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Write to a fresh folder under the shared scratch root and read it back (cuts lineage)."""
    path = new_run_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_forest(spark: SparkSession, data_dir: str, features: DataFrame | None = None, **forest_args) -> ForestRun:
    """Train the forest on the training side of the holdout split and score the test side."""
    feats = features if features is not None else written_features(spark, data_dir)
    frame = models.as_training_frame(feats.filter(F.col("tip").isNotNull()), FEATURE_COLUMNS)
    split = models.holdout_split(frame)
    train = split.filter(~F.col("is_test"))
    test = split.filter(F.col("is_test"))
    model = models.train_forest(train, FEATURE_COLUMNS, **forest_args)
    scored = models.predicted_labels(model, test).join(test.select("order_id", "label"), "order_id")
    report = metrics.classification_report(scored.select((F.col("label") == 1.0).alias("actual"),
                                                         F.col("tip").alias("predicted")))
    return ForestRun(model, feats, report)


def forest_train(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Holdout accuracy and per-class precision, recall, F1 and support of the 100-tree forest.

    The trained model is saved in ``model_dir`` (default: a fresh scratch
    folder), from which ``forest_predict`` can score orders later.
    """
    run = run_forest(spark, data_dir)
    model_dir = model_dir or new_run_dir(spark, "forest")
    run.model.save(model_dir)
    log.info("forest saved in %s", model_dir)
    return run.report


def forest_predict(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predicted tip of every unlabelled valid order, by the forest saved in ``model_dir``.

    Without a saved forest one is trained first, exactly as ``forest_train`` does.
    """
    if model_dir:
        model, features = PipelineModel.load(model_dir), written_features(spark, data_dir)
    else:
        model, features, _ = run_forest(spark, data_dir)
    unlabelled = models.as_training_frame(features.filter(F.col("tip").isNull()), FEATURE_COLUMNS)
    return models.predicted_labels(model, unlabelled).select("order_id", "tip")


#: What the backtest knows of an order: its own basket and time, and what had happened before it.
KNOWN_AT_ORDER = [
    "order_has_alcohol", "order_product_count", "order_unique_dept_count", "order_unique_aisle_count",
    "order_unique_dept_ratio", "order_unique_aisle_ratio", "order_placed_hour", "order_placed_dow", "order_is_weekend",
    "order_placed_season_sin", "order_placed_season_cos", "order_dept_tip_rate_strict", "earlier_orders",
    "earlier_products", "earlier_unique_products", "earlier_alcohol_lines", "earlier_tip_share", "hours_since_last",
    "last_tip_share", "rebought_share",
]
#: Training rows per task of the backtest's forests: few until there are ``BUSY_TASKS`` tasks, then up to ``MOST_ROWS``.
ROWS_PER_TASK, BUSY_TASKS, MOST_ROWS = 5_000, 48, 200_000


def known_at_order(t: Inputs) -> DataFrame:
    """Every labelled order with its label and ``KNOWN_AT_ORDER``, -1 standing for what there is not."""
    baskets = stage_line_context(t)
    lines = feat.unnest_lines(baskets)
    # The parts that shuffle lines are written one at a time, so that their shuffle files do not add up.
    parts = [
        feat.order_basket_stats(t.orders, baskets), feat.order_calendar_features(t.orders),
        stage(t.spark, "strict-rate", lambda: feat.order_dept_tip_rate_strict(lines)),
        stage(t.spark, "customer-history", lambda: history.history_at_order(
            t.orders, lines, t.labels, with_last_moment=True).drop("user_id")),
    ]
    joined = t.labelled.select("order_id", "order_date", F.col("tip").cast("double").alias("label"))
    for part in parts:
        joined = joined.join(part, "order_id", "left")
    return joined.select("order_id", "order_date", "label", *[
        F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in KNOWN_AT_ORDER])


def training_tasks(n_train: int) -> int:
    """Tasks for a forest's training rows.

    Each task writes a histogram of every tree node, however few rows it has, so more tasks than keep the cluster busy
    only add to the disk that training takes.
    """
    return max(min(1 + n_train // ROWS_PER_TASK, BUSY_TASKS), -(-n_train // MOST_ROWS))


def backtest_predictions(spark: SparkSession, data_dir: str, n_trees: int = 100, max_depth: int = 7) -> DataFrame | None:
    """Each labelled order predicted by a forest trained on all earlier quarters; None if no quarter can be.

    Columns: quarter_start, n_train, majority (the commoner training label, false on a tie), order_id, actual,
    predicted, score. Neither features nor forests see an order of the same time or later. The training rows are
    dealt to tasks by order_id alone, into a number of parts that only they decide, so that later orders do not even
    move the random draws.
    """
    t = Inputs(spark, data_dir)
    known = stage(spark, "known-at-order", lambda: known_at_order(t).withColumn(
        "quarter_start", cal.period_start("order_date", "Q")), t.lines_in)
    quarters = known.groupBy("quarter_start").agg(F.count("*").alias("n"), F.sum("label").alias("tipped")).orderBy(
        "quarter_start").collect()
    root, written, n_train, n_tipped = new_run_dir(spark, "backtest"), [], 0, 0
    for quarter in quarters:
        if 0 < n_tipped < n_train:
            predictions = _quarter_predictions(known, quarter["quarter_start"], n_train, 2 * n_tipped > n_train, n_trees, max_depth)
            written.append(f"{root}/{len(written)}")
            predictions.write.parquet(written[-1])
            del predictions
            free_shuffle_files(spark)
        n_train, n_tipped = n_train + quarter["n"], n_tipped + quarter["tipped"]
    return spark.read.parquet(*written) if written else None


def _quarter_predictions(known: DataFrame, quarter_start: datetime, n_train: int, majority: bool, n_trees: int,
                         max_depth: int) -> DataFrame:
    """The orders of one quarter, predicted by a forest trained on the ``n_train`` orders of earlier ones."""
    start = F.lit(quarter_start).cast("timestamp_ntz")
    train = (known.where(F.col("quarter_start") < start)
             .repartition(training_tasks(n_train), "order_id").sortWithinPartitions("order_id"))
    model = models.train_forest(train, KNOWN_AT_ORDER, n_trees=n_trees, max_depth=max_depth)
    scored = models.predicted_labels(model, known.where(F.col("quarter_start") == start))
    return (known.select("order_id", "quarter_start", (F.col("label") == 1).alias("actual")).join(scored, "order_id")
            .select("quarter_start", F.lit(n_train).cast("bigint").alias("n_train"), F.lit(majority).alias("majority"),
                    "order_id", "actual", F.col("tip").alias("predicted"), F.col("tip_proba").alias("score")))


def tip_prediction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the forest per calendar quarter, trained on the earlier ones, beside always guessing the majority."""
    predictions = backtest_predictions(spark, data_dir)
    if predictions is None:
        return spark.createDataFrame([], "quarter_start timestamp_ntz, n_train bigint, n_test bigint, "
                                         "majority_accuracy double, accuracy double, auc double")
    scores = predictions.groupBy("quarter_start", "n_train").agg(
        F.count("*").alias("n_test"),
        F.avg((F.col("actual") == F.col("majority")).cast("double")).alias("majority_accuracy"),
        F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"))
    return scores.join(metrics.roc_auc_by(predictions, ["quarter_start"]), "quarter_start").select(
        "quarter_start", "n_train", "n_test", "majority_accuracy", "accuracy", "auc")


def _ar_order(t: Inputs) -> int:
    seq = autocorr.label_sequence(t.labelled)
    pacf = autocorr.partial_autocorrelation(autocorr.lag_products(seq, 30))
    return int(pacf.agg(F.max("ar_order")).first()[0])


def _fit_report(frame: DataFrame, feature_cols: list[str], n_lags: int) -> DataFrame | None:
    """(n_lags, n_rows, accuracy, auc) of an in-sample logistic fit; None with one class."""
    stats = frame.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("label").alias("k")).first()
    if stats["n"] == 0 or stats["k"] < 2:
        return None
    model = models.logistic_model(frame, feature_cols, stats["n"])
    scored = materialise(models.in_sample_scores(model, frame), frame.sparkSession, "in-sample-scores")
    acc = scored.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"))
    auc = metrics.roc_auc(scored)
    return acc.select(F.lit(n_lags).cast("int").alias("n_lags"), F.lit(stats["n"]).cast("bigint").alias("n_rows"),
                      "accuracy", auc.select("auc").scalar().alias("auc"))


def _lag_table(spark: SparkSession, t: Inputs, max_lag: int) -> DataFrame:
    """Labelled orders with their previous ``max_lag`` labels as 1/0, written once for all model orders."""
    lags = labels_ops.user_tip_lags(t.labelled, max_lag)
    cols = [F.col(f"tip_{i}").cast("double").alias(f"lag_{i}") for i in range(1, max_lag + 1)]
    return materialise(lags.select("order_date", *cols, F.col("tip").cast("double").alias("label")), spark, "ar-lags")


def _lag_frame(table: DataFrame, p: int, extra=()) -> DataFrame:
    """Rows with all of lags 1..p present."""
    frame = table.select(*[f"lag_{i}" for i in range(1, p + 1)], *extra, "label")
    return frame.na.drop(subset=[f"lag_{i}" for i in range(1, p + 1)])


def ar_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample accuracy and AUC of logistic models on 1, 2 and P previous labels."""
    t = Inputs(spark, data_dir)
    orders = sorted({1, 2, _ar_order(t)})
    table = _lag_table(spark, t, max(orders))
    parts = []
    for p in orders:
        rep = _fit_report(_lag_frame(table, p), [f"lag_{i}" for i in range(1, p + 1)], p)
        if rep is not None:
            parts.append(rep)
    if not parts:
        return spark.createDataFrame([], "n_lags int, n_rows bigint, accuracy double, auc double")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ar_logit_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-P autoregressive model with weekday and hour-of-day indicators."""
    t = Inputs(spark, data_dir)
    p = _ar_order(t)
    indicators = models.calendar_indicators("order_date")
    frame = _lag_frame(_lag_table(spark, t, p), p, extra=indicators)
    cols = [f"lag_{i}" for i in range(1, p + 1)] + [f"wd_{i}" for i in range(7)] + [f"hour_{h}" for h in range(24)]
    rep = _fit_report(frame, cols, p)
    if rep is None:
        return spark.createDataFrame([], "n_lags int, n_rows bigint, accuracy double, auc double")
    return rep


def next_day_classifier(spark: SparkSession, data_dir: str, n_lags: int = 3) -> DataFrame:
    """Test metrics of the next-day model over all days with labelled orders."""
    return next_day_metrics(residual_daily_series(spark, data_dir), n_lags)


def next_day_metrics(residuals: DataFrame, n_lags: int = 3) -> DataFrame:
    """Logistic model of 'next day above the mean' from three lagged residuals; test metrics."""
    frame = series.supervised_frame(residuals, n_lags)
    split = series.chronological_split(frame, 0.8, ts="time_period")
    cols = [f"lag_{i}" for i in range(1, n_lags + 1)]
    data = split.select(*cols, F.col("target").cast("double").alias("label"), "is_train", "time_period")
    train = data.filter(F.col("is_train"))
    n_train = train.count()
    model = models.logistic_model(train, cols, n_train)
    scored = models.in_sample_scores(model, data.filter(~F.col("is_train")))
    a, p = F.col("actual"), F.col("predicted")
    c = scored.agg(F.count_if(a & p).alias("tp"), F.count_if(~a & ~p).alias("tn"),
                   F.count_if(~a & p).alias("fp"), F.count_if(a & ~p).alias("fn"))
    tp, tn, fp, fn = (F.col(x).cast("double") for x in ("tp", "tn", "fp", "fn"))
    prec = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    rec = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0)
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)
    acc = F.when(tp + tn + fp + fn > 0, (tp + tn) / (tp + tn + fp + fn)).otherwise(0.0)
    rows = [F.struct(F.lit(n).alias("metric"), v.alias("value"))
            for n, v in (("accuracy", acc), ("precision", prec), ("recall", rec), ("f1", f1))]
    return c.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


class Imputation(NamedTuple):
    table: DataFrame
    fit_report: DataFrame
    n_lags: int


def impute_labels(spark: SparkSession, data_dir: str) -> Imputation:
    """Fill unlabelled orders from each customer's previous P labels with a logistic model.

    Lags run over all valid orders (NULL when the earlier order is unlabelled
    or absent); the model is fitted on labelled orders with all P lags, and
    unlabelled orders are scored with missing lags set to the mean label.
    """
    t = Inputs(spark, data_dir)
    p = _ar_order(t)
    all_orders = rates.orders_with_labels(t.orders, t.labels, unlabelled_as_false=False)
    lagged = labels_ops.lagged_tip_features(all_orders, p)
    cols = [f"lag_{i}" for i in range(1, p + 1)]
    staged = lagged.select("order_id", "user_id", "order_date", "tip",
                           *[F.col(f"tip_lag{i}").cast("double").alias(f"lag_{i}") for i in range(1, p + 1)])
    staged = materialise(staged, spark, "label-lags")
    train = staged.filter(F.col("tip").isNotNull()).na.drop(subset=cols).withColumn(
        "label", F.col("tip").cast("double"))
    n_train = train.count()
    model = models.logistic_model(train, cols, n_train)
    mean_label = t.labelled.agg(F.avg(F.col("tip").cast("double"))).scalar()
    unl = staged.filter(F.col("tip").isNull()).select(
        "order_id", *[F.coalesce(F.col(c), mean_label).alias(c) for c in cols])
    proba = model.transform(unl).select("order_id", models.vector_to_array("probability")[1].alias("_p"))
    table = (staged.select("order_id", "user_id", "order_date", "tip").join(proba, "order_id", "left")
             .select("order_id", "user_id", "order_date",
                     F.coalesce(F.col("tip"), F.col("_p") >= 0.5).alias("tip"),
                     F.when(F.col("tip").isNull(), F.col("_p")).alias("tip_proba")))
    scored = models.in_sample_scores(model, train)
    fit = scored.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy")).select(
        F.lit(p).alias("n_lags"), F.lit(n_train).cast("bigint").alias("n_rows"), "accuracy",
        metrics.roc_auc(scored).select("auc").scalar().alias("auc"))
    return Imputation(table, fit, p)


def write_imputed_labels(spark: SparkSession, data_dir: str, out_dir: str) -> Imputation:
    """Impute, then write the patched label table and the model's in-sample fit report under ``out_dir``."""
    imp = impute_labels(spark, data_dir)
    imp.table.write.mode("overwrite").parquet(f"{out_dir}/labels")
    imp.fit_report.write.mode("overwrite").parquet(f"{out_dir}/fit_report")
    fit = spark.read.parquet(f"{out_dir}/fit_report").first()
    log.info("label imputation: %d lags, %d rows, in-sample accuracy %.4f, auc %s",
             fit["n_lags"], fit["n_rows"], fit["accuracy"], fit["auc"])
    return Imputation(spark.read.parquet(f"{out_dir}/labels"), spark.read.parquet(f"{out_dir}/fit_report"), imp.n_lags)


def label_imputation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid order with its own label or the imputed one, and the imputed probability.

    The patched table and the fit report are written to a fresh folder under
    the shared scratch root; the returned table is read back from it.
    """
    return write_imputed_labels(spark, data_dir, new_run_dir(spark, "label-imputation")).table
