"""Structured Streaming jobs over the order file.

``ingest_orders`` appends each valid order to an orders table exactly once,
whatever the arrival order, repeats or restarts: every micro-batch anti-joins
its orders against the table (partitioned by order day, so only the days in
the batch are read) before appending. A re-run batch finds its own rows
already written and appends nothing.

``hourly_share_stream`` keeps hourly counts and tipped orders under a
watermark wide enough for rows that arrive days late, drops repeats inside
the watermark, and records every updated hour in an append-only changelog;
the latest version of each hour is the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipwise.functions import calendar as cal
from tipwise.plans.tables import Inputs
from tipwise.session import new_run_dir, path_exists
from tipwise.sources import schemas
from tipwise.sources.inputs import input_path


def file_glob(path: str) -> str:
    """A glob matching exactly one file, so a single file can feed a file stream source."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}"


def event_time(ts) -> F.Column:
    """Wall-clock NTZ time as a TIMESTAMP instant (UTC reading), for watermarks."""
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(ts)))


def order_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order rows as a stream with the declared schema, files taken in name order."""
    reader = spark.readStream.schema(schemas.ORDERS).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _written_rows(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Order rows written so far with one column more; none if a run stopped before its first data file."""
    return spark.read.schema(f"order_id bigint, user_id bigint, order_date timestamp_ntz, {column}").parquet(path)


def _ingest_batch(spark: SparkSession, table: str, rejected: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ok = F.col("user_id").isNotNull() & F.col("order_date").isNotNull()
        fresh = batch.filter(ok).dropDuplicates(["order_id"]).withColumn("order_day", F.to_date("order_date"))
        if path_exists(spark, table):
            # Repeats are exact copies, so only the batch's own days can hold them: read just those partitions.
            days = [r[0] for r in fresh.select("order_day").distinct().collect()]
            seen = _written_rows(spark, table, "order_day date").filter(F.col("order_day").isin(days)).select("order_day", "order_id")
            fresh = fresh.join(seen, ["order_day", "order_id"], "left_anti")
        fresh.write.mode("append").partitionBy("order_day").parquet(table)
        bad = batch.filter(~ok).distinct()
        if path_exists(spark, rejected):
            bad = bad.subtract(_written_rows(spark, rejected, "reason string").select(*batch.columns))
        reason = F.when(F.col("user_id").isNull() & F.col("order_date").isNull(), "null user_id and order_date") \
            .when(F.col("user_id").isNull(), "null user_id").otherwise("null order_date")
        bad.withColumn("reason", reason).write.mode("append").parquet(rejected)
        batch.unpersist()
    return handle


def ingest_orders(spark: SparkSession, source: str, target: str, max_files_per_trigger: int | None = None) -> str:
    """Run the ingest stream until all available input is processed; returns the orders table path.

    ``target`` holds ``orders/`` (partitioned by order_day), ``rejected/`` and
    ``_checkpoint/``; running again with the same target resumes where the
    last run stopped.
    """
    table, rejected = f"{target}/orders", f"{target}/rejected"
    query = (order_stream(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(_ingest_batch(spark, table, rejected))
             .option("checkpointLocation", f"{target}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return _written_rows(spark, table, "order_day date").select("order_id", "user_id", "order_date")


def order_stream_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream the order file into an orders table once per order; returns the table's contents."""
    target = target or new_run_dir(spark, "order-ingest")
    table = ingest_orders(spark, file_glob(input_path(data_dir, "basket_orders")), target)
    return read_ingested(spark, table)


def _changelog_batch(table: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(table)
    return handle


def hourly_share_stream(spark: SparkSession, source: str, labels: DataFrame, target: str,
                        lateness: str = "4 days", max_files_per_trigger: int | None = None) -> str:
    """Run the hourly aggregation stream to the end of the available input; returns the changelog path.

    Rows up to ``lateness`` behind the newest order time still count; repeats
    of an order inside that horizon count once. Unlabelled orders count as
    not tipped.
    """
    orders = (order_stream(spark, source, max_files_per_trigger)
              .filter(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
              .withColumn("event_time", event_time("order_date"))
              .withWatermark("event_time", lateness)
              .dropDuplicatesWithinWatermark(["order_id"]))
    tipped = orders.join(labels.select("order_id", "tip"), "order_id", "left")
    # One state row per hour of the calendar; counts of an hour are updated when late rows arrive.
    out = (tipped.groupBy(cal.hour_start("order_date").alias("hour_start"))
           .agg(F.count(F.lit(1)).alias("num_orders"), F.count_if(F.col("tip")).alias("tipped")))
    table = f"{target}/hourly_changelog"
    query = (out.writeStream.outputMode("update").foreachBatch(_changelog_batch(table))
             .option("checkpointLocation", f"{target}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table


def latest_hourly(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of every hour in the changelog."""
    log = spark.read.parquet(table)
    latest = log.groupBy("hour_start").agg(F.max_by(F.struct("num_orders", "tipped"), "batch_id").alias("v"))
    return latest.select("hour_start", F.col("v.num_orders").cast("bigint").alias("num_orders"),
                         (F.col("v.tipped") / F.col("v.num_orders")).alias("tip_share"))


def hourly_tip_share_stream(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Hourly orders and tipped share from the order stream, late rows and repeats included once."""
    target = target or new_run_dir(spark, "hourly-stream")
    labels = Inputs(spark, data_dir).labels
    table = hourly_share_stream(spark, file_glob(input_path(data_dir, "basket_orders")), labels, target)
    return latest_hourly(spark, table)
