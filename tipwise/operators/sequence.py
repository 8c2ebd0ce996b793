"""Order-dependent building blocks that stay balanced when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. In
this data one department holds a third of all lines and three business
accounts hold many orders each, so the operators here split the work:

- ``exclusive_running_sums``: running totals in two levels. Totals per
  (key, bucket) are prefix-summed on a small table; rows then only need a
  window inside their (key, bucket) slice.
- ``running_sums``: the same totals over range-partitioned blocks of equal
  size, each of which carries its last key's total on to the next.
- ``running_item_sums``: such totals for rows that hold arrays of items, which
  move as they are.
- ``global_lags`` / ``keyed_lags``: lags over a global order, computed in such
  blocks; the last rows of each block are copied into the next one. Per-key
  lags are global lags masked where the previous row belongs to another key,
  so a hot key spreads over many blocks.
- ``exact_median``: an exact median from value counts and
  two-level prefix sums, without gathering all values in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipwise.session import new_run_dir

#: Column that numbers the blocks of ``range_blocks``.
BLOCK = "_block"


def _window(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def exclusive_running_sums(df: DataFrame, keys: Sequence[str], bucket: str, order_cols: Sequence[str],
                           sum_cols: Sequence[str], suffix: str = "_before") -> DataFrame:
    """Add ``<c><suffix>``: the sum of ``c`` over earlier rows of the same keys.

    "Earlier" is the order (bucket, *order_cols); rows must be unique on
    keys + bucket + order_cols and keys must be non-null. The bucket-level
    table has one row per (keys, bucket), so its window stays small even when
    a single key holds most rows; the row-level window is partitioned by
    (keys, bucket).
    """
    kb = [*keys, bucket]
    totals = df.groupBy(*kb).agg(*[F.sum(c).alias(c) for c in sum_cols])
    outer = _window(keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*kb, *[F.coalesce(F.sum(c).over(outer), F.lit(0)).alias(f"_off_{c}")
                                   for c in sum_cols])
    inner = Window.partitionBy(*kb).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    within = df.select("*", *[F.coalesce(F.sum(c).over(inner), F.lit(0)).alias(f"_in_{c}") for c in sum_cols])
    out = within.join(offsets, kb)
    for c in sum_cols:
        out = out.withColumn(f"{c}{suffix}", F.col(f"_off_{c}") + F.col(f"_in_{c}"))
    return out.drop(*[f"_off_{c}" for c in sum_cols], *[f"_in_{c}" for c in sum_cols])


def range_blocks(df: DataFrame, order_cols: Sequence[str], n_blocks: int | None = None) -> DataFrame:
    """``df`` with ``BLOCK``: contiguous blocks of about equal size in the order of ``order_cols``.

    Written to the scratch folder and read back, so that a row's block stays fixed when a task is run again. Rows
    equal in all of ``order_cols`` share a block.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "blocks")
    n_blocks = n_blocks or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    df.repartitionByRange(n_blocks, *order_cols).withColumn(BLOCK, F.spark_partition_id()).write.parquet(path)
    return spark.read.parquet(path)


def running_sums(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], sum_cols: Sequence[str],
                 suffix: str = "_before", n_blocks: int | None = None) -> DataFrame:
    """Add ``<c><suffix>``: the sum of ``c`` over earlier rows of the same keys, 0 for the first.

    Rows must be unique on keys + order_cols and keys non-null. The rows are dealt into blocks of equal size in this
    order, whatever the keys, so a key or a day that holds most rows spreads over many tasks. Only a block's first
    key can have rows in earlier blocks, and only its last key can have some in later ones; what is carried from
    block to block is therefore one row each.
    """
    blocks = range_blocks(df, [*keys, *order_cols], n_blocks)
    key = F.struct(*keys)
    edges = blocks.groupBy(BLOCK).agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    last = (blocks.join(F.broadcast(edges), BLOCK).where(key == F.col("_last"))
            .groupBy(BLOCK, F.col("_last").alias("_key")).agg(*[F.sum(c).alias(c) for c in sum_cols]))
    first = edges.select(BLOCK, F.col("_first").alias("_key"), *[F.lit(None).cast(last.schema[c].dataType).alias(c) for c in sum_cols],
                         F.lit(True).alias("_receives"))
    earlier = Window.partitionBy("_key").orderBy(BLOCK).rangeBetween(Window.unboundedPreceding, -1)
    carried = (last.withColumn("_receives", F.lit(False)).unionByName(first)
               .select(BLOCK, "_key", "_receives", *[F.sum(c).over(earlier).alias(f"_carried_{c}") for c in sum_cols])
               .where("_receives").drop("_receives"))
    inner = Window.partitionBy(BLOCK, *keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    sums = [(F.coalesce(F.sum(c).over(inner), F.lit(0))
             + F.when(key == F.col("_key"), F.coalesce(f"_carried_{c}", F.lit(0))).otherwise(0)).alias(f"{c}{suffix}")
            for c in sum_cols]
    return blocks.join(F.broadcast(carried), BLOCK).select(*df.columns, *sums)


def running_item_sums(rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], items: str, value: str) -> DataFrame:
    """For rows with an array of items: per row and distinct item how often it stands there, and what came before.

    Columns: ``keys``, ``order_cols``, ``item``, ``value``, ``n``, and ``n_before`` and ``value_before``: the number of
    equal items in earlier rows of the same keys, and the sum of ``value`` over them. Rows must be unique on keys +
    order_cols, and these non-null. The arrays stay whole until the rows lie in blocks of equal size, so a row moves
    once for all its items. Blocks hand on sums per item only for keys that continue from one to the next.
    """
    blocks = range_blocks(rows.select(*keys, *order_cols, items, value), [*keys, *order_cols],
                          4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    edge_rows = blocks
    if keys:
        key = F.struct(*keys)
        edges = blocks.groupBy(BLOCK).agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
        edge_rows = blocks.join(F.broadcast(edges), BLOCK).where((key == F.col("_first")) | (key == F.col("_last")))
    totals = (edge_rows.select(BLOCK, *keys, F.explode(items).alias("item"), value).groupBy(BLOCK, *keys, "item")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("_sum")))
    earlier = Window.partitionBy(*keys, "item").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = (totals.select(BLOCK, *keys, F.array("item").alias(items), F.sum("n").over(earlier).alias("n"),
                             F.sum("_sum").over(earlier).alias("_sum")).where("n is not null"))
    # What is carried has no order columns, and so stands before the rows of its block.
    entries = (blocks.withColumns({"n": F.lit(1).cast("bigint"), "_sum": F.col(value)})
               .unionByName(carried, allowMissingColumns=True).repartition(BLOCK))
    per_item = (entries.select(BLOCK, *keys, *order_cols, F.explode(items).alias("item"), value, "n", "_sum")
                .groupBy(BLOCK, *keys, "item", *order_cols)
                .agg(F.max(value).alias(value), F.sum("n").alias("n"), F.sum("_sum").alias("_sum")))
    before = Window.partitionBy(BLOCK, *keys, "item").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (per_item.select(*keys, *order_cols, "item", value, "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
                            F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias(f"{value}_before"))
            .where(F.col(order_cols[0]).isNotNull()))


def _handed_on(sizes: dict[int, int], max_lag: int) -> list[tuple[int, int, int]]:
    """(from, to, n): each block needs the last ``max_lag`` rows before it, here the last n of an earlier block."""
    blocks = sorted(sizes)
    handed = []
    for i, to in enumerate(blocks):
        missing = max_lag
        for source in reversed(blocks[:i]):
            if missing <= 0:
                break
            handed.append((source, to, missing))
            missing -= sizes[source]
    return handed


def global_lags(df: DataFrame, order_cols: Sequence[str], value_cols: Sequence[str], max_lag: int,
                n_blocks: int | None = None) -> DataFrame:
    """Add ``<v>_lag<i>`` (i = 1..max_lag): ``v`` of the i-th previous row in the global order.

    Rows must be unique on ``order_cols``. They are dealt into contiguous blocks of equal size. The last ``max_lag``
    rows before a block are copied into it as marked rows, which the lags see and the result leaves out.
    """
    blocks = range_blocks(df, order_cols, n_blocks)
    sizes = {row[BLOCK]: row["count"] for row in blocks.groupBy(BLOCK).count().collect()}
    from_end = Window.partitionBy(BLOCK).orderBy(*[F.col(c).desc() for c in order_cols])
    handed = df.sparkSession.createDataFrame(_handed_on(sizes, max_lag), f"{BLOCK} int, _to int, _n int")
    ends = (blocks.select(BLOCK, *order_cols, *[c for c in value_cols if c not in order_cols],
                          F.row_number().over(from_end).alias("_from_end")).where(F.col("_from_end") <= max_lag))
    copies = (ends.join(F.broadcast(handed), BLOCK).where("_from_end <= _n")
              .drop(BLOCK, "_from_end", "_n").withColumnRenamed("_to", BLOCK).withColumn("_copy", F.lit(True)))
    w = Window.partitionBy(BLOCK).orderBy(*order_cols)
    lags = [F.lag(v, i).over(w).alias(f"{v}_lag{i}") for v in value_cols for i in range(1, max_lag + 1)]
    return (blocks.withColumn("_copy", F.lit(False)).unionByName(copies, allowMissingColumns=True)
            .select(*df.columns, "_copy", *lags).where("not _copy").drop("_copy"))


def keyed_lags(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value_cols: Sequence[str],
               max_lag: int, n_blocks: int | None = None) -> DataFrame:
    """Add ``<v>_lag<i>``: ``v`` of the i-th previous row of the same keys.

    Same as ``Window.partitionBy(keys).orderBy(order_cols)`` with ``lag``, but
    computed as a global lag over (keys, order_cols) and masked where the
    earlier row belongs to another key, so a key with most of the rows is
    still split over many tasks.
    """
    key_tmp = [f"_k{j}" for j in range(len(keys))]
    staged = df.select("*", *[F.col(k).alias(t) for k, t in zip(keys, key_tmp)])
    lagged = global_lags(staged, [*keys, *order_cols], [*value_cols, *key_tmp], max_lag, n_blocks)
    cols = []
    for v in value_cols:
        for i in range(1, max_lag + 1):
            same = F.lit(True)
            for t in key_tmp:
                same = same & F.col(f"{t}_lag{i}").eqNullSafe(F.col(t))
            cols.append(F.when(same, F.col(f"{v}_lag{i}")).alias(f"{v}_lag{i}"))
    return lagged.select(*df.columns, *cols)


def exact_median(values: DataFrame, value_col: str, bucket_width: float = 1.0) -> DataFrame:
    """Exact median of ``value_col`` (NULLs ignored) as one row: ``median``, ``n``.

    Values are counted per distinct value (a partial aggregate), ranks are
    prefix sums in two levels over buckets of ``bucket_width``, and only the
    one or two middle values are kept. ``median`` is the mean of the two
    middle values when n is even, NULL when n is 0.
    """
    vals = values.select(F.col(value_col).alias("_v")).filter(F.col("_v").isNotNull())
    counts = vals.groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)))
    ranked = exclusive_running_sums(counts, [], "_b", ["_v"], ["_c"])
    n = counts.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("n"))
    n_all = n.scalar()
    lo = F.floor((n_all - 1) / 2)
    hi = F.floor(n_all / 2)
    end = F.col("_c_before") + F.col("_c")
    at_lo = (F.col("_c_before") <= lo) & (lo < end)
    at_hi = (F.col("_c_before") <= hi) & (hi < end)
    # A value holding both middle ranks is weighted twice.
    weight = F.when(at_lo, 1).otherwise(0) + F.when(at_hi, 1).otherwise(0)
    med = (ranked.filter(at_lo | at_hi)
           .agg((F.sum(F.col("_v") * weight) / F.sum(weight)).alias("median")))
    return med.select("median", n_all.alias("n"))
