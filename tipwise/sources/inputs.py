"""Reading and conforming the four inputs.

Every job starts from the conformed inputs defined here:

- valid orders: distinct order rows with both a customer and a timestamp;
- lines: distinct basket lines of valid orders;
- labels: one label per valid order, a later label row correcting an earlier one.

Rows that fail a rule are not dropped silently: each conform step also returns
a rejected-rows DataFrame with a ``reason`` column that a job can write out.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipwise.session import new_run_dir
from tipwise.sources import schemas

#: Columns of a basket line that are its own; the others describe what was bought and repeat from line to line.
LINE_KEYS = ["order_id", "add_to_cart_order"]
#: Column that numbers the entries of the catalogue, and the most entries that every task can hold.
ENTRY, MOST_ENTRIES = "_entry", 1_000_000


class Conformed(NamedTuple):
    valid: DataFrame
    rejected: DataFrame


def input_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a file as it is, with its own column names (CSV as header text)."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        # An unnamed leading index column arrives as `_c0`.
        if "_c0" in raw.columns:
            raw = raw.withColumnRenamed("_c0", "row_index")
        return raw
    raise ValueError(f"unsupported input format: {fmt}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read with a declared schema, binding columns by name, never by position.

    Parquet columns are selected and cast by name; CSV text is parsed with
    ``try_cast`` so bad values become NULL instead of failing the scan.
    Columns the schema does not name are not read.
    """
    raw = read_raw(spark, path, fmt)
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = F.col(field.name)
            if fmt == "csv":
                if isinstance(field.dataType, T.BooleanType):
                    text = F.lower(F.trim(src))
                    cast = (F.when(text.isin("true", "1", "1.0"), F.lit(True))
                            .when(text.isin("false", "0", "0.0"), F.lit(False)))
                elif isinstance(field.dataType, (T.LongType, T.IntegerType)):
                    # Exports of nullable integer columns often write 101267.0.
                    as_double = src.try_cast("double")
                    integral = F.when(as_double == F.floor(as_double), as_double.try_cast(field.dataType))
                    cast = F.coalesce(src.try_cast(field.dataType), integral)
                else:
                    cast = src.try_cast(field.dataType)
            else:
                cast = src.cast(field.dataType)
            cols.append(cast.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_input(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One of the four inputs with its declared schema."""
    return read_declared(spark, input_path(data_dir, name, fmt), schemas.INPUTS[name], fmt)


def order_fault() -> Column:
    """What an order row without a customer or a date lacks."""
    return (F.when(F.col("user_id").isNull() & F.col("order_date").isNull(), F.lit("null user_id and order_date"))
            .when(F.col("user_id").isNull(), F.lit("null user_id"))
            .otherwise(F.lit("null order_date")))


def conform_orders(orders: DataFrame) -> Conformed:
    """Valid orders: rows with non-null user_id and order_date, exact repeats once.

    Repeated order rows are exact copies, so deduplicating on order_id equals
    a whole-row distinct; keying it on order_id leaves the result hash
    partitioned by order_id, which the joins with lines and labels reuse.
    """
    ok = F.col("user_id").isNotNull() & F.col("order_date").isNotNull()
    valid = orders.filter(ok).dropDuplicates(["order_id"])
    rejected = orders.filter(~ok).distinct().withColumn("reason", order_fault())
    return Conformed(valid, rejected)


class NumberedLines(NamedTuple):
    """Basket lines with a number for what was bought, and the catalogue that has the texts by number."""

    rows: DataFrame
    catalogue: DataFrame

    def with_texts(self, rows: DataFrame, columns: list[str]) -> DataFrame:
        return rows.join(F.broadcast(self.catalogue), ENTRY).select(*columns)


def number_lines(lines: DataFrame, most_entries: int = MOST_ENTRIES) -> NumberedLines | None:
    """Replace product, aisle and department of each line by the number of their catalogue entry.

    A shop sells the same products over and over, so the names need not travel with every line. Lines are equal when
    their numbers are. The catalogue is written to the scratch folder, which fixes its numbers. None if it has more
    than ``most_entries`` rows.
    """
    spark = lines.sparkSession
    bought = [c for c in lines.columns if c not in LINE_KEYS]
    path = new_run_dir(spark, "catalogue")
    lines.select(*bought).distinct().withColumn(ENTRY, F.monotonically_increasing_id()).write.parquet(path)
    catalogue = spark.read.parquet(path)
    if catalogue.count() > most_entries:
        return None
    named = catalogue.select(ENTRY, *[F.col(c).alias(f"_of_{c}") for c in bought])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in bought])
    keys = [c for c in LINE_KEYS if c in lines.columns]
    return NumberedLines(lines.join(F.broadcast(named), same).select(*keys, ENTRY), catalogue)


def conform_lines(lines: DataFrame, valid_orders: DataFrame) -> Conformed:
    """Distinct basket lines whose order is a valid order; others are quarantined.

    The valid lines are a projection of ``lines_with_orders`` so that every
    consumer of the lines (basket counts, customer counts, running rates)
    shares one scan, one join and one deduplication of the line file.
    """
    numbered = number_lines(lines)
    valid = lines_with_orders(lines, valid_orders, numbered).select(*lines.columns)
    return Conformed(valid, unknown_lines(lines, valid_orders, numbered))


def unknown_lines(lines: DataFrame, valid_orders: DataFrame, numbered: NumberedLines | None) -> DataFrame:
    """The lines, repeats included, whose order is not a valid order, with the reason."""
    # An anti join would be done before the lines are numbered, and so move their texts.
    known = valid_orders.select("order_id", F.lit(True).alias("_known"))
    rows = (numbered.rows if numbered else lines).join(known, "order_id", "left").where("_known is null").drop("_known")
    return (numbered.with_texts(rows, lines.columns) if numbered else rows).withColumn("reason", F.lit("unknown order"))


def lines_with_orders(lines: DataFrame, valid_orders: DataFrame, numbered: NumberedLines | None) -> DataFrame:
    """Distinct lines of valid orders with the order's user_id and order_date.

    Orders are unique on order_id, so the inner join keeps exactly the lines
    of valid orders, and deduplicating after it equals deduplicating the
    lines themselves. The join and the distinct both cluster on order_id.
    ``numbered`` are the same lines by catalogue entry, which are shuffled in
    their place; None where the catalogue is too large for that.
    """
    context = valid_orders.select("order_id", "user_id", "order_date")
    rows = (numbered.rows if numbered else lines).join(context, "order_id").distinct()
    return numbered.with_texts(rows, [*lines.columns, "user_id", "order_date"]) if numbered else rows


def conform_labels(labels: DataFrame, valid_orders: DataFrame) -> Conformed:
    """One label per valid order: the non-null tip of its highest row_index.

    Aggregating with ``max_by`` is a partial (map-side) aggregate, so a label
    file with many corrections for one order never gathers them in one task.
    """
    keys = valid_orders.select("order_id")
    has_tip = F.col("tip").isNotNull()
    resolved = (labels.filter(has_tip)
                .groupBy("order_id")
                .agg(F.max_by("tip", "row_index").alias("tip")))
    valid = resolved.join(keys, "order_id", "left_semi")
    unknown = labels.join(keys, "order_id", "left_anti")
    rejected = (labels.filter(~has_tip).withColumn("reason", F.lit("null tip"))
                .unionByName(unknown.filter(has_tip).withColumn("reason", F.lit("unknown order"))))
    return Conformed(valid, rejected)


def required_column_report(spark: SparkSession, tables: dict[str, DataFrame],
                           required: dict[str, list[str]] | None = None) -> DataFrame:
    """Per table and required column: present, row_count and null_count.

    One aggregate pass per table; absent columns report a NULL null_count.
    """
    required = required or schemas.REQUIRED_COLUMNS
    parts = []
    for name, cols in required.items():
        df = tables[name]
        present = [c for c in cols if c in df.columns]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols) if c in present]
        stats = df.agg(*aggs)
        rows = []
        for i, c in enumerate(cols):
            rows.append(F.struct(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                F.lit(c in present).alias("present"),
                F.col("_rows").cast("bigint").alias("row_count"),
                (F.col(f"_null_{i}") if c in present else F.lit(None)).cast("bigint").alias("null_count")))
        parts.append(stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_columns(df: DataFrame, columns: list[str], non_empty: bool = False) -> DataFrame:
    """Fail when ``df`` lacks a column; with ``non_empty`` also when it has no rows.

    The column check is free; the emptiness check runs a job that stops at
    the first row.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))
    if non_empty and df.isEmpty():
        raise ValueError("the table has no rows")
    return df


def raise_on_invalid(report_rows: list) -> None:
    """Fail when a required column is absent or a table has no rows."""
    missing = [f"{r['table_name']}.{r['column_name']}" for r in report_rows if not r["present"]]
    empty = sorted({r["table_name"] for r in report_rows if (r["row_count"] or 0) == 0})
    problems = []
    if missing:
        problems.append("missing required columns: " + ", ".join(missing))
    if empty:
        problems.append("empty tables: " + ", ".join(empty))
    if problems:
        raise ValueError("; ".join(problems))


def text_form(col: Column, dtype: T.DataType) -> Column:
    """The text a value is written as: plain integers, true/false, seconds timestamps."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def column_max_length(tables: dict[str, DataFrame]) -> DataFrame:
    """Longest text form, in code points, of every column of every table.

    A single aggregate pass per table (partial max per task), then an
    unpivot into one row per column. NULL when a column holds only NULLs.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        stats = df.agg(*[F.max(F.char_length(text_form(F.col(f"`{f.name}`"), f.dataType))).alias(f"_m{i}")
                         for i, f in enumerate(fields)])
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                         F.col(f"_m{i}").cast("int").alias("max_length"))
                for i, f in enumerate(fields)]
        parts.append(stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The four inputs in report order.
INPUT_NAMES = ["basket_orders", "basket_lines", "tip_labels", "predict_template"]
