"""Lazily conformed inputs of one data folder, shared by the jobs of a run."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tipwise.operators import features as feat
from tipwise.operators import rates
from tipwise.sources import inputs


class Inputs:
    """The four inputs of ``data_dir`` and their conformed forms.

    Everything is a lazy DataFrame; but for the catalogue of the lines, nothing is read until an action runs.
    ``fmt`` is ``parquet`` or ``csv`` (header files, unnamed index column).
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def raw(self, name: str) -> DataFrame:
        return inputs.read_raw(self.spark, inputs.input_path(self.data_dir, name, self.fmt), self.fmt)

    def declared(self, name: str) -> DataFrame:
        return inputs.read_input(self.spark, self.data_dir, name, self.fmt)

    @cached_property
    def orders_in(self) -> DataFrame:
        return self.declared("basket_orders")

    @cached_property
    def lines_in(self) -> DataFrame:
        return self.declared("basket_lines")

    @cached_property
    def labels_in(self) -> DataFrame:
        return self.declared("tip_labels")

    @cached_property
    def template_in(self) -> DataFrame:
        return self.declared("predict_template")

    @cached_property
    def orders_conformed(self) -> inputs.Conformed:
        return inputs.conform_orders(self.orders_in)

    @property
    def orders(self) -> DataFrame:
        return self.orders_conformed.valid

    @cached_property
    def numbered_lines(self) -> inputs.NumberedLines | None:
        """The lines by catalogue entry; writes the catalogue when first asked for."""
        return inputs.number_lines(self.lines_in)

    @cached_property
    def lines_conformed(self) -> inputs.Conformed:
        valid = self.lines_with_orders.select(*[f.name for f in self.lines_in.schema.fields])
        rejected = inputs.unknown_lines(self.lines_in, self.orders, self.numbered_lines)
        return inputs.Conformed(valid, rejected)

    @cached_property
    def lines_with_orders(self) -> DataFrame:
        """Conformed lines with their order's user_id and order_date (one shared subtree)."""
        return inputs.lines_with_orders(self.lines_in, self.orders, self.numbered_lines)

    @property
    def lines(self) -> DataFrame:
        return self.lines_conformed.valid

    @cached_property
    def labels_conformed(self) -> inputs.Conformed:
        return inputs.conform_labels(self.labels_in, self.orders)

    @property
    def labels(self) -> DataFrame:
        return self.labels_conformed.valid

    @cached_property
    def labelled(self) -> DataFrame:
        return rates.labelled_orders(self.orders, self.labels)

    @cached_property
    def line_context(self) -> DataFrame:
        return feat.label_lines(self.lines_with_orders, self.labels)

    @cached_property
    def gaps(self) -> DataFrame:
        return feat.order_gaps(self.orders)

    @cached_property
    def median_gap(self) -> DataFrame:
        return feat.median_gap(self.gaps)

