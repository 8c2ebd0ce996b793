"""Header CSV inputs, with the label file's unnamed index column, conform like Parquet."""

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from tipwise.plans.tables import Inputs


def _write_csv_copy(src_dir: str) -> str:
    out = tempfile.mkdtemp(prefix="csv-inputs-")
    for name in ("basket_orders", "basket_lines", "tip_labels", "predict_template"):
        pdf = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).to_pandas()
        if name in ("tip_labels", "predict_template"):
            # The exports carry their index as a leading column without a header name.
            pdf.set_index("row_index").to_csv(os.path.join(out, f"{name}.csv"), index_label="")
        else:
            pdf.to_csv(os.path.join(out, f"{name}.csv"), index=False, date_format="%Y-%m-%d %H:%M:%S")
    return out


def test_csv_and_parquet_conform_alike(spark, odd_dir):
    csv_dir = _write_csv_copy(odd_dir)
    a, b = Inputs(spark, odd_dir), Inputs(spark, csv_dir, "csv")
    for attr in ("orders", "labels", "lines"):
        pa = Counter(tuple(r) for r in getattr(a, attr).collect())
        pb = Counter(tuple(r) for r in getattr(b, attr).collect())
        assert pa == pb, attr
