"""Session helpers: a tuned local/cluster session and a shared scratch location."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


#: Rows of a staged job's largest input per shuffle partition, at most, and the most data that one task gets when small
#: partitions are merged. Keys compress well, so a few megabytes of them fill much memory.
ROWS_PER_PARTITION, MERGED_PARTITION = 1_000_000, "16m"

#: Folders handed out by ``new_run_dir`` in this process, in order.
_run_dirs: list[str] = []


def build_session(master: str | None = None, app_name: str = "tipwise",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Get or create a session with adaptive execution and skew-join handling on.

    On a cluster leave ``master`` unset so spark-submit decides; size
    ``shuffle_partitions`` so one shuffle partition stays around 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``. Where that is unset, a local
    master gets a private temporary folder, registered as the context's
    checkpoint folder; a cluster's executors could not share one, so there it
    fails.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tipwise-"))
        root = spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below the scratch root for one run."""
    root = scratch_root(spark).rstrip("/")
    _run_dirs.append(f"{root}/{label}-{uuid.uuid4().hex[:12]}")
    return _run_dirs[-1]


@contextmanager
def temporary_run_dirs(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch folders made inside the block when it ends.

    A DataFrame that a job returned may still read them, so write the result elsewhere inside the block.
    """
    start = len(_run_dirs)
    try:
        yield
    finally:
        for path in _run_dirs[start:]:
            fs, hpath = _on_store(spark, path)
            fs.delete(hpath, True)
        del _run_dirs[start:]


def partitions_for(rows: DataFrame) -> int:
    """Shuffle partitions for ``rows``: as many as the session asks for, or more where these would grow too large."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // ROWS_PER_PARTITION))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session with other settings inside the block."""
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def stage(spark: SparkSession, label: str, make: Callable[[], DataFrame], largest: DataFrame | None = None,
          path: str | None = None) -> DataFrame:
    """Write what ``make`` returns to ``path`` (default: a fresh scratch folder), read it back and free what it took.

    Shuffle files go as soon as the query that wrote them ends, and the scratch folders that ``make`` asked for go with
    the block, so nothing that it made may be used later. There are enough shuffle partitions for the rows of
    ``largest``, the job's largest input, so that the memory of a task does not grow with the data.
    """
    path = path or new_run_dir(spark, label)
    partitions = spark.conf.get("spark.sql.shuffle.partitions") if largest is None else partitions_for(largest)
    with temporary_run_dirs(spark), _settings(spark, {
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": MERGED_PARTITION,
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        make().write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def free_shuffle_files(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files and cached blocks of finished work that nothing refers to any more.

    Spark notices such work only when the driver's JVM collects garbage, which a large heap puts off for long. MLlib
    writes shuffle files for every level of its trees, so call this between models.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _on_store(spark: SparkSession, path: str):
    """Hadoop's file system for a path, so that any store works, and the path as it wants it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's file system, so it works on any store."""
    fs, hpath = _on_store(spark, path)
    return bool(fs.exists(hpath))
