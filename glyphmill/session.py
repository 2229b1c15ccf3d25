"""Spark session setup, shared storage, and helpers for checkpointing, caching, partitioning and broadcasting."""

from __future__ import annotations

import atexit
import pickle
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from glyphmill.errors import SettingsError

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Limit Parquet reader batches and Arrow batches sent to Python to a few megabytes of images.
IMAGE_BATCH_OPTIONS = {
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# These options do not affect results. Image rows are wide and compress about 30x, so they need smaller
# file splits and batches than Spark's defaults. Streams use RocksDB because they retain state indefinitely.
TUNING_OPTIONS = {
    "spark.sql.files.openCostInBytes": "256k",
    **IMAGE_BATCH_OPTIONS,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Additional options for sessions created by this library. The malloc thresholds let Python workers reuse
# buffers across mini-batches, since page faults otherwise account for a fifth of the training time.
STARTUP_OPTIONS = {
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(256 << 20),
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_tuning_options(spark: SparkSession) -> dict[str, str]:
    """Return ``TUNING_OPTIONS``, plus one shuffle partition per core in local mode."""
    context = spark.sparkContext
    local_options = {"spark.sql.shuffle.partitions": str(context.defaultParallelism)}
    return (
        TUNING_OPTIONS | local_options
        if context.master.startswith("local")
        else TUNING_OPTIONS
    )


def _set_defaults(spark: SparkSession, options: Mapping[str, str]) -> list[str]:
    """Apply the options that are not already set on the session and return their keys."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Apply options for the duration of a ``with`` block, without overriding any that are already set."""
    keys = _set_defaults(spark, options)
    try:
        yield
    finally:
        for key in keys:
            spark.conf.unset(key)


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply ``get_tuning_options`` for the session's lifetime, without overriding options that are already set."""
    _set_defaults(spark, get_tuning_options(spark))
    return spark


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("glyphmill").config(
        map={**STARTUP_OPTIONS, **(conf or {})}
    )
    return tune_session((builder.master(master) if master else builder).getOrCreate())


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which is accessible to all executors and survives executor loss.

    It must be configured on a cluster. Only local mode falls back to a temporary folder, which is
    deleted on process exit.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise SettingsError(
                f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
            )
        folder = tempfile.mkdtemp(prefix="glyphmill-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning and predicate pushdown. The shuffle
    files of ``df`` are not needed after the write, so Spark is configured to clean them up immediately.
    """
    spark = df.sparkSession
    path = new_shared_path(spark, prefix)
    with temporary_defaults(spark, _SHUFFLE_CLEANUP):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def repartition_if_small(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition a small scan for expensive per-row work, by default to at least one partition per core.

    Inputs that are large or span many files are not shuffled. A few small files are repartitioned even
    if they yield enough splits, because Parquet splits only at row group boundaries and most may be empty.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min_partitions or cores
    n_partitions = df.rdd.getNumPartitions()
    if n_partitions >= target_partitions and (
        n_partitions >= 2 * cores or len(df.inputFiles()) >= target_partitions
    ):
        return df
    return df.repartition(max(target_partitions, n_partitions))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffling small rows that are expensive to process downstream.

    An explicit count prevents adaptive query execution from coalescing the small partitions.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class PortableBroadcast(Generic[T]):
    """A broadcast of library objects, such as a model, for executors that cannot import them."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    def get(self) -> T:
        """Deserialize a new copy of the value, which the calling task can safely mutate."""
        return pickle.loads(self._broadcast.value["pickled"])

    def resident(self) -> T:
        """Return the Python worker's cached copy, which is deserialized once and reused by consecutive tasks."""
        cache = self._broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = self.get()
        return cache["loaded"]

    def __enter__(self) -> PortableBroadcast[T]:
        return self

    def __exit__(self, *_: object) -> None:
        self._broadcast.destroy()
