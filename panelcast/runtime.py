"""Runtime utilities for shared temporary storage, small DataFrames and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from threading import Lock, Semaphore
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.files import TempDirectory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARALLELISM_SETTING = "spark.panelcast.concurrentFits"
DEFAULT_PARALLELISM = 6

Item = TypeVar("Item")
Result = TypeVar("Result")

_FIT_SLOTS: dict[int, tuple[Lock, Semaphore]] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss.

    `spark.checkpoint.dir` must be set on a cluster. It is optional only in local mode.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelcast-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for persistent output."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory that is deleted when the application exits."""
    return f"{TempDirectory(spark, get_shared_folder(spark)).path}/data"


@contextmanager
def scratch_path(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path in the shared directory and delete it when the context exits."""
    temp_dir = TempDirectory(spark, get_shared_folder(spark))
    try:
        yield f"{temp_dir.path}/data"
    finally:
        temp_dir.remove()


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared directory for the lifetime of the application.

    Unlike a cache, the copy survives executor loss and is always read in the same order, which
    seeded sampling relies on. Subsequent reads also benefit from column pruning.
    """
    return write_and_read(rows, new_temp_path(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the copy when the context exits."""
    with scratch_path(rows.sparkSession) as path:
        yield write_and_read(rows, path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, using Arrow to avoid a Python worker."""
    rows = list(rows)
    struct_type = StructType.fromDDL(schema)
    columns = {name: [row[name] for row in rows] for name in struct_type.names}
    return spark.createDataFrame(pa.table(columns), struct_type)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark configuration values and restore them when the context exits."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def fit_slot(spark: SparkSession, load: float = 0.0) -> Iterator[None]:
    """Acquire concurrency slots for the duration of a model fit.

    Each fit caches its input, so nested thread pools share a single limit. `load` is the fraction
    of the cluster that the fit uses, and it acquires the same fraction of the slots.
    """
    limit = _get_max_concurrent_fits(spark)
    lock, semaphore = _FIT_SLOTS.setdefault(limit, (Lock(), Semaphore(limit)))
    n_slots = min(max(ceil(load * limit), 1), limit)
    # Acquire under a lock, or two fits could deadlock waiting for each other's slots.
    with lock:
        for _ in range(n_slots):
            semaphore.acquire()
    try:
        yield
    finally:
        semaphore.release(n_slots)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently and return the results in input order.

    A tree fit is a sequence of short jobs; overlapping independent fits keeps the executors busy.
    """
    with ThreadPoolExecutor(_get_max_concurrent_fits(spark)) as pool:
        # Wrap per item, because each wrapper owns one mutable copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _get_max_concurrent_fits(spark: SparkSession) -> int:
    return int(spark.conf.get(PARALLELISM_SETTING, str(DEFAULT_PARALLELISM)))
