"""Memory limits for MLlib training. Estimators cache all input rows, one block per partition."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.runtime import fit_slot, scratch_path

TASK_ROWS_SETTING = "spark.panelcast.fitTaskRows"
DEFAULT_TASK_ROWS = 400_000

CACHED_ROWS_SETTING = "spark.panelcast.cachedFitRows"
DEFAULT_CACHED_ROWS = 2_000_000

_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}


def count_rows_per_partition(train: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    counts_df = (
        train.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    return [size for _, size in counts_df.collect()]


def max_cached_rows(spark: SparkSession) -> int:
    """Return the row count above which a tree or forest is trained without caching its input."""
    return int(spark.conf.get(CACHED_ROWS_SETTING, str(DEFAULT_CACHED_ROWS)))


@contextmanager
def training_rows(
    train: DataFrame, columns: Sequence[str], sizes: Sequence[int] | None = None
) -> Iterator[DataFrame]:
    """Wait for a fit slot, then yield all training rows in partitions of bounded size.

    Fits run concurrently only while their combined input is at most one full partition per core.
    If any partition is oversized, this yields a temporary copy of `columns` that is valid only
    inside the `with` block. Pass a precomputed `count_rows_per_partition` result as `sizes` to
    avoid an extra scan.
    """
    spark = train.sparkSession
    row_limit = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    sizes = count_rows_per_partition(train) if sizes is None else sizes
    if not sizes:
        raise ValueError("there are no training rows")
    with fit_slot(
        spark, load=sum(sizes) / (row_limit * spark.sparkContext.defaultParallelism)
    ):
        n_chunks = ceil(max(sizes) / row_limit)
        if n_chunks == 1:
            yield train
        else:
            projected_df = train.select(
                *(f"`{name}`" for name in dict.fromkeys(columns))
            )
            with _stage_as_small_files(
                projected_df, ceil(max(sizes) / n_chunks)
            ) as staged_df:
                yield staged_df


@contextmanager
def _stage_as_small_files(rows: DataFrame, max_rows: int) -> Iterator[DataFrame]:
    """Stage rows as small files, one per task, avoiding a shuffle's repeated copies and sorts."""
    # Use a separate session so that other jobs still pack small files into one partition.
    read_session = rows.sparkSession.newSession()
    for name, value in _ONE_FILE_PER_TASK.items():
        read_session.conf.set(name, value)
    with scratch_path(rows.sparkSession) as path:
        rows.write.option("maxRecordsPerFile", max_rows).parquet(path)
        yield read_session.read.schema(rows.schema).parquet(path)
