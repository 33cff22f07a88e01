"""Shared DataFrame helpers for materializing phases, building row keys and tiling large groups."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.batches import text_bytes
from panelcast.runtime import (
    scratch_path,
    session_settings,
    new_temp_path,
    write_and_read,
)

ROW_KEY = ["row_id", "row_hash"]

_NULL_ID_SENTINEL = 2**63 - 1
_PHASE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_phase_folder: ContextVar[str | None] = ContextVar("phase_folder", default=None)


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a phase to shared storage and have Spark clean up its shuffle files.

    Later phases survive executor loss, and a job only needs shuffle space for one phase at a time.
    AQE skew join handling is enabled for the phase regardless of the session's settings. Unless a
    new `path` is given, the data is kept until the application ends or the enclosing
    `transient_phases` block exits.
    """
    spark = df.sparkSession
    phase_dir = _phase_folder.get()
    if path is None:
        path = f"{phase_dir}/{uuid4().hex}" if phase_dir else new_temp_path(spark)
    with session_settings(spark, _PHASE_SETTINGS):
        return write_and_read(df, path)


@contextmanager
def transient_phases(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Results must be written inside the block."""
    with scratch_path(spark) as phase_dir:
        token = _phase_folder.set(phase_dir)
        try:
            yield
        finally:
            _phase_folder.reset(token)


def row_key() -> list[Column]:
    """Return the `ROW_KEY` columns, which identify and order documents with null or shared ids too.

    Null ids sort last, and rows with the same id are distinguished by a hash of their text. Rows
    that match on both are treated as one document.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias(
            "row_id"
        ),
        F.hash(text_bytes(F.col("text"))).alias("row_hash"),
    ]


def with_tiles(
    df: DataFrame, group_cols: Sequence[str], id_col: str, block_rows: int
) -> DataFrame:
    """Split groups into tiles of bounded size for all-pairs comparison.

    A group with more than `block_rows` rows is hash-partitioned by `id_col` into blocks of about
    that size. Each row is assigned a `block` and replicated to every tile (`low_block`,
    `high_block`) that includes it. Any other group forms the single tile (0, 0). `df` is read twice.
    """
    oversized_groups = stored(
        df.groupBy(*group_cols)
        .agg(F.ceil(F.count("*") / block_rows).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    return (
        df.join(oversized_groups, list(group_cols), "left")
        .withColumn("block", F.pmod(F.xxhash64(id_col), n_blocks))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select(
            *df.columns,
            "block",
            F.least("block", "other_block").alias("low_block"),
            F.greatest("block", "other_block").alias("high_block"),
        )
    )
