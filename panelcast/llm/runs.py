"""Checkpoints for the completed stages of a corpus run, so that an interrupted run can resume."""

from collections.abc import Callable, Mapping
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.files import Files
from panelcast.llm.batches import text_bytes
from panelcast.llm.tables import stored, transient_phases

_INPUTS_PATH = "_inputs"


class CheckpointStore:
    """A directory of named, atomically written Parquet tables. Not safe for concurrent runs.

    `inputs` must be file scans. The store records a fingerprint of their files and rejects
    different inputs, since existing checkpoints would be stale. Partial writes from an interrupted
    run are left in the hidden `_drafts` directory.
    """

    def __init__(self, spark: SparkSession, path: str, inputs: Mapping[str, DataFrame]):
        self._spark = spark
        self._files = Files(spark)
        self._path = path.rstrip("/")
        manifest = "".join(
            f"{name} {_fingerprint_input_files(df)}\n" for name, df in inputs.items()
        )
        manifest_path = f"{self._path}/{_INPUTS_PATH}"
        if not self._files.exists(manifest_path):
            if self._files.names(self._path):
                raise ValueError(
                    f"{path} is neither empty nor the folder of an earlier run"
                )
            self._files.publish_text(manifest_path, manifest)
        elif self._files.read_text(manifest_path) != manifest:
            raise ValueError(
                f"{path} holds a run on other input files; name a new folder"
            )

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the named table, building it first if no checkpoint exists.

        The operators' intermediate tables are deleted as soon as the table is written.
        """
        path = f"{self._path}/{name}"
        if not self._files.exists(path):
            staging_path = f"{self._path}/_drafts/{uuid4().hex}"
            with transient_phases(self._spark):
                stored(build(), staging_path)
            self._files.move(staging_path, path)
        return self._spark.read.parquet(path)


def corpus_sizes(corpora: Mapping[str, DataFrame]) -> DataFrame:
    """Return (`step`, `stage`, `n_docs`, `n_bytes`) for each table's `text`. Steps start at 0."""
    sizes = (
        docs.agg(
            F.lit(step).alias("step"),
            F.lit(stage).alias("stage"),
            F.count("*").alias("n_docs"),
            F.zeroifnull(F.sum(F.octet_length(text_bytes(F.col("text"))))).alias(
                "n_bytes"
            ),
        )
        for step, (stage, docs) in enumerate(corpora.items())
    )
    return reduce(DataFrame.union, sizes)


def _fingerprint_input_files(df: DataFrame) -> int | None:
    """Hash the name, size and mtime of all files that contain rows, reading no data columns."""
    metadata = df.metadataColumn("_metadata")
    file_attrs = (
        metadata[f"file_{attr}"] for attr in ("name", "size", "modification_time")
    )
    file_hashes = df.select(F.xxhash64(*file_attrs).alias("file")).distinct()
    return file_hashes.agg(F.bit_xor("file")).first()[0]
