"""Parquet tables with atomic commits, so interrupted or retried jobs cannot corrupt them.

Overwriting Parquet in place is not atomic. Each commit therefore writes to a new `commit=...`
directory and then publishes a small manifest listing the files in the partitions it changed.
Readers use the latest manifest, so a job that fails before publishing leaves the table unchanged.
Files are never overwritten or deleted; `unused_files` lists those that a retention job can clean
up. Concurrent writers are not supported.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.files import Files
from panelcast.schema import KEYS

# Compact a partition's small files once they span more than this many commits.
MAX_SMALL_COMMITS = 8
SMALL_FILE_BYTES = 32 << 20
MERGED_FILE_BYTES = 128 << 20

# Maps each relative path (`commit=.../<partition directory>/<file>`) to its size in bytes.
FileSizes = dict[str, int]


@dataclass(frozen=True)
class Partitioning:
    """Partition spec with one `column=value` directory per value of an integer SQL expression.

    Files within a directory are range-partitioned by the `order` columns, so a key spans few files.
    """

    column: str = "part"
    expression: str = "0"
    order: tuple[str, ...] = ()


BY_MONTH = Partitioning("obs_month", "year(obs_date) * 100 + month(obs_date)", KEYS)


@dataclass(frozen=True)
class _Commit:
    """Metadata for a single commit.

    `files` lists the files in the partitions it changed. `listed_in` maps every partition to the
    commit that lists its current files.
    """

    number: int = 0
    schema: StructType | None = None
    batch_id: int = -1
    files: FileSizes = field(default_factory=dict)
    listed_in: dict[int, int] = field(default_factory=dict)


class StoredTable:
    """A table stored at `path` and updated through atomic commits.

    Every write takes an optional streaming `batch_id` and is a no-op if that batch is already
    committed, which gives exactly-once results when a stream replays a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning = Partitioning(),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partitioning = partitioning
        self._files = Files(spark)
        self._known: _Commit | None = None

    def exists(self) -> bool:
        return self._head().number > 0

    def has_batch(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self._head().batch_id

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions.

        The returned DataFrame is unaffected by later commits.
        """
        head = self._head()
        if head.schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return self._scan(self._listed(head, partitions), head.schema)

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values in `df`."""
        partitions_df = df.selectExpr(self.partitioning.expression).distinct()
        return {row[0] for row in partitions_df.collect()}

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        if not self.has_batch(batch_id):
            self._commit(self._head(), (), df, batch_id)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the entire table with `df`."""
        if not self.has_batch(batch_id):
            head = self._head()
            self._commit(head, self._listed(head), df, batch_id)

    def merge(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Merge `source_df` into the table, rewriting only files that contain matching keys.

        `merge_fn` receives all rows in those files and returns their replacements, including any
        inserts. A key must always map to the same partition. `source_df` must have one row per key
        and is evaluated multiple times.
        """
        if not self.has_batch(batch_id):
            head = self._head()
            schema = head.schema or source_df.schema
            matched_files = self._files_holding(head, source_df, keys)
            merged_df = merge_fn(self._scan(matched_files, schema)).select(schema.names)
            self._commit(head, matched_files, merged_df, batch_id)

    def unused_files(self) -> list[str]:
        """List data files outside the current snapshot: replaced, or orphaned by failed writes."""
        unreferenced = (
            self._files_under(self.path).keys() - self._listed(self._head()).keys()
        )
        return [f"{self.path}/{file}" for file in sorted(unreferenced)]

    def _files_holding(
        self, head: _Commit, source_df: DataFrame, keys: Sequence[str]
    ) -> set[str]:
        candidate_files = (
            self._listed(head, self.partitions_of(source_df)) if head.listed_in else {}
        )
        if not candidate_files:
            return set()
        matched_df = (
            self._scan(candidate_files, head.schema)
            .select(
                *keys, F.substring_index("_metadata.file_path", "/", -3).alias("_file")
            )
            .join(source_df, list(keys), "left_semi")
        )
        return {row[0] for row in matched_df.select("_file").distinct().collect()}

    def _scan(self, files: Collection[str], schema: StructType) -> DataFrame:
        if not files:
            null_columns = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return self.spark.range(0).select(*null_columns)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{f}" for f in sorted(files))
        )

    def _write(self, df: DataFrame, n_partitions: int | None = None) -> FileSizes:
        partition_column = self.partitioning.column
        sort_columns = self.partitioning.order
        output_df = df.withColumn(
            partition_column, F.expr(self.partitioning.expression)
        )
        if sort_columns:
            # The row hash acts as a salt, so a skewed key can be split across ranges.
            keys = [partition_column, *sort_columns, F.hash(*df.columns)]
            count_args = [n_partitions] if n_partitions else []
            output_df = output_df.repartitionByRange(
                *count_args, *keys
            ).sortWithinPartitions(*keys[:-1])
        elif n_partitions:
            output_df = output_df.coalesce(n_partitions)
        commit_dir = f"{self.path}/commit=c{uuid.uuid4().hex}"
        output_df.write.partitionBy(partition_column).parquet(commit_dir)
        return self._files_under(commit_dir)

    def _files_under(self, directory: str) -> FileSizes:
        files_df = self.spark.read.load(
            directory, "binaryFile", recursiveFileLookup=True
        )
        return dict(
            files_df.select(F.substring_index("path", "/", -3), "length").collect()
        )

    def _compacted(self, files: FileSizes, schema: StructType) -> FileSizes:
        small_files = [file for file, size in files.items() if size < SMALL_FILE_BYTES]
        commit_counts = Counter(
            map(
                _parse_partition_value,
                {file.rpartition("/")[0] for file in small_files},
            )
        )
        to_compact = {
            file
            for file in small_files
            if commit_counts[_parse_partition_value(file)] > MAX_SMALL_COMMITS
        }
        if not to_compact:
            return files
        n_partitions = ceil(sum(map(files.get, to_compact)) / MERGED_FILE_BYTES)
        return _exclude_files(files, to_compact) | self._write(
            self._scan(to_compact, schema), n_partitions
        )

    def _listed(
        self, head: _Commit, partitions: Collection[int] | None = None
    ) -> FileSizes:
        partition_versions = {
            p: v
            for p, v in head.listed_in.items()
            if partitions is None or p in partitions
        }
        return {
            file: size
            for version in set(partition_versions.values())
            for file, size in (
                head if version == head.number else self._load(version)
            ).files.items()
            if partition_versions.get(_parse_partition_value(file)) == version
        }

    def _record(self, version: int) -> str:
        return f"{self.path}/_commits/{version:012d}.json"

    def _head(self) -> _Commit:
        """Return the latest commit, listing manifests only if the cache is empty or stale."""
        if self._known is None or self._files.exists(
            self._record(self._known.number + 1)
        ):
            names = self._files.names(f"{self.path}/_commits")
            self._known = (
                self._load(int(names[-1].removesuffix(".json"))) if names else _Commit()
            )
        return self._known

    def _load(self, version: int) -> _Commit:
        manifest = json.loads(self._files.read_text(self._record(version)))
        schema = StructType.fromJson(manifest["schema"])
        partition_versions = dict(manifest["listed_in"])
        return _Commit(
            version, schema, manifest["batch_id"], manifest["files"], partition_versions
        )

    def _commit(
        self,
        head: _Commit,
        removed_files: Collection[str],
        df: DataFrame,
        batch_id: int | None,
    ) -> None:
        """Replace `removed_files` with `df`. Fails if another writer has committed since `head`."""
        version = head.number + 1
        added_files = self._write(df)
        changed_partitions = set(
            map(_parse_partition_value, [*removed_files, *added_files])
        )
        files = (
            _exclude_files(self._listed(head, changed_partitions), removed_files)
            | added_files
        )
        manifest = {
            "schema": df.schema.jsonValue(),
            "batch_id": head.batch_id if batch_id is None else batch_id,
            "files": self._compacted(files, df.schema),
            "listed_in": sorted(
                (head.listed_in | dict.fromkeys(changed_partitions, version)).items()
            ),
        }
        self._files.publish_text(self._record(version), json.dumps(manifest))
        self._known = self._load(version)


def _parse_partition_value(file: str) -> int:
    return int(file.split("/")[1].partition("=")[2])


def _exclude_files(files: FileSizes, excluded: Collection[str]) -> FileSizes:
    return {file: size for file, size in files.items() if file not in excluded}
