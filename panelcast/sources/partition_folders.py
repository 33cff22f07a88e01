"""Partition overwrite for plain Parquet tables, compatible with any Parquet reader.

Each load is staged in the hidden `_loads` directory and marked complete before its partitions are
renamed into place. If the renames are interrupted, the next load completes them first. Nothing is
deleted: replaced partitions remain under `_loads` for a retention job to clean up. Concurrent
writers are not supported.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from panelcast.files import Files


@contextmanager
def replacing_partitions(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield a staging path, then overwrite matching table partitions with those written there."""
    fs, loads_root = Files(spark), f"{table}/_loads"
    last_load_id = max(map(int, fs.names(loads_root)), default=0)
    if fs.exists(f"{loads_root}/{last_load_id}/complete"):
        _swap_partitions(fs, f"{loads_root}/{last_load_id}", table)

    load_dir = f"{loads_root}/{last_load_id + 1}"
    yield f"{load_dir}/new"
    fs.publish_text(f"{load_dir}/complete", "")
    _swap_partitions(fs, load_dir, table)


def _swap_partitions(fs: Files, load_dir: str, table: str) -> None:
    fs.make_folder(f"{load_dir}/replaced")
    for partition in fs.names(f"{load_dir}/new"):
        if fs.exists(f"{table}/{partition}"):
            fs.move(f"{table}/{partition}", f"{load_dir}/replaced/{partition}")
        fs.move(f"{load_dir}/new/{partition}", f"{table}/{partition}")
