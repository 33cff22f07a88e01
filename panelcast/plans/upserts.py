"""Upserts of versioned rows into a stored table, keeping the latest version per key."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from panelcast.operators.versions import newest_per_key
from panelcast.runtime import materialized
from panelcast.sources.stored_table import StoredTable


def upsert_latest(
    table: StoredTable,
    updates_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    summed: Sequence[str] = (),
    batch_id: int | None = None,
) -> None:
    """Upsert `updates_df` into the table using `newest_per_key`, reading the updates only once."""
    if table.has_batch(batch_id):
        return
    deduplicate = partial(newest_per_key, keys=keys, order=order, summed=summed)
    if not table.exists():
        table.replace(deduplicate(updates_df), batch_id)
        return
    with materialized(deduplicate(updates_df)) as latest_df:
        table.merge(
            latest_df,
            keys,
            lambda stored_df: deduplicate(stored_df.unionByName(latest_df)),
            batch_id,
        )
