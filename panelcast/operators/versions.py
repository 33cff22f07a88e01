"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key according to `order`, preserving its null values.

    Columns in `summed` are instead summed over all rows for the key. Using an aggregation rather
    than a window reduces skewed keys before the shuffle. Applying this to partial results gives
    the same output as applying it once to the full input.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *summed)]
    return (
        rows.groupBy(*keys)
        .agg(
            F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_newest"),
            *(F.sum(name).alias(name) for name in summed),
        )
        .select(
            *(
                f"_newest.{name}" if name in value_cols else name
                for name in rows.columns
            )
        )
    )
