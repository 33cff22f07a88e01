"""Derive class labels by binning a numeric column at ascending thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.schema import TARGET, WET_THRESHOLD


def bucketize(column: str, thresholds: Sequence[float]) -> Column:
    """Return the number of thresholds at or below the value as a double, or null for null input."""
    value = F.col(column)
    return sum(
        ((value >= t).cast("double") for t in thresholds),
        F.when(value.isNotNull(), 0.0),
    )


def wet_label(column: str = TARGET) -> Column:
    """Return 1 for a wet day, 0 for a dry day, or null when precipitation is null."""
    return bucketize(column, [WET_THRESHOLD])
