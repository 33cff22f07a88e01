"""Missing-value handling. After masking, all missing values are represented as null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(column: Column | str) -> Column:
    return F.nanvl(column, F.lit(None))


def negative_to_null(column: Column | str) -> Column:
    """Replace negative sentinel values and NaN with null in a non-negative measurement."""
    value = nan_to_null(column)
    return F.when(value >= 0, value)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return true if all the given columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
