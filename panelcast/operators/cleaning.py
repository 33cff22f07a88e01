"""Parse raw text fields into typed observations and normalize missing values to null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from panelcast.functions.missing import all_not_null, nan_to_null, negative_to_null
from panelcast.functions.parsing import (
    DATE_FORMAT,
    parse_date,
    parse_decimal,
    parse_integer,
)
from panelcast.schema import FIELDS, KEYS, MEASURES, STATIONS, Panel


def select_daily_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the two keys, the 12 measures (precipitation last) and the `keep` columns."""
    return df.select(*KEYS, *MEASURES, *keep)


def cast_fields(raw_df: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Cast the export fields in `raw_df`. Malformed values become null; no rows are dropped."""
    numeric_cols = [
        name for name in raw_df.columns if name in FIELDS and name not in KEYS
    ]
    return raw_df.withColumns(
        {
            "stn": parse_integer("stn"),
            "obs_date": parse_date("obs_date", date_format),
            **{name: parse_decimal(name) for name in numeric_cols},
        }
    )


def mask_missing(df: DataFrame, panel: Panel = STATIONS) -> DataFrame:
    """Replace NaN measures and negative target values with null.

    Negative precipitation is a sentinel value, not an amount, so it becomes null rather than zero.
    Other measures can legitimately be negative and keep their values.
    """
    replacements = {name: nan_to_null(name) for name in panel.measures}
    return df.withColumns(replacements | {panel.target: negative_to_null(panel.target)})


def build_daily_table(
    raw_df: DataFrame, keep: Sequence[str] = (), date_format: str = DATE_FORMAT
) -> DataFrame:
    """Cast the raw keys and measures and set missing values to null, preserving every row."""
    typed_df = cast_fields(select_daily_columns(raw_df, keep), date_format)
    return typed_df.withColumn(STATIONS.target, negative_to_null(STATIONS.target))


def has_keys(panel: Panel = STATIONS) -> Column:
    """Return a predicate that is true when both the entity and time keys are non-null."""
    return all_not_null([panel.entity, panel.time])


def clean_observations(df: DataFrame, panel: Panel = STATIONS) -> DataFrame:
    """Drop rows with a null key and normalize missing values to null."""
    return mask_missing(df.filter(has_keys(panel)), panel)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of `columns` (all columns by default)."""
    return df.dropna(how="any", subset=list(columns or df.columns))
