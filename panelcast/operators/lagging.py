"""Build the training table by pairing each observation with the previous one.

Lags use the previous row of the same entity, not the previous calendar day. After a gap, features
are more than one day old; for duplicate dates, they can come from the same day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.missing import all_not_null
from panelcast.operators.cleaning import has_keys, mask_missing, clean_observations
from panelcast.operators.ordered import with_lag
from panelcast.schema import STATIONS, Panel, lagged


def lag_features(observations: DataFrame, panel: Panel = STATIONS) -> DataFrame:
    """Return cleaned observations with the previous row's date and measures as lag columns."""
    cleaned_df = clean_observations(observations, panel).select(
        panel.row_id, panel.entity, panel.time, *panel.measures
    )
    order_cols = [panel.time, panel.row_id]
    return with_lag(
        cleaned_df, [panel.entity], order_cols, [panel.time, *panel.measures]
    )


def pair_with_previous(
    observations: DataFrame,
    panel: Panel = STATIONS,
    same_day_order: Sequence[str] = (),
    also_lag: Sequence[str] = (),
    ranked: bool = False,
) -> DataFrame:
    """Add lag columns and `is_pair`, true when the current and previous rows have all measures.

    Completeness is computed before the shuffle and lagged as a single flag, so measures the caller
    does not select are pruned before shuffling. Same-day rows are ordered by `same_day_order`, then
    by ID. If `ranked`, also add `rank`, the row number among all rows of the entity.
    """
    cleaned_df = clean_observations(observations, panel).select(
        panel.row_id,
        panel.entity,
        panel.time,
        *panel.measures,
        *also_lag,
        all_not_null(panel.measures).alias("complete"),
    )
    lagged_df = with_lag(
        cleaned_df,
        group=[panel.entity],
        order=[panel.time, *same_day_order, panel.row_id],
        columns=[panel.time, *panel.measures, *also_lag, "complete"],
        ranked=ranked,
    )
    return lagged_df.withColumn("is_pair", F.expr("complete AND lag_complete IS TRUE"))


def forecast_table(observations: DataFrame, panel: Panel = STATIONS) -> DataFrame:
    """Return each row's target with the previous row's measures, where both rows are complete.

    Filtering happens after the lag, so an incomplete row also excludes the row that follows it.
    Filtering first would pair rows that are not consecutive.
    """
    return (
        pair_with_previous(observations, panel)
        .filter("is_pair")
        .select(*panel.forecast_columns)
    )


def build_forecast_table_by_content(
    observations: DataFrame, panel: Panel = STATIONS
) -> DataFrame:
    """Build a forecast table whose pairs and IDs depend on row values, not arbitrary input IDs.

    Same-day rows are ordered by their measures, and each ID is replaced with a hash of the entity
    and row number. A given seed therefore produces the same split for any input layout, while
    duplicate rows are still assigned to splits independently.
    """
    lagged_df = pair_with_previous(
        observations, panel, same_day_order=panel.measures, ranked=True
    )
    rekeyed_df = lagged_df.withColumn(panel.row_id, F.xxhash64(panel.entity, "rank"))
    return rekeyed_df.filter("is_pair").select(*panel.forecast_columns)


def as_next_day_features(observations: DataFrame, panel: Panel = STATIONS) -> DataFrame:
    """Rename measures to their lag feature names and set `forecast_date` to the next day."""
    features_df = observations.withColumnsRenamed(
        {name: lagged(name) for name in panel.measures}
    )
    return features_df.withColumn("forecast_date", F.date_add(panel.time, 1))


def preview(df: DataFrame, n_rows: int = 10, panel: Panel = STATIONS) -> DataFrame:
    """Return the first `n_rows` rows ordered by entity, time and ID."""
    return df.orderBy(panel.entity, panel.time, panel.row_id).limit(n_rows)


def count_row_outcomes(observations: DataFrame, panel: Panel = STATIONS) -> DataFrame:
    """Count rows per entity by outcome: kept in the forecast table, or the reason for exclusion."""
    keyed_df = observations.filter(has_keys(panel)).withColumn(
        "negative", F.col(panel.target) < 0
    )
    drop_reason = F.when(F.col("negative"), f"negative_{panel.target}").when(
        ~all_not_null(panel.measures), "missing_measure"
    )
    flagged_df = mask_missing(keyed_df, panel).select(
        panel.entity, panel.time, panel.row_id, drop_reason.alias("fault")
    )
    lagged_df = with_lag(
        flagged_df, [panel.entity], [panel.time, panel.row_id], [panel.time, "fault"]
    )
    outcome = F.coalesce(
        F.when(F.isnull(lagged(panel.time)), "first_row"),
        "fault",
        F.concat(F.lit("previous_"), "lag_fault"),
        F.lit("kept"),
    )
    missing_key_df = observations.filter(~has_keys(panel)).select(
        panel.entity, F.lit("no_key")
    )
    return (
        lagged_df.select(panel.entity, outcome.alias("outcome"))
        .union(missing_key_df)
        .groupBy(panel.entity, "outcome")
        .agg(F.count("*").alias("n_rows"))
    )
