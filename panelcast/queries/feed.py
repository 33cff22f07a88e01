"""Jobs that profile the typed feed and transform it into the forecast table."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import cleaning, lagging, quality
from panelcast.plans.refresh import ObservationHistory, add_batch, refresh
from panelcast.queries.inputs import (
    is_after_first_load,
    build_feed_table,
    read_observations,
)
from panelcast.runtime import new_output_path
from panelcast.sources.stored_table import BY_MONTH, StoredTable


def repeated_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate station days, which can leak the target into the features."""
    return quality.find_duplicate_station_days(read_observations(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's period of record and coverage gaps."""
    return quality.station_coverage(read_observations(spark, data_dir))


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure's missing values, minimum, maximum and mean by year."""
    return quality.profile_measures(read_observations(spark, data_dir))


def dropped_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's rows retained in the forecast table and those dropped, by reason."""
    return lagging.count_row_outcomes(read_observations(spark, data_dir))


def mask_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observations with negative precipitation and NaN measures replaced by null."""
    return cleaning.mask_missing(read_observations(spark, data_dir)).drop("received_at")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the station's previous date and measures to each observation with valid keys."""
    return lagging.lag_features(read_observations(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lagged observations with any missing value, including in same-day measures."""
    return cleaning.drop_incomplete(lag_features(spark, data_dir))


def forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table, pairing daily precipitation with the previous row's measures."""
    return build_feed_table(spark, data_dir)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the forecast table, ordered by station and date."""
    return lagging.preview(build_feed_table(spark, data_dir))


def refresh_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the forecast table after an initial load, returning inserts, updates and deletes."""
    observations_df = read_observations(spark, data_dir)
    output_path = new_output_path(spark, "forecast-table")
    table = StoredTable(spark, f"{output_path}/pairs", BY_MONTH)
    history = ObservationHistory(spark, f"{output_path}/history")
    add_batch(
        table, history, observations_df.filter(~is_after_first_load()), batch_id=0
    )
    return refresh(table, history, observations_df.filter(is_after_first_load()))
