"""Input helpers shared by the predefined jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.lagging import forecast_table
from panelcast.runtime import materialize, new_temp_path
from panelcast.sources.station_text import write_text_files
from panelcast.sources.tables import read_table

# Incremental jobs first load the rows received before this cutoff, then merge in the rest.
FIRST_LOAD_END = "2024-01-01 00:00:00"


def is_after_first_load() -> Column:
    return F.expr(f"received_at >= TIMESTAMP_NTZ'{FIRST_LOAD_END}'")


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_obs")


def build_feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast table from the typed feed."""
    return forecast_table(read_observations(spark, data_dir))


def materialize_feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the forecast table for jobs that scan it repeatedly."""
    return materialize(build_feed_table(spark, data_dir))


def write_export_folder(spark: SparkSession, data_dir: str) -> str:
    """Write export lines as text files and return their temp directory, kept until the app ends."""
    lines = read_table(spark, data_dir, "export_lines")
    return write_text_files(lines, new_temp_path(spark))
