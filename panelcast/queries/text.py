"""Jobs that read, validate and load the station text files."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import cleaning
from panelcast.plans import exports
from panelcast.queries.inputs import is_after_first_load, write_export_folder
from panelcast.runtime import new_output_path
from panelcast.sources import station_text
from panelcast.sources.stored_table import BY_MONTH, StoredTable
from panelcast.sources.tables import read_table


def scan_station_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every data line into 41 raw string columns."""
    return station_text.scan_station_text(spark, write_export_folder(spark, data_dir))


def select_daily_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two keys and 12 measures from every data line as strings."""
    return cleaning.select_daily_columns(scan_station_text(spark, data_dir))


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently cast the keys and measures of every data line, without masking values."""
    return cleaning.cast_fields(select_daily_columns(spark, data_dir))


def daily_table_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed keys and measures from every data line and mask negative precipitation."""
    return station_text.read_daily_table(spark, write_export_folder(spark, data_dir))


def forecast_table_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each row's precipitation with lag features from the station's previous row."""
    return station_text.read_forecast_table(
        spark, write_export_folder(spark, data_dir)
    ).drop("obs_id")


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by error type and quarantine the invalid ones."""
    lines_df = read_table(spark, data_dir, "export_lines")
    return exports.validate_files(lines_df, new_output_path(spark, "quarantine"))


def load_station_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed 41-field archive partitioned by year, rerun the load and return the result."""
    export_dir = write_export_folder(spark, data_dir)
    output_dir = new_output_path(spark, "archive")
    for _ in range(2):
        archive_df = exports.load_archive(
            spark, export_dir, f"{output_dir}/table", f"{output_dir}/quarantine"
        )
    return archive_df


def upsert_export_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later deliveries into an initial load, keeping the latest row per station and date."""
    lines_df = read_table(spark, data_dir, "export_lines")
    table = StoredTable(spark, new_output_path(spark, "daily-table"), BY_MONTH)
    exports.merge_delivery(table, lines_df.filter(~is_after_first_load()))
    exports.merge_delivery(table, lines_df.filter(is_after_first_load()))
    return table.read().drop("received_at")
