"""Streaming jobs run as backfills, replaying a table in batches with a restart between batches."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.models.registry import ModelRegistry
from panelcast.plans.refresh import ObservationHistory
from panelcast.queries.inputs import read_observations
from panelcast.runtime import new_output_path
from panelcast.sources.stored_table import BY_MONTH, StoredTable
from panelcast.sources.tables import read_table
from panelcast.streaming import forecasting, ingest, monitoring, tables
from panelcast.streaming.replay import Replay


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming text files into the daily table and quarantine lines with invalid keys."""
    lines_df = read_table(spark, data_dir, "export_lines")
    output_dir = new_output_path(spark, "ingested")
    with Replay(lines_df, "received_at", text_column="line_text") as replay:
        replay.run(
            ingest.append_daily_rows(spark, replay.inbox, f"{output_dir}/daily"),
            ingest.quarantine_bad_keys(spark, replay.inbox, f"{output_dir}/quarantine"),
        )
    return spark.read.parquet(f"{output_dir}/daily")


def stream_latest_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming revisions and return the latest record for each station and date."""
    table = StoredTable(spark, new_output_path(spark, "latest-days"), BY_MONTH)
    with _create_feed_replay(spark, data_dir) as replay:
        replay.run(tables.upsert_latest_station_days(replay.stream(), table))
    return table.read().drop("received_at")


def stream_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the forecast table incrementally, handling late and out-of-order rows."""
    table = StoredTable(spark, new_output_path(spark, "forecast-table"), BY_MONTH)
    with _create_feed_replay(spark, data_dir) as replay:
        history = ObservationHistory(spark, f"{replay.folder}/history")
        replay.run(tables.maintain_forecast_table(replay.stream(), history, table))
    return table.read()


def stream_score_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a next-day forecast from every stored model as each observation arrives."""
    table = StoredTable(spark, new_output_path(spark, "forecasts"))
    registry = ModelRegistry.read(spark, data_dir)
    with _create_feed_replay(spark, data_dir) as replay:
        replay.run(forecasting.append_forecasts(replay.stream(), registry, table))
    return table.read()


def stream_retrain_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate wet/dry forecasts from a tree retrained yearly on all previously received data."""
    table = StoredTable(spark, new_output_path(spark, "forecasts"))
    with _create_feed_replay(spark, data_dir) as replay:
        replay.run(
            forecasting.append_retrained_forecasts(
                replay.stream(), replay.folder, table
            )
        )
    return table.read()


def stream_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly counts of dry, wet and unusable observations after each batch."""
    table = StoredTable(spark, new_output_path(spark, "weekly-counts"))
    with _create_feed_replay(spark, data_dir) as replay:
        replay.run(
            monitoring.write_summary(
                monitoring.weekly_class_counts(replay.stream()), table
            )
        )
    return table.read()


def stream_label_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the precipitation median and terciles after each batch using a quantile sketch."""
    table = StoredTable(spark, new_output_path(spark, "label-cuts"))
    with _create_feed_replay(spark, data_dir) as replay:
        replay.run(
            monitoring.write_summary(monitoring.label_cuts(replay.stream()), table)
        )
    return table.read()


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly metrics per logged model from a stream that may contain duplicates."""
    table = StoredTable(spark, new_output_path(spark, "monthly-metrics"))
    with Replay(read_table(spark, data_dir, "forecast_log"), "logged_at") as replay:
        cells_table = StoredTable(spark, f"{replay.folder}/monthly-cells")
        replay.run(
            monitoring.maintain_monthly_metrics(replay.stream(), cells_table, table)
        )
    return table.read()


def _create_feed_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(read_observations(spark, data_dir), "received_at")
