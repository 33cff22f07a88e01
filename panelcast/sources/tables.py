"""Schemas and readers for the input tables, stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.schema import MEASURES

_MEASURE_COLUMNS = ", ".join(f"{name} double" for name in MEASURES)

SCHEMAS = {
    # Delivered station text files, one row per line.
    "export_lines": "line_id bigint, file_name string, line_text string, received_at timestamp_ntz",
    # Typed but uncleaned feed from the automatic stations, one row per message.
    "daily_obs": (
        f"obs_id bigint, stn bigint, obs_date date, {_MEASURE_COLUMNS}, received_at timestamp_ntz"
    ),
    # Rows scored by earlier models. Rows with the same forecast_id are duplicates.
    "forecast_log": (
        "forecast_id bigint, model_name string, split_name string, stn bigint, obs_date date, "
        "label double, prediction double, probability array<double>, logged_at timestamp_ntz"
    ),
    # Stored models and their nodes; see `models.registry`.
    "tree_models": (
        "model_id bigint, model_name string, kind string, cuts array<double>, "
        "tree_weights array<double>"
    ),
    "tree_nodes": (
        "node_id bigint, model_id bigint, tree_no int, node_no int, left_no int, right_no int, "
        "feature_no int, threshold double, gain double, n_rows bigint, "
        "class_counts array<bigint>, leaf_value double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
