"""Streaming file ingestion from an input directory."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from panelcast.functions.parsing import DATE_FORMAT
from panelcast.operators.cleaning import build_daily_table, has_keys
from panelcast.sources.station_text import find_bad_key_lines, apply_raw_schema


def inbox_reader(spark: SparkSession) -> DataStreamReader:
    """Return a recursive file stream reader that overrides Spark's one-week file age limit."""
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


def append_daily_rows(
    spark: SparkSession, input_dir: str, table_path: str, date_format: str = DATE_FORMAT
) -> DataStreamWriter:
    """Parse station text files and append rows with a valid station and date to a Parquet table."""
    raw_df = apply_raw_schema(inbox_reader(spark).text(input_dir))
    valid_df = build_daily_table(raw_df, date_format=date_format).filter(has_keys())
    return valid_df.writeStream.format("parquet").option("path", table_path)


def quarantine_bad_keys(
    spark: SparkSession,
    input_dir: str,
    quarantine_path: str,
    date_format: str = DATE_FORMAT,
) -> DataStreamWriter:
    """Append the raw lines rejected by `append_daily_rows` to a quarantine table."""
    rejected_df = find_bad_key_lines(inbox_reader(spark).text(input_dir), date_format)
    return rejected_df.writeStream.format("parquet").option("path", quarantine_path)
