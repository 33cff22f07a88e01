"""Jobs that validate and archive station exports and merge their revisions."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.parsing import (
    DATE_FORMAT,
    is_decimal,
    parse_date,
    parse_integer,
)
from panelcast.operators.cleaning import cast_fields, build_daily_table, has_keys
from panelcast.plans.upserts import upsert_latest
from panelcast.runtime import materialize
from panelcast.schema import FIELDS, KEYS, MEASURES
from panelcast.sources import station_text
from panelcast.sources.partition_folders import replacing_partitions
from panelcast.sources.stored_table import StoredTable

ERROR_KINDS = ("wrong_width", "bad_key", "bad_measure")
LINE_KINDS = ("comment", "blank", *ERROR_KINDS, "good")


def classify_lines(lines: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Add each line's `width` (field count) and `kind` (the first match in `LINE_KINDS`).

    A measure is valid if it is empty or a decimal number. The other 27 fields are not validated.
    """
    has_invalid_key = F.isnull(parse_integer("stn")) | F.isnull(
        parse_date("obs_date", date_format)
    )
    kind = (
        F.when(station_text.is_comment(), "comment")
        .when(station_text.is_blank(), "blank")
        .when(F.col("width") != len(FIELDS), "wrong_width")
        .when(has_invalid_key, "bad_key")
    )
    for name in MEASURES:
        kind = kind.when(~is_decimal(name) & (F.trim(name) != ""), "bad_measure")
    parsed_df = station_text.with_fields(lines).withColumn(
        "width", station_text.field_count()
    )
    return parsed_df.select(
        *lines.columns, "width", kind.otherwise("good").alias("kind")
    )


def validate_files(
    lines: DataFrame, quarantine_path: str, date_format: str = DATE_FORMAT
) -> DataFrame:
    """Count each file's lines by kind and write invalid ones to a new `quarantine_path` directory.

    `first_width` is the field count of a file's first data line, used to detect schema changes.
    """
    is_invalid = F.col("kind").isin(*ERROR_KINDS)
    classified_df = classify_lines(lines, date_format).select(
        "file_name",
        "line_id",
        "width",
        "kind",
        F.when(is_invalid, F.col("line_text")).alias("line_text"),
    )
    validation_df = materialize(classified_df)
    validation_df.filter(is_invalid).selectExpr(
        "file_name", "line_id", "kind AS reason", "line_text"
    ).write.parquet(quarantine_path)
    return validation_df.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *(F.expr(f"count_if(kind = '{kind}') AS {kind}_lines") for kind in LINE_KINDS),
        F.expr(
            "min_by(width, if(kind IN ('comment', 'blank'), NULL, line_id)) AS first_width"
        ),
    )


def load_archive(
    spark: SparkSession,
    paths: station_text.Paths,
    archive_path: str,
    quarantine_path: str,
    date_format: str = DATE_FORMAT,
) -> DataFrame:
    """Load text files into the typed, unmasked 41-field archive and return the full archive.

    The archive is a plain Parquet table partitioned by `obs_year`. A load overwrites only the
    partitions present in its input. Lines with an invalid key go to the quarantine table, where
    they replace those from any earlier load of the same paths.
    """
    text_df = spark.read.text(paths)
    load_id = int(hashlib.sha256(repr(paths).encode()).hexdigest()[:15], 16)
    with replacing_partitions(spark, quarantine_path) as staging_path:
        station_text.find_bad_key_lines(text_df, date_format).write.parquet(
            f"{staging_path}/load_id={load_id}"
        )

    typed_df = cast_fields(station_text.apply_raw_schema(text_df), date_format)
    valid_df = typed_df.filter(has_keys()).withColumn("obs_year", F.year("obs_date"))
    with replacing_partitions(spark, archive_path) as staging_path:
        # Rebalance to avoid small files while still splitting large year partitions.
        valid_df.hint("rebalance", "obs_year").write.partitionBy("obs_year").parquet(
            staging_path
        )
    return spark.read.schema(valid_df.schema).parquet(archive_path)


def merge_delivery(
    table: StoredTable, lines: DataFrame, date_format: str = DATE_FORMAT
) -> None:
    """Upsert delivered lines into a daily table, keeping the latest version of each station day.

    The latest line, by `received_at` and then `line_id`, replaces the whole row. Both columns are
    stored in the table, so merges are idempotent and can be applied in any order.
    """
    version_cols = ["received_at", "line_id"]
    typed_df = build_daily_table(
        station_text.parse_data_lines(lines), ["file_name", *version_cols], date_format
    )
    upsert_latest(table, typed_df.filter(has_keys()), KEYS, version_cols)
