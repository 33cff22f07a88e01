"""The station export format: headerless comma-separated lines of 41 fields, with `#` comments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.parsing import DATE_FORMAT
from panelcast.operators.cleaning import cast_fields, build_daily_table, has_keys
from panelcast.operators.lagging import build_forecast_table_by_content
from panelcast.runtime import materialize
from panelcast.schema import FIELDS, KEYS

Paths = str | list[str]

COMMENT_PREFIX = "#"
SEPARATOR = ","
BYTE_ORDER_MARK = "\ufeff"


def scan_station_text(
    spark: SparkSession, paths: Paths, strict: bool = False
) -> DataFrame:
    """Read data lines from files, directories or globs into 41 untrimmed string columns.

    Only comments and empty or space-only lines are skipped. Empty fields become null, short lines
    are padded with nulls and any extra fields are ignored. If `strict` is set, a line with the
    wrong field count fails the read instead.
    """
    return apply_raw_schema(spark.read.text(paths), strict)


def apply_raw_schema(text_df: DataFrame, strict: bool = False) -> DataFrame:
    """Apply the 41-field schema to a batch or streaming text scan; see `scan_station_text`.

    Spark's CSV reader would drop lines of control characters and fail on very wide lines.
    """
    lines_df = text_df.select(F.col("value").alias("line_text"))
    if strict:
        is_valid = is_comment() | is_blank() | (field_count() == len(FIELDS))
        error_msg = F.concat(
            F.lit(f"not {len(FIELDS)} fields: "), F.left("line_text", F.lit(200))
        )
        lines_df = lines_df.filter(F.isnull(F.assert_true(is_valid, error_msg)))
    return parse_data_lines(lines_df).selectExpr(
        *(f"nullif({name}, '') AS {name}" for name in FIELDS)
    )


def read_daily_table(
    spark: SparkSession, paths: Paths, date_format: str = DATE_FORMAT
) -> DataFrame:
    """Read typed keys and measures from every data line and mask negative precipitation."""
    return build_daily_table(scan_station_text(spark, paths), date_format=date_format)


def read_forecast_table(
    spark: SparkSession, paths: Paths, date_format: str = DATE_FORMAT
) -> DataFrame:
    """Build the forecast table from station text files.

    The text is parsed once and materialized as typed rows. Rows with the same station and date are
    ordered by their measures, and `obs_id` is derived from a row's position within its station.
    This makes the lag pairs and any seeded split independent of how lines are spread across files.
    """
    daily_df = read_daily_table(spark, paths, date_format)
    indexed_df = daily_df.withColumn("obs_id", F.monotonically_increasing_id())
    return build_forecast_table_by_content(materialize(indexed_df.filter(has_keys())))


def write_text_files(lines_df: DataFrame, output_dir: str) -> str:
    """Write the `line_text` column as plain text files in a new directory and return its path."""
    lines_df.select(escape_leading_bom("line_text")).write.text(output_dir)
    return output_dir


def escape_leading_bom(column: str) -> Column:
    """Prepend a comment line to values that start with a byte-order mark (BOM).

    Readers strip a BOM at the start of a file; the comment lets the line round-trip at any position.
    """
    escaped = F.concat(F.lit(f"{COMMENT_PREFIX}\n"), column)
    return F.when(F.startswith(column, F.lit(BYTE_ORDER_MARK)), escaped).otherwise(
        F.col(column)
    )


def is_comment() -> Column:
    return F.startswith("line_text", F.lit(COMMENT_PREFIX))


def is_blank() -> Column:
    return F.trim("line_text") == ""


def field_count() -> Column:
    """Count the fields in `line_text`, including trailing empty fields."""
    without_separators = F.replace("line_text", F.lit(SEPARATOR))
    return F.octet_length("line_text") - F.octet_length(without_separators) + 1


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Add the 41 raw fields of `line_text` as columns; missing fields are null."""

    # Keys use a separate, shorter split because filters on them re-evaluate the expression.
    def build_field_expr(index: int, name: str) -> str:
        split_limit = 1 + (len(KEYS) if name in KEYS else len(FIELDS))
        return f"get(split(line_text, '{SEPARATOR}', {split_limit}), {index}) AS {name}"

    return lines_df.selectExpr(
        "*", *(build_field_expr(*field) for field in enumerate(FIELDS))
    )


def parse_data_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out comments and blank lines, then add the raw field columns."""
    return with_fields(lines_df.filter(~is_comment() & ~is_blank()))


def find_bad_key_lines(text_df: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Return raw data lines that lack a valid station or date, with their source file paths."""
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS file_path", "value AS line_text"
    )
    typed_df = cast_fields(
        parse_data_lines(lines_df).select(*lines_df.columns, *KEYS), date_format
    )
    return typed_df.filter(~has_keys()).select(
        *lines_df.columns, F.lit("bad_key").alias("reason")
    )
