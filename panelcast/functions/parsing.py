"""Lenient typing of text fields: padding is ignored, and text of another form becomes null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyyMMdd"

# A bare cast also takes "NaN", "Infinity", "12d" and "0x1p3", so the form is checked first. Nearly
# all numbers are plain digits, and trying that form ahead of the full one halves the cost.
INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
DECIMAL_PATTERN = r"\A *(?:\d+|[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *)\z"


def is_decimal(text: str) -> Column:
    """Whether the column's text is ASCII digits with an optional sign, point and exponent."""
    return F.rlike(text, F.lit(DECIMAL_PATTERN))


def parse_decimal(text: str) -> Column:
    """The column's text as a double, if it is a decimal number."""
    return F.when(is_decimal(text), F.expr(f"try_cast(`{text}` AS double)"))


def parse_integer(text: str) -> Column:
    """The column's text as a bigint, if it is an integer that fits in 64 bits."""
    return F.when(
        F.rlike(text, F.lit(INTEGER_PATTERN)), F.expr(f"try_cast(`{text}` AS bigint)")
    )


def parse_date(text: str, date_format: str = DATE_FORMAT) -> Column:
    """The column's text as a date, if it is a real day of the years 1 to 9999 in that format."""
    date = F.try_to_date(F.trim(text), date_format)
    # The parser also takes year 0, and years of any length that come with a sign.
    return F.when((F.year(date) > 0) & ~F.contains(text, F.lit("+")), date)
