"""Parse strings into typed values. Unparsable input returns null and never fails the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, substring_index, when

# Spark's casts also accept '30d', '0x1p5' and 'NaN', so input is validated against these patterns first.
# The quantifiers are possessive, which keeps matching linear in the length of the text.
NUMBER_PATTERN = r"(?i)\A\s*+[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:e[+-]?+[0-9]++)?+|inf(?:inity)?+)\s*+\z"
INTEGER_PATTERN = r"\A\s*+[+-]?+[0-9]++(?:\.0)?+\s*+\z"

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FRACTIONAL_TYPES = ("float", "double", "decimal")


def strip_separators(value: Column, separator: str = ",") -> Column:
    """Cast the value to a string and remove all thousands separators."""
    return replace(value.cast("string"), lit(separator), lit(""))


def parse_number(
    value: Column,
    dtype: str = "double",
    *,
    thousands: str = ",",
    decimal_mark: str = "."
) -> Column:
    """Parse a decimal number with optional sign, exponent and surrounding whitespace, or 'inf'. Never returns NaN."""
    text = strip_separators(value, thousands)
    if decimal_mark != ".":
        text = replace(text, lit(decimal_mark), lit("."))
    return when(text.rlike(NUMBER_PATTERN), text.try_cast(dtype))


def parse_integer(text: Column, dtype: str = "bigint") -> Column:
    """Parse an optionally signed integer that fits `dtype`.

    A trailing '.0' is accepted because some tools export ids as 118.0 when the column contains nulls.
    """
    return when(
        text.rlike(INTEGER_PATTERN), substring_index(text, ".", 1).try_cast(dtype)
    )


def normalize_id(text: Column) -> Column:
    """Normalize integer ids to a canonical string, leaving other strings unchanged."""
    return coalesce(parse_integer(text).cast("string"), text)


def parse_boolean(text: Column) -> Column:
    """Parse 'true' or 'false' case-insensitively."""
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def parse_as(text: Column, dtype: str) -> Column:
    """Parse a string as the SQL type `dtype`."""
    if dtype in INTEGER_TYPES:
        return parse_integer(text, dtype)
    if dtype.startswith(FRACTIONAL_TYPES):
        return parse_number(text, dtype)
    if dtype == "boolean":
        return parse_boolean(text)
    return lit(None) if dtype == "void" else text.try_cast(dtype)


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(number) < float("inf"), number)
