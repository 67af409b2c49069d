"""Column functions for parsing numbers from exported strings and formatting them for the serving store."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

# Non-whitespace control characters, which Spark's numeric cast would trim as if they were whitespace.
_CONTROL_CHARACTERS = r"[\x00-\x08\x0E-\x1F\x7F]"
_PRINTABLE_ASCII = r"\A[ -~]*\z"
_DECIMAL_NUMBER = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_NON_BLANK_TOKEN = r"[^,\s][^,]*"


def replace_control_characters(text: Column) -> Column:
    """Replace non-whitespace control characters with '?' so that a later integer cast rejects them."""
    # Fast path: nearly all input is printable ASCII, and this check is cheaper than a no-op replacement.
    return F.when(text.rlike(_PRINTABLE_ASCII), text).otherwise(
        F.regexp_replace(text, _CONTROL_CHARACTERS, "?")
    )


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a long, trimming whitespace; return null if invalid or out of range."""
    return replace_control_characters(text).try_cast("long")


def parse_integer_list(text: Column) -> Column:
    """Parse a comma-separated list using the rules of ``parse_integer``; invalid tokens become null."""
    return F.split(replace_control_characters(text), ",").try_cast("array<long>")


def list_length(text: Column) -> Column:
    """Count the non-blank tokens in a comma-separated list; return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_NON_BLANK_TOKEN)), F.lit(0))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, fraction and exponent as a double; return null if invalid."""
    number = F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def truncate(number: Column) -> Column:
    """Truncate a double toward zero. NaN becomes 0, overflow is clamped to the long range, and null stays null."""
    out_of_range = (
        F.when(F.isnan(number), 0).when(number > 0, LONG_MAX).when(number < 0, LONG_MIN)
    )
    return F.coalesce(number.try_cast("long"), out_of_range)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, staying exact even where a double would lose precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def rate_text(rate: Column) -> Column:
    """Format a rate between 0 and 1 as the shortest decimal string that round-trips, without scientific notation."""
    fixed_point = F.regexp_replace(
        F.to_char(rate.cast("decimal(38,37)"), F.lit("0." + "0" * 37)), "0+$", ""
    )
    return F.when((rate > 0) & (rate < 0.001), fixed_point).otherwise(
        rate.cast("string")
    )


def format_ratio(numerator: Column, denominator: Column) -> Column:
    """Format the ratio of two counts to two decimal places, e.g. '0.50', rounding half up in exact arithmetic."""
    hundredths = integer_divide(numerator * 200 + denominator, denominator * 2)
    return F.format_string("%d.%02d", integer_divide(hundredths, 100), hundredths % 100)
