"""Strict number parsing, type inference and sums.

Spark's casts trim spaces and accept ``NaN``, ``1d`` or hexadecimal. In source data these indicate errors, so strings
are validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmere.functions.names import column

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
LEADING_ZERO_PATTERN = r"\A0[0-9]++\z"
# 1,204 is ambiguous (decimal comma or thousands separator), so it matches neither pattern.
DECIMAL_COMMA_PATTERN = r"\A[+-]?[0-9]++,[0-9]{1,2}\z"
THOUSANDS_SEPARATOR_PATTERN = r"\A[+-]?[0-9]{1,3}(?:,[0-9]{3})++\.[0-9]++\z"

# Ordered from narrowest to widest: each type can be widened to any later one.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def whole_number(text: Column | str) -> Column:
    """Parse ASCII digits with an optional sign as a bigint; null on invalid input or 64-bit overflow."""
    text = column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def decimal_number(text: Column | str) -> Column:
    """Parse a decimal number with an optional sign and exponent as a double; null on invalid input."""
    text = column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def to_exact_bigint(number: Column) -> Column:
    """Cast a floating-point number to bigint; null if it is fractional or overflows 64 bits."""
    return F.when(
        (number == F.rint(number)) & (number < 2.0**63), number.try_cast("bigint")
    )


def to_decimal_string(number: Column) -> Column:
    """Format a floating-point number as its shortest decimal string without an exponent, e.g. 12 for 12.0."""
    # 330 decimal places cover the smallest double, and the formatter zero-pads the shortest representation.
    padded = F.format_string("%.330f", number.cast("string").cast("double"))
    is_small_integer = (number == F.rint(number)) & (F.abs(number) < 2.0**24)
    return F.when(is_small_integer, number.cast("bigint").cast("string")).when(
        number.isNotNull(), F.rtrim(F.rtrim(padded, F.lit("0")), F.lit("."))
    )


def with_decimal_point(text: Column | str) -> Column:
    """Trim spaces and normalize amounts such as 12,50 or 1,204.00 to the format ``decimal_number`` accepts."""
    text = F.trim(text)
    return (
        F.when(text.rlike(DECIMAL_COMMA_PATTERN), F.translate(text, ",", "."))
        .when(text.rlike(THOUSANDS_SEPARATOR_PATTERN), F.translate(text, ",", ""))
        .otherwise(text)
    )


def has_leading_zero(text: Column | str) -> Column:
    """Return whether a digit string, such as a postal code, has a leading zero that a numeric cast would drop."""
    text = column(text)
    return text.startswith("0") & text.rlike(LEADING_ZERO_PATTERN)


def type_width(text: Column | str) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that can represent a non-null value."""
    text = column(text)
    type_index = INFERRED_TYPES.index
    integer_value = whole_number(text)
    # Signs, the decimal point and digits sort between "+" and ":", so most non-numeric strings skip the regex.
    is_number = text.between("+", ":") & text.rlike(DECIMAL_PATTERN)
    return (
        F.when(~is_number, type_index("string"))
        .when(integer_value.between(-(2**31), 2**31 - 1), type_index("int"))
        .when(integer_value.isNotNull(), type_index("bigint"))
        .otherwise(type_index("double"))
    )


def type_name(type_index: Column | str) -> Column:
    """Return the type name for a ``type_width`` index, defaulting to string if there was no value to infer from."""
    return F.coalesce(
        F.get(F.lit(list(INFERRED_TYPES)), column(type_index)), F.lit("string")
    )


def total(values: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))
