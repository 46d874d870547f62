"""Helpers for column names, customer names and directory paths."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_SNAKE_CASE = r"\A[a-z][a-z0-9_]*\z"


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: Column | str) -> Column:
    """Resolve a name to a Column, or pass a Column through. Unlike ``col``, treats dots and backticks literally."""
    return F.col(quote_identifier(value)) if isinstance(value, str) else value


def normalize_column_name(name: str) -> str:
    """Lowercase a column name and replace spaces with underscores."""
    return name.lower().replace(" ", "_")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only. Avoids the seconds ``lower`` spends loading Unicode tables on each executor."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def standard_header(header: Column | str) -> Column:
    """Normalize a column of header fields using the same rules as ``normalize_column_name``."""
    is_ascii = F.octet_length(header) == F.length(header)
    return F.replace(
        F.when(is_ascii, ascii_lower(header)).otherwise(F.lower(header)),
        F.lit(" "),
        F.lit("_"),
    )


def first_name(full_name: Column | str) -> Column:
    """Extract the text before the first space."""
    return F.substring_index(full_name, " ", 1)


def last_name(full_name: Column | str) -> Column:
    """Extract the second space-delimited token, or an empty string for a single-word name."""
    return F.substring_index(
        F.substring_index(F.concat(full_name, F.lit(" ")), " ", 2), " ", -1
    )


def text_after_last_name(full_name: Column | str) -> Column:
    """Extract the text after the second space, which both ``first_name`` and ``last_name`` drop."""
    return F.substr(full_name, F.length(F.substring_index(full_name, " ", 2)) + 2)


def folder_of(path: Column | str) -> Column:
    """Return a path up to and including its last slash, or an empty string if it has no slash."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))
