"""Line-level parsing for the source CSV dialect.

Each line is one comma-delimited record. A field that starts with a quote extends to its closing quote, or to the
end of a truncated line; quotes inside it are escaped by doubling. Backslashes, and quotes anywhere else, are
literal characters. Whitespace is not trimmed.

All patterns use possessive quantifiers, so they run in linear time and cannot overflow the stack on long lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmere.functions.names import column

_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_VALID_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"|(?!")[^,]*+)'
_COMMA_AND_FIELD = rf",({_QUOTED_FIELD_PREFIX}|[^,]*+)[^,]*+"
_VALID_LINE = rf"\A(?:{_VALID_FIELD},)*+{_VALID_FIELD}\z"
_TRUNCATED_AT_OPENING_QUOTE = rf'\A(?:{_VALID_FIELD},)*+"\z'


def is_blank(text: Column | str) -> Column:
    """Return whether a string is empty or contains only spaces."""
    return F.ltrim(text) == ""


def has_valid_quoting(line: Column | str) -> Column:
    """Return whether every quoted field is closed and followed by a comma or the end of the line."""
    line = column(line)
    return ~line.contains('"') | line.rlike(_VALID_LINE)


def field_count(line: Column | str) -> Column:
    """Count the fields in a line."""
    return _count_occurrences(
        F.regexp_replace(F.concat(F.lit(","), line), f",{_QUOTED_FIELD_PREFIX}", ","),
        ",",
    )


def normalize_delimiter(line: Column | str) -> Column:
    """Convert a line from semicolon to comma delimiters if it has no quotes and more semicolons than commas."""
    line = column(line)
    is_semicolon_delimited = ~line.contains('"') & (
        _count_occurrences(line, ";") > _count_occurrences(line, ",")
    )
    quoted_line = F.concat(
        F.lit('"'), F.replace(line, F.lit(";"), F.lit('","')), F.lit('"')
    )
    return F.when(is_semicolon_delimited, quoted_line).otherwise(line)


def parse_all_fields(line: Column | str) -> Column:
    """Parse all fields into an array, unquoted and keeping empty strings. Intended for headers of unknown field count."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(F.substr(field, F.lit(2)), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD), 1),
        unquote,
    )


def parse_leading_fields(line: Column | str, num_fields: int) -> Column:
    """Parse the first ``num_fields`` fields of a line into a struct; empty and missing fields are null.

    Uses Spark's CSV parser, which is twice as fast as ``parse_all_fields``. If a line is truncated right after an
    opening quote, the parser would treat that quote as a literal, so a closing quote is appended first.
    """
    line = column(line)
    is_truncated = (line.endswith(',"') | (line == '"')) & line.rlike(
        _TRUNCATED_AT_OPENING_QUOTE
    )
    repaired_line = F.when(is_truncated, F.concat(line, F.lit('"'))).otherwise(line)
    schema = ", ".join(f"field_{index} string" for index in range(num_fields))
    return F.from_csv(repaired_line, schema, {"quote": '"', "escape": '"'})


def _count_occurrences(text: Column, delimiter: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(delimiter)))
