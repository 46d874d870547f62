"""Strict date parsing, date windows and run timestamps.

Strings that are not valid dates in exactly the expected format parse to null, regardless of the session's ANSI mode,
time parser policy or time zone.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmere.functions.names import column

# A calendar date, or None for rows with a null date.
Day = date | None

SOURCE_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
YEAR_ZERO = "0000"
EPOCH = date(1970, 1, 1)

# Each fallback format has a regex, which allows a trailing time, and the capture groups for year, month and day.
_OPTIONAL_TIME_SUFFIX = r"(?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?"
FALLBACK_DATE_FORMATS = {
    "slashes": (
        rf"\A *([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}){_OPTIONAL_TIME_SUFFIX} *\z",
        (3, 2, 1),
    ),
    "dots": (
        rf"\A *([0-9]{{1,2}})\.([0-9]{{1,2}})\.([0-9]{{4}}){_OPTIONAL_TIME_SUFFIX} *\z",
        (3, 2, 1),
    ),
    "iso": (
        rf"\A *([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}}){_OPTIONAL_TIME_SUFFIX} *\z",
        (1, 2, 3),
    ),
}


def source_date(text: Column | str) -> Column:
    """Parse a date in the source format, dd/MM/yyyy."""
    text = column(text)
    iso_text = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(
        text.rlike(SOURCE_DATE_PATTERN) & ~text.endswith(YEAR_ZERO),
        iso_text.try_cast("date"),
    )


def iso_date(text: Column | str) -> Column:
    """Parse a date in the silver and gold format, yyyy-MM-dd. Casting a date to string produces the same format."""
    text = column(text)
    return F.when(
        text.rlike(ISO_DATE_PATTERN) & ~text.startswith(YEAR_ZERO),
        text.try_cast("date"),
    )


def parse_date_lenient(text: Column | str) -> Column:
    """Parse a date with ``FALLBACK_DATE_FORMATS`` into a struct of ``form`` and ``recovered_date``; null if invalid."""
    candidates = []
    for format_name, (pattern, groups) in FALLBACK_DATE_FORMATS.items():
        parsed = F.concat_ws(
            "-", *[F.regexp_extract(text, pattern, group) for group in groups]
        ).try_cast("date")
        candidates.append(
            F.when(
                F.year(parsed) > 0,
                F.struct(
                    F.lit(format_name).alias("form"), parsed.alias("recovered_date")
                ),
            )
        )
    return F.coalesce(*candidates)


def in_source_form(text: Column | str) -> Column:
    """Reformat strings accepted by ``parse_date_lenient`` as dd/MM/yyyy, leaving other values unchanged."""
    iso_text = parse_date_lenient(text)["recovered_date"].cast("string")
    return F.coalesce(F.array_join(F.reverse(F.split(iso_text, "-")), "/"), text)


def date_parts(date_col: Column) -> dict[str, Column]:
    """Return the year, month and day partition columns used by bronze and silver."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
    }


def format_unpadded_date(date_col: Column | str) -> Column:
    """Format a date without zero padding to match its partition values, e.g. 2018-1-5."""
    date_col = column(date_col)
    return F.when(
        date_col.isNotNull(), F.concat_ws("-", *date_parts(date_col).values())
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a month index that increases by 1 each month, including across years."""
    return F.year(date_col) * 12 + F.month(date_col)


def within_days(
    date_col: Column | str, lookback_days: Column | int, as_of: Column
) -> Column:
    """Return whether a date is between ``as_of - lookback_days`` and ``as_of``, inclusive."""
    return F.datediff(as_of, date_col).between(0, lookback_days)


def date_literal(day: Day) -> Column:
    """Create a date literal, or a typed null for None."""
    return F.lit(day and day.isoformat()).cast("date")


def is_in_dates(date_col: Column | str, days: Collection[Day]) -> Column:
    """Return whether a date is in ``days``, where None matches null. The result is never null."""
    date_col = column(date_col)
    is_match = date_col.isNotNull() & F.unix_date(date_col).isin(
        [(day - EPOCH).days for day in days if day is not None]
    )
    return is_match | date_col.isNull() if None in days else is_match


def parse_day(value: date | str) -> date:
    """Parse a job's date argument, given as a date or a year-month-day string with optional zero padding."""
    return (
        value
        if isinstance(value, date)
        else datetime.strptime(value, "%Y-%m-%d").date()
    )


def days_between(start: date | str, end: date | str) -> set[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    start, end = parse_day(start), parse_day(end)
    if end < start:
        raise ValueError(f"the range {start} to {end} ends before it starts")
    return {start + timedelta(days=offset) for offset in range((end - start).days + 1)}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the lake stores timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal that is independent of the system and session time zones."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to the UTC ``timestamp_ntz`` stored in the lake."""
    return F.convert_timezone(
        F.current_timezone(), F.lit("UTC"), column(timestamp).cast("timestamp_ntz")
    )


def from_utc_ntz(utc_timestamp: Column | str) -> Column:
    """Convert a stored UTC ``timestamp_ntz`` to a timezone-aware timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), utc_timestamp).cast(
        "timestamp"
    )
