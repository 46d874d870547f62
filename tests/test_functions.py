"""Tests for column expressions, using synthetic edge cases and malformed strings."""

import itertools
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tillmere.functions import csv_lines, dates, names, numbers
from tillmere.session import settings


def evaluate(spark, expression, texts):
    """Evaluate an expression for each input string, supplied as the ``text`` column."""
    df = spark.createDataFrame(list(enumerate(texts)), "position int, text string")
    return [
        row[1]
        for row in sorted(
            df.select("position", expression).collect(), key=lambda row: row[0]
        )
    ]


def assert_maps(spark, column_fn, expected):
    assert dict(zip(expected, evaluate(spark, column_fn("text"), expected))) == expected


def reference_split(line):
    """Parse a CSV line into ``(fields, valid_quoting)``; ``fields`` is None if text follows a closing quote."""
    fields, position, valid_quoting = [], 0, True
    while position <= len(line):
        field = ""
        if line[position : position + 1] == '"':
            position += 1
            while position < len(line) and (
                line[position] != '"' or line[position : position + 2] == '""'
            ):
                field += line[position]
                position += 2 if line[position] == '"' else 1
            valid_quoting = position < len(line)
            position += valid_quoting
            if line[position : position + 1] not in ("", ","):
                return None, False
        else:
            field = line[position:].partition(",")[0]
            position += len(field)
        fields.append(field)
        position += 1
    return fields, valid_quoting


def test_csv_parsing_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for size in range(1, 7)
        for chars in itertools.product('a," \\', repeat=size)
    ]
    lines = [line for line in lines if line.strip()]
    parsed = F.struct(
        csv_lines.has_valid_quoting("text"),
        csv_lines.parse_all_fields("text"),
        csv_lines.field_count("text"),
        csv_lines.parse_leading_fields("text", 3),
    )
    for line, (valid_quoting, fields, count, leading_fields) in zip(
        lines, evaluate(spark, parsed, lines)
    ):
        expected, expected_valid_quoting = reference_split(line)
        assert valid_quoting == expected_valid_quoting, line
        if expected is not None:
            assert (fields, count) == (expected, len(expected)), line
            assert list(leading_fields) == [
                field or None for field in [*expected, "", ""][:3]
            ], line


def test_parses_long_lines_without_truncation(spark):
    long_field = 'x,""' * 100_000
    parsed = F.struct(
        csv_lines.has_valid_quoting("text"), csv_lines.parse_leading_fields("text", 2)
    )
    [(valid_quoting, fields)] = evaluate(spark, parsed, [f'"{long_field}",end'])
    assert valid_quoting and tuple(fields) == (long_field.replace('""', '"'), "end")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_dates_in_exact_format(spark, ansi):
    invalid_inputs = [
        None,
        "",
        "8/11/2017",
        "31/02/2017",
        "29/02/2023",
        "2017-11-08",
        "08/11/2017 ",
        "08/11/2017\n",
    ]
    valid_cases = {
        "08/11/2017": date(2017, 11, 8),
        "29/02/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(
            spark, dates.source_date, dict.fromkeys(invalid_inputs) | valid_cases
        )
        assert_maps(
            spark,
            dates.iso_date,
            {"2018-01-05": date(2018, 1, 5), "2018-1-5": None, "2018-01-32": None},
        )


def test_date_window_is_inclusive_and_excludes_future_dates(spark):
    def is_within_30_days(column):
        return dates.within_days(
            dates.iso_date(column), 30, dates.date_literal(dates.parse_day("2018-1-5"))
        )

    expected = {
        "2017-12-05": False,
        "2017-12-06": True,
        "2018-01-05": True,
        "2018-01-06": False,
        "2018-09-30": False,
    }
    assert_maps(spark, is_within_30_days, expected)


@pytest.mark.parametrize(
    "days", [set(), {None}, {date(1969, 12, 31)}, {None, date(2024, 1, 1)}]
)
def test_is_in_dates_is_null_safe(spark, days):
    expected = {
        day and day.isoformat(): day in days
        for day in (None, date(1969, 12, 31), date(2024, 1, 1))
    }
    assert_maps(
        spark, lambda column: dates.is_in_dates(dates.iso_date(column), days), expected
    )


def test_days_between_rejects_reversed_range():
    assert dates.days_between("2024-2-28", date(2024, 3, 1)) == {
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2024, 3, 1),
    }
    with pytest.raises(ValueError, match="ends before it starts"):
        dates.days_between("2024-03-01", "2024-02-28")


def test_utc_timestamps_ignore_session_time_zone(spark):
    berlin_dst_gap_time = datetime(2024, 3, 31, 2, 30)
    instant = dates.from_utc_ntz(dates.timestamp_literal(berlin_dst_gap_time))
    [(epoch_seconds, round_tripped)] = evaluate(
        spark, F.struct(F.unix_seconds(instant), dates.to_utc_ntz(instant)), [""]
    )
    assert (epoch_seconds, round_tripped) == (1711852200, berlin_dst_gap_time)


def test_parses_numbers_strictly(spark):
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            " 1",
            "1 ",
            "12,50",
            "N/A",
            "NaN",
            "Infinity",
            "1d",
            "0x1F",
            "٣",
            "-",
            ".",
        ]
    )
    assert_maps(
        spark,
        numbers.whole_number,
        invalid_cases | {"+7": 7, "007": 7, "1.0": None, str(2**63): None},
    )
    assert_maps(
        spark,
        numbers.decimal_number,
        invalid_cases | {"27.": 27.0, "-.5": -0.5, "1e3": 1000.0, "1e": None},
    )


def test_infers_narrowest_type(spark):
    numeric_cases = {
        "05408": "int",
        str(-(2**31)): "int",
        str(2**31): "bigint",
        str(2**63): "double",
        "9.5": "double",
    }
    string_cases = dict.fromkeys(["08/11/2017", " 1", "Paris", ":", "+"], "string")
    assert_maps(
        spark,
        lambda column: numbers.type_name(numbers.type_width(column)),
        numeric_cases | string_cases,
    )


def test_splits_names_on_single_spaces(spark):
    def split_name(column):
        return F.array(
            names.first_name(column),
            names.last_name(column),
            names.text_after_last_name(column),
        )

    expected = {
        "Cher": ["Cher", "", ""],
        "Mary Ann Lee Roy": ["Mary", "Ann", "Lee Roy"],
        " A B": ["", "A", "B"],
        "A  B": ["A", "", "B"],
        None: [None, None, None],
    }
    assert_maps(spark, split_name, expected)


def test_normalizes_headers_and_column_names_consistently(spark):
    expected = {
        "Order  ID": "order__id",
        "Sub-Category": "sub-category",
        " Ref. No": "_ref._no",
        "GRÖẞE Ü": "größe_ü",
    }
    assert_maps(spark, names.standard_header, expected)
    assert {name: names.normalize_column_name(name) for name in expected} == expected


def test_folder_of_returns_path_through_last_slash(spark):
    assert_maps(
        spark,
        names.folder_of,
        {"a/b c/d.csv": "a/b c/", "d.csv": "", "a//": "a//", "/😀": "/"},
    )
