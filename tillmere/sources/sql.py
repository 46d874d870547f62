"""DuckDB SQL fragments that parse and clean a snapshot's tables.

Each package's ``sql`` module uses these to build reference implementations of its queries, written for clarity rather
than scale. The tests compare the Spark jobs against them.
"""

from tillmere.columns import LINE_KEY, SOURCE_COLUMNS

SOURCE_COLUMN_LIST = ", ".join(SOURCE_COLUMNS)
LINE_KEY_LIST = ", ".join(LINE_KEY)
TIEBREAK_ORDER = ", ".join(f"{name} DESC NULLS LAST" for name in SOURCE_COLUMNS)
INTEGER_PATTERN = "'[+-]?[0-9]+'"
DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def parse_source_date_sql(expr: str) -> str:
    """Return SQL that parses a dd/MM/yyyy date, accepting only values that round-trip to the same string."""
    return _parse_strict_date_sql(expr, "%d/%m/%Y")


def parse_iso_date_sql(expr: str) -> str:
    """Return SQL that parses a yyyy-MM-dd date."""
    return _parse_strict_date_sql(expr, "%Y-%m-%d")


def parse_lenient_date_sql(expr: str) -> str:
    """Return SQL that parses a date, allowing unpadded, dotted or ISO formats, a time and surrounding spaces."""
    date_str = f"regexp_replace(trim({expr}, ' '), '[ T][0-9][0-9]?:[0-9][0-9](:[0-9][0-9])?$', '')"
    parsed = (
        f"CAST(try_strptime({date_str}, ['%d/%m/%Y', '%d.%m.%Y', '%Y-%m-%d']) AS DATE)"
    )
    has_full_year = (
        f"regexp_full_match({date_str}, '[0-9./-]*[0-9][0-9][0-9][0-9][0-9./-]*')"
    )
    return f"CASE WHEN year({parsed}) > 0 AND {has_full_year} THEN {parsed} END"


def _parse_strict_date_sql(expr: str, fmt: str) -> str:
    parsed = f"try_strptime({expr}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {expr} AND year({parsed}) > 0 THEN CAST({parsed} AS DATE) END"


def folder(path: str) -> str:
    """Return SQL that extracts the directory of a path, including the trailing slash."""
    return f"regexp_extract({path}, '(?s)^.*/')"


def fields(line: str) -> str:
    """Return SQL that splits a CSV line into a list of unquoted fields."""
    return f"""[
        CASE WHEN starts_with(field, '"') THEN replace(field[2:], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*|[^,]*)[^,]*', 1)
    ]"""


def deduplicate_lines_sql(
    relation: str, lineage: bool = True, key: str = LINE_KEY_LIST
) -> str:
    """Return SQL that deduplicates on ``key`` (the order line key by default) using silver's tie-break order."""
    columns = (
        [*SOURCE_COLUMNS, "file_path", "execution_datetime"]
        if lineage
        else SOURCE_COLUMNS
    )
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in columns)
    return f"""(
        SELECT * FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1
    )"""


def format_iso_dates_sql(relation: str) -> str:
    """Return SQL that formats order_date and ship_date as ISO strings."""
    return f"""(
        SELECT * REPLACE (CAST(order_date AS VARCHAR) AS order_date, CAST(ship_date AS VARCHAR) AS ship_date)
        FROM {relation}
    )"""


def parse_date_columns_sql(relation: str) -> str:
    """Return SQL that parses order_date and ship_date from the source date format."""
    return f"""(
        SELECT * REPLACE ({parse_source_date_sql("order_date")} AS order_date, {parse_source_date_sql("ship_date")} AS ship_date) FROM {relation}
    )"""


def split_lines_sql(relation: str) -> str:
    """Return SQL that splits the non-blank lines of a relation like source_lines into fields, with header names."""
    return f"""(
        SELECT line_id, file_id, file_path, line_text, {fields("line_text")} AS fields,
               [replace(lower(name), ' ', '_') FOR name IN {fields("header_line")}] AS names
        FROM {relation} JOIN source_files USING (file_id)
        WHERE trim(line_text, ' ') <> ''
    )"""


def extract_source_columns_sql(relation: str) -> str:
    """Return SQL that extends ``split_lines_sql`` with each source column as a string."""
    select_list = ", ".join(
        f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
        for name in SOURCE_COLUMNS
    )
    return f"(SELECT *, {select_list} FROM {split_lines_sql(relation)})"


def parse_numeric_columns_sql(relation: str) -> str:
    """Return SQL that parses the row_id and sales strings as numbers."""
    return f"""(
        SELECT * REPLACE (
            CASE WHEN regexp_full_match(row_id, {INTEGER_PATTERN}) THEN TRY_CAST(row_id AS BIGINT) END AS row_id,
            CASE WHEN regexp_full_match(sales, {DECIMAL_PATTERN}) THEN TRY_CAST(sales AS DOUBLE) END AS sales
        )
        FROM {relation}
    )"""


HEADER_FIELDS = f"""(
    SELECT *, replace(lower(header_name), ' ', '_') AS column_name
    FROM (
        SELECT file_id, arrived_at, CAST(generate_subscripts(names, 1) AS INT) AS field_no, unnest(names) AS header_name
        FROM (SELECT *, {fields("header_line")} AS names FROM source_files)
    )
)"""

SPLIT_LINES = split_lines_sql("source_lines")
EXTRACTED_LINES = extract_source_columns_sql("source_lines")
DELIVERED_ROWS = f"(SELECT {SOURCE_COLUMN_LIST}, {folder('file_path')} AS file_path FROM {parse_numeric_columns_sql(EXTRACTED_LINES)})"

FOLDER_LINE_COUNTS = f"""(
    SELECT {folder("file_path")} AS folder, count(*) FILTER (trim(line_text, ' ') <> '') AS source_rows
    FROM source_files LEFT JOIN source_lines USING (file_id)
    GROUP BY 1
)"""

DATED_BRONZE = parse_date_columns_sql("bronze_lines")

DATED_SILVER = f"""(
    SELECT * REPLACE ({parse_iso_date_sql("order_date")} AS order_date, {parse_iso_date_sql("ship_date")} AS ship_date) FROM silver_lines
)"""

CURRENT_LINES = deduplicate_lines_sql(DATED_SILVER)
