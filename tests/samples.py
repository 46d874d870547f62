"""Small test datasets and helpers. All names, IDs and malformed lines are synthetic."""

import csv
import io
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillmere.columns import LINE_SCHEMA, SOURCE_COLUMNS
from tillmere.sources.deliveries import ArchivedDeliveries

LINE_ARROW_SCHEMA = to_arrow_schema(LINE_SCHEMA)
FILE_ARROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_path": pa.string(),
        "arrived_at": pa.timestamp("us"),
        "header_line": pa.string(),
    }
)
RAW_LINE_ARROW_SCHEMA = pa.schema(
    {"line_id": pa.int64(), "file_id": pa.int64(), "line_text": pa.string()}
)

SHORT_HEADER = "Row ID,Order ID,Product ID,Order Date,Ship Date,Sales"

# Keep cardinality low so that random rows often produce duplicate keys and ties.
EDGE_CASE_VALUES = {
    "row_id": [None, -1, 1, 2, 2, 9, 10, 2**20 - 1, 2**20, 2**21, 2**40, 2**63 - 1],
    "order_id": [None, "", "a", "A", "A ", *[f"O{i}" for i in range(14)]],
    "ship_mode": [None, "", "Ground", "Ground", "ground ", "Air"],
    "customer_id": [None, "", "c1", *[f"C{i}" for i in range(9)], "～", "😀"],
    "customer_name": [
        *[None, "", " ", "Cher", 'Zoë "Z", Jr', "李 明"],
        *["Ann Lee", " Ann Lee", "Ann  Lee", "Ann Lee  ", "Ann Lee Roy"],
    ],
    "segment": [None, "", "Home", "Home", "Firm"],
    "country": [None, "Norland", "Norland", "Sudland"],
    "city": [None, "  ", "Port, Upper", "Åby", "A\\B"],
    "postal_code": [None, "00501", "12345"],
    "product_id": [None, "P1", "P1", "P2", "p2", "～", "😀"],
    "category": [None, "", "Tools", "Bed, Bath"],
    "product_name": [None, 'Desk "X", big', "Tape S\\M\\L", "x" * 5000],
    "sales": [None, 0.0, -3.5, 0.00005, 0.125, 19.99, 19.99, 250.0, 1e6],
}
EDGE_CASE_SOURCE_DATES = [
    *[None, "", "8/11/2024", "2024-09-05", " 05/09/2024", "5.9.2024 10:30"],
    *["31/02/2024", "29/02/2023", "01/01/0000", "٠٥/٠٩/٢٠٢٤"],
]
EDGE_CASE_ISO_DATES = [
    *[
        None,
        "",
        "2023-6-5",
        "05/06/2023",
        "2023-06-05 ",
        "2023-06-05\n",
        "2023-06-05T00",
    ],
    *["2023-02-29", "0000-01-01"],
]
EDGE_CASE_NUMBERS = [
    *["+7", "007", "27.", ".5", "1e3", "2147483648"],
    *[" 1", "12,50", "NaN", "1d", "0x1F", "9223372036854775808", "-", "."],
]
MALFORMED_LINES = [
    *["", "   ", "\t", "END OF EXPORT", ",,,", "1;O1;05/09/2024", "#7,O1"],
    *['"', '""', '7,O1,"', '7,O1,"cut ""off'],
]

AS_OF = date(2024, 3, 3)
SILVER_DAYS = [
    *[AS_OF - timedelta(days) for days in (0, 1, 30, 31, 180, 181, 365, 366)],
    *map(
        date.fromisoformat,
        [
            "2023-05-06",
            "2023-06-05",
            "2023-06-06",
            "2023-11-14",
            "2023-11-15",
            "2024-01-15",
        ],
    ),
]
BRONZE_DAYS = list(
    map(
        date.fromisoformat,
        [
            "2024-02-29",
            "2024-08-31",
            "2024-09-01",
            "2024-09-30",
            "2024-10-01",
            "2025-03-31",
        ],
    )
)
LOAD_TIMES = [
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 9, 30, 23, 59, 59, 999999),
    datetime(2024, 10, 1),
    datetime(2024, 10, 1, 6),
    datetime(2025, 4, 1),
    datetime(2025, 5, 5, 1, 2, 3, 4),
]


def line(**overrides: object) -> dict:
    """Build an order line from default values and the given overrides."""
    defaults = {
        "row_id": 1,
        "order_id": "O1",
        "product_id": "P1",
        "customer_id": "C1",
        "customer_name": "Ann Lee",
        "sales": 1.0,
        "file_path": "web/1/",
        "execution_datetime": datetime(2024, 10, 1),
    }
    return defaults | overrides


def make_lines_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of order lines."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), LINE_ARROW_SCHEMA), LINE_SCHEMA
    )


def make_archived_deliveries(
    spark: SparkSession, files: Mapping[str, Sequence[str]]
) -> ArchivedDeliveries:
    """Build archived deliveries from a mapping of file path to lines, header first."""
    files_table, lines_table = _build_archive_tables(files)
    schema = (
        "file_id long, file_path string, arrived_at timestamp_ntz, header_line string"
    )
    return ArchivedDeliveries(
        spark.createDataFrame(files_table, schema), spark.createDataFrame(lines_table)
    )


def write_landing_files(folder: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write CSV files into a landing area and return its path."""
    for name, text_lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("".join(f"{text}\n" for text in text_lines))
    return str(folder)


def data_files(folder: Path | str) -> set[str]:
    """Return a table's relative Parquet file paths. Files are immutable, so equal paths imply unchanged data."""
    paths = [path.relative_to(folder) for path in Path(folder).rglob("*.parquet")]
    return {str(path) for path in paths if not path.parts[0].startswith(("_", "."))}


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_snapshot(
    folder: Path,
    files: Mapping[str, Sequence[str]] | None = None,
    bronze: Sequence[Mapping] = (),
    silver: Sequence[Mapping] = (),
    erased_ids: Sequence[str | None] = (),
) -> str:
    """Write the snapshot tables as Parquet and return the folder path."""
    files_table, lines_table = _build_archive_tables(files or {})
    pq.write_table(files_table, folder / "source_files.parquet")
    pq.write_table(lines_table, folder / "source_lines.parquet")
    pq.write_table(
        pa.Table.from_pylist(list(bronze), LINE_ARROW_SCHEMA),
        folder / "bronze_lines.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(list(silver), LINE_ARROW_SCHEMA),
        folder / "silver_lines.parquet",
    )
    pq.write_table(
        pa.table({"customer_id": pa.array(erased_ids, pa.string())}),
        folder / "erasure_requests.parquet",
    )
    return str(folder)


def write_edge_case_snapshot(folder: Path, seed: int = 7) -> str:
    """Write a snapshot with nulls, ties, duplicates, near-duplicate text, malformed lines and window-boundary dates."""
    rng = random.Random(seed)
    source_dates = [
        day.strftime("%d/%m/%Y") for day in BRONZE_DAYS
    ] * 5 + EDGE_CASE_SOURCE_DATES
    iso_dates = [day.isoformat() for day in SILVER_DAYS] * 3 + EDGE_CASE_ISO_DATES
    extreme_rows = [
        line(
            order_id=f"X{sales}",
            customer_id=f"X{sales}",
            order_date="2023-06-06",
            ship_date="9999-12-31",
            sales=sales,
        )
        | dict.fromkeys(["segment", "country", "category"], "Extreme")
        for sales in (math.nan, math.inf, -1e15)
    ]
    linked_customer_rows = [
        line(
            order_id=f"L{i // 2}",
            customer_id=f"L{(i + 1) // 2 * 7 % 23}",
            customer_name=None,
        )
        for i in range(40)
    ]
    rows_with_outlier = [
        line(
            order_id=f"S{i}",
            product_id="S",
            order_date="2023-06-06",
            sales=1990.0 if i == 0 else 19.9,
        )
        for i in range(40)
    ]
    silver = (
        _edge_case_lines(rng, iso_dates, 900)
        + extreme_rows
        + linked_customer_rows
        + rows_with_outlier
    )
    files = _edge_case_files(rng, source_dates)
    bronze = _edge_case_lines(rng, source_dates, 900)
    return write_snapshot(
        folder,
        files,
        bronze,
        silver,
        [None, "", " ", "C1", "C1", " c2 ", "C3\t", "😀", "unknown"],
    )


def _edge_case_lines(
    rng: random.Random, dates: Sequence[str | None], num_rows: int
) -> list[dict]:
    values_by_column = EDGE_CASE_VALUES | {
        "order_date": dates,
        "ship_date": dates,
        "file_path": ["web/1/", "call centre/1/", "gone/", "Web/2/", "empty/"],
        "execution_datetime": LOAD_TIMES,
    }
    rows = [
        {name: rng.choice(values) for name, values in values_by_column.items()}
        for _ in range(num_rows // 2)
    ]
    while len(rows) < num_rows:
        resampled_columns = rng.sample(sorted(values_by_column), rng.randrange(4))
        rows.append(
            rng.choice(rows)
            | {name: rng.choice(values_by_column[name]) for name in resampled_columns}
        )
    return rows + [line(order_date=dates[0], file_path="sound/")]


def _edge_case_files(
    rng: random.Random, dates: Sequence[str | None]
) -> dict[str, list[str]]:
    base_header = [name.replace("_", " ").title() for name in SOURCE_COLUMNS]
    headers = {
        "web/1/a.csv": base_header,
        "web/2/a.csv": [
            *reversed(SOURCE_COLUMNS),
            "Sub-Category",
            " Ref.  No",
            "Agent Note",
            "agent_note",
            "a,`b`",
        ],
        "call centre/1/a b.csv": [
            name.upper() for name in base_header if name != "Postal Code"
        ]
        + ["sales"],
        "top.csv": [*base_header, "Year", "File Path", "", "Reason", "Fields"],
        "web/2/later.csv": base_header,
        "odd//%20*[1]:ü/_a.csv": base_header[:-1],
    }
    files = {"empty/a.csv": ["Order ID,Never Filled", " "]}
    for path, header in headers.items():
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        records = [header, header]
        for row in _edge_case_lines(rng, dates, 60):
            if rng.random() < 0.3:
                row = row | {
                    rng.choice(["row_id", "sales"]): rng.choice(EDGE_CASE_NUMBERS)
                }
            record = [
                row.get(name.lower().replace(" ", "_"), rng.choice(["", "1", "2"]))
                for name in header
            ]
            records.append(record + ["surplus"] * (rng.random() < 0.1))
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(records)
        csv_lines = buffer.getvalue().splitlines()
        files[path] = (
            csv_lines
            + [text[: rng.randrange(min(len(text), 90))] for text in csv_lines[2:12]]
            + MALFORMED_LINES
        )
    return files


def _build_archive_tables(
    files: Mapping[str, Sequence[str]],
) -> tuple[pa.Table, pa.Table]:
    file_rows, line_rows = [], []
    for file_id, (path, (header, *data_lines)) in enumerate(files.items()):
        arrived_at = datetime(2025, 6, 27) + timedelta(days=file_id)
        file_rows.append(
            {
                "file_id": file_id,
                "file_path": path,
                "arrived_at": arrived_at,
                "header_line": header,
            }
        )
        for text in data_lines:
            line_rows.append(
                {"line_id": 3 * len(line_rows), "file_id": file_id, "line_text": text}
            )
    return pa.Table.from_pylist(file_rows, FILE_ARROW_SCHEMA), pa.Table.from_pylist(
        line_rows, RAW_LINE_ARROW_SCHEMA
    )
