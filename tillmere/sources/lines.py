"""The bronze and silver order line tables.

Both have the same columns and partitions. Bronze keeps dates in their source format; silver stores ISO date strings.
"""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    FractionalType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from tillmere.columns import (
    AUDIT_SCHEMA,
    LINE_COLUMNS,
    LINE_KEY,
    LINE_SCHEMA,
    REPAIRED_FROM,
    PARTITION_COLUMNS,
    PARTITION_SCHEMA,
    build_schema,
)
from tillmere.functions.dates import Day, is_in_dates, iso_date, source_date, to_utc_ntz
from tillmere.functions.names import column, normalize_column_name
from tillmere.functions.numbers import (
    decimal_number,
    to_exact_bigint,
    to_decimal_string,
    whole_number,
)
from tillmere.sources.folders import FILES_PER_BATCH, Location, build_file_stream_reader
from tillmere.sources.layouts import DateColumnLayout, YearMonthDayLayout
from tillmere.sources.tables import REWRITE, REWRITTEN_PREFIX, Table

# Table paths relative to the data lake root.
BRONZE_FOLDER = "bronze/sales"
SILVER_FOLDER = "silver/sales"

BRONZE_SCHEMA = build_schema(LINE_SCHEMA, PARTITION_SCHEMA)
SILVER_SCHEMA = build_schema(LINE_SCHEMA, AUDIT_SCHEMA, PARTITION_SCHEMA)
QUARANTINE_SCHEMA = build_schema(
    line_id="long", file_path="string", line_text="string", reason="string"
)
SUPERSEDED_SCHEMA = build_schema(LINE_SCHEMA, AUDIT_SCHEMA, order_month="date")

# Types are fixed rather than inferred per load: inference strips leading zeros from postal codes, and one malformed
# value could produce a type that breaks Parquet schema merging with earlier loads. All other columns remain strings.
NUMBER_PARSERS = {"row_id": whole_number, "sales": decimal_number}
POSTAL_DIGITS = 5
SHORT_POSTAL_CODE_PATTERN = r"\A[0-9]{1,4}\z"


def bronze_table(spark: SparkSession, path: str) -> Table:
    """Return the bronze table at ``path``."""
    return Table(spark, path, BRONZE_SCHEMA, YearMonthDayLayout(source_date))


def silver_table(spark: SparkSession, path: str) -> Table:
    """Return the silver table at ``path``."""
    return Table(spark, path, SILVER_SCHEMA, YearMonthDayLayout(iso_date))


def get_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table, which holds source lines rejected by a strict load."""
    return Table(spark, path, QUARANTINE_SCHEMA)


def get_repaired_bronze_table(spark: SparkSession, bronze_path: str) -> Table:
    """Return the bronze table with the ``mended_from`` column, which is null for rows loaded without repair."""
    return replace(
        bronze_table(spark, bronze_path),
        schema=build_schema(BRONZE_SCHEMA, **{REPAIRED_FROM: "string"}),
    )


def build_line_origin() -> Column:
    """Build the ``file_path:line_id`` reference to a quarantined line, as stored in ``mended_from``."""
    return F.concat_ws(":", "file_path", "line_id")


def get_superseded_table(silver: Table) -> Table:
    """Return the table of silver rows superseded by merges. Bronze may no longer have them when a load is rolled back."""
    return silver.companion(
        "displaced", SUPERSEDED_SCHEMA, DateColumnLayout("order_month")
    )


def read_bronze(
    spark: SparkSession, path: str, days: Collection[Day] | None = None
) -> DataFrame:
    """Read bronze with schema merging, optionally restricted to the given order dates."""
    return _read_lines(bronze_table(spark, path), days)


def read_silver(
    spark: SparkSession, path: str, days: Collection[Day] | None = None
) -> DataFrame:
    """Read silver with schema merging, optionally restricted to the given order dates."""
    return _read_lines(silver_table(spark, path), days)


def stream_lines(table: Table, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the standard columns from files added to bronze or silver.

    When a job rewrites a file, the old file may be deleted before it is read, and its rows are replayed from the new
    one. The streaming jobs that maintain silver and gold tolerate this.
    """
    reader = (
        build_file_stream_reader(table.spark, files_per_batch)
        .schema(table.schema)
        .option("ignoreMissingFiles", True)
    )
    return reader.parquet(table.path).select(*LINE_COLUMNS)


def stream_lines_once(
    table: Table, checkpoint_path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Like ``stream_lines``, but prevent double counting by failing on any rewrite since the checkpoint was first used."""
    baseline_file = Location(table.spark, checkpoint_path) / "last-rewrite"
    if not baseline_file.read_text():
        baseline_file.write_text(str(table.journal.noted(REWRITE) or 0))
    sequence_number = F.regexp_extract(
        "_metadata.file_name", f"^{REWRITTEN_PREFIX}([0-9]+)-", 1
    ).try_cast("long")
    message = f"{table.path} was rewritten, so its rows would count twice; start with a new checkpoint and target"
    rewrite_guard = F.when(
        sequence_number > int(baseline_file.read_text()), F.raise_error(F.lit(message))
    ).otherwise(True)
    stream_df = (
        build_file_stream_reader(table.spark, files_per_batch)
        .schema(table.schema)
        .parquet(table.path)
    )
    return stream_df.where(rewrite_guard).select(*LINE_COLUMNS)


def conform_schema(df: DataFrame) -> DataFrame:
    """Conform order lines from any writer to the standard column names and types.

    Standard columns come first, followed by any extra columns. Columns that normalize to the same name, such as
    ``Product ID`` in one file and ``product_id`` in another, are coalesced. Partition columns are dropped because
    tables derive them from the order date on write.
    """
    exprs_by_name = defaultdict(list)
    for field in df.schema:
        exprs_by_name[normalize_column_name(field.name)].append(
            cast_to_standard_type(field)
        )
    require_line_key(exprs_by_name)
    for field in LINE_SCHEMA:
        exprs_by_name.setdefault(field.name, [F.lit(None).cast(field.dataType)])
    extra_columns = sorted(exprs_by_name.keys() - {*LINE_COLUMNS, *PARTITION_COLUMNS})
    return df.select(
        [
            F.coalesce(*exprs_by_name[name]).alias(name)
            for name in (*LINE_COLUMNS, *extra_columns)
        ]
    )


def require_line_key(column_names: Collection[str]) -> None:
    """Raise ValueError unless the normalized column names include the order line key and ``row_id``."""
    if missing := [name for name in (*LINE_KEY, "row_id") if name not in column_names]:
        raise ValueError(f"these aren't order lines: they lack {', '.join(missing)}")


def cast_to_string(field: StructField) -> Column:
    """Cast a column to string, formatting floating-point values in their shortest plain decimal form."""
    col = column(field.name)
    return (
        to_decimal_string(col)
        if isinstance(field.dataType, FloatType | DoubleType)
        else col.cast("string")
    )


def cast_to_standard_type(field: StructField) -> Column:
    """Cast a column to its standard type. Strings are parsed as strictly as in CSV; numeric postal codes are zero-padded."""
    name = normalize_column_name(field.name)
    col = column(field.name)
    if name not in LINE_COLUMNS or field.dataType == LINE_SCHEMA[name].dataType:
        return col
    match name, field.dataType:
        case ("row_id" | "sales", StringType()):
            return NUMBER_PARSERS[name](col)
        case ("row_id", FractionalType()):
            return to_exact_bigint(col)
        case ("postal_code", NumericType()):
            postal_code = cast_to_string(field)
            return F.when(
                postal_code.rlike(SHORT_POSTAL_CODE_PATTERN),
                F.lpad(postal_code, POSTAL_DIGITS, "0"),
            ).otherwise(postal_code)
        case (_, TimestampType()):
            col = to_utc_ntz(col)
        case _ if LINE_SCHEMA[name].dataType == StringType():
            return cast_to_string(field)
    return col.try_cast(LINE_SCHEMA[name].dataType)


def _read_lines(table: Table, days: Collection[Day] | None) -> DataFrame:
    if days is None or table.is_partitioned():
        return conform_schema(table.read_merged(days))
    # Partition pruning isn't possible on an unpartitioned extract, so filter the rows instead.
    return conform_schema(table.read_merged()).where(
        is_in_dates(table.layout.parse("order_date"), days)
    )
