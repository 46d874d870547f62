"""CSV exports that round-trip losslessly.

Files follow RFC 4180 and have a header. Null is an empty field and an empty string is ``""``; whitespace is preserved.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV files, each with a header. The output directory must not exist."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by ``write_export``, failing on malformed records."""
    # nullValue defaults to the empty string, which would also read "" as null.
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=None)
        .csv(path)
    )
