"""Read order line tables written by external loaders, where column names and types may differ between files.

Spark's schema merging handles differing columns but not conflicting types, so files are grouped by schema and each
group is scanned separately.
"""

import re
from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmere.columns import (
    AUDIT_COLUMNS,
    LINE_COLUMNS,
    LINE_SCHEMA,
    PARTITION_COLUMNS,
    PARTITION_SCHEMA,
)
from tillmere.functions.names import normalize_column_name
from tillmere.session import settings
from tillmere.sources.folders import Location, build_literal_path_reader
from tillmere.sources.lines import (
    BRONZE_SCHEMA,
    cast_to_string,
    cast_to_standard_type,
    require_line_key,
)
from tillmere.sources.tables import get_listing_settings

# Spark includes the write's UUID in each part file name, and all files from one write share a schema.
WRITE_ID_PATTERN = re.compile(
    r"/part-[0-9]+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})[^/]*\Z"
)


def scan_by_schema(spark: SparkSession, path: str) -> list[DataFrame]:
    """Return one DataFrame per distinct file schema, including partition columns. Reads one Parquet footer per write."""
    root = Location(spark, path)
    files_by_write = defaultdict(list)
    files_by_schema = defaultdict(list)
    if not root.exists():
        raise FileNotFoundError(f"there is no table at {path}")
    if root.is_file():
        return [spark.read.parquet(path)]
    with settings(spark, get_listing_settings(spark)):
        listing_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
        for (file,) in listing_df.select("path").collect():
            files_by_write[
                match[1] if (match := WRITE_ID_PATTERN.search(file)) else file
            ].append(file)
        for files in files_by_write.values():
            file_schema = (
                build_literal_path_reader(spark)
                .option("basePath", path)
                .parquet(files[0])
                .schema
            )
            fields = (
                (
                    PARTITION_SCHEMA[field.name]
                    if field.name in PARTITION_COLUMNS
                    else field
                )
                for field in file_schema
            )
            files_by_schema[tuple(fields)] += files
        return [
            build_literal_path_reader(spark)
            .option("basePath", path)
            .schema(StructType(list(fields)))
            .parquet(*files)
            for fields, files in files_by_schema.items()
        ]


def union_standardized_scans(spark: SparkSession, scans: list[DataFrame]) -> DataFrame:
    """Union the results of ``scan_by_schema`` with standard names and types, leaving partition columns as stored.

    If several columns in a file normalize to the same name, the first is used. Extra source columns are cast to string
    regardless of their inferred types, to match subsequent loads.
    """
    standardized_dfs = [_standardize_scan(df) for df in scans] or [
        spark.createDataFrame([], BRONZE_SCHEMA)
    ]
    require_line_key({name for df in standardized_dfs for name in df.columns})
    empty_df = spark.range(0).select(
        [F.lit(None).cast(field.dataType).alias(field.name) for field in LINE_SCHEMA]
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        standardized_dfs,
        empty_df,
    )


def _standardize_scan(df: DataFrame) -> DataFrame:
    exprs_by_name = {}
    for field in df.schema:
        name = normalize_column_name(field.name)
        is_known_column = name in (*LINE_COLUMNS, *AUDIT_COLUMNS, *PARTITION_COLUMNS)
        exprs_by_name.setdefault(
            name,
            cast_to_standard_type(field) if is_known_column else cast_to_string(field),
        )
    return df.select([expr.alias(name) for name, expr in exprs_by_name.items()])
