"""The landing area: a directory tree of plain or compressed CSV files."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tillmere.functions.csv_lines import is_blank
from tillmere.functions.dates import to_utc_ntz
from tillmere.session import EXECUTION_SETTINGS, settings
from tillmere.sources.deliveries import Deliveries
from tillmere.sources.folders import (
    FILES_PER_BATCH,
    Location,
    build_file_stream_reader,
    join_path,
    build_literal_path_reader,
)
from tillmere.sources.scratch import materialize, new_scratch_path
from tillmere.sources.tables import get_listing_settings

# In a restored landing area, this table holds each file's original path and arrival time.
MANIFEST_PATH = "_manifest/files"
LINES_PER_CHUNK = 1_000_000

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class LandedDeliveries(Deliveries):
    """Deliveries in a landing area, where ``file_id`` is a file's URI and ``location`` is the path used to read it."""

    reader: DataFrameReader

    @cached_property
    def headers(self) -> DataFrame:
        """Each file's header and the ``line_count`` used to reconcile a load, computed in one pass without parsing."""
        is_header = F.col("line_id") == 0
        # Group by the header text instead of aggregating it, so the large aggregation needs no sort.
        grouped = self._numbered_lines.groupBy(
            "file_id", F.when(is_header, F.col("line_text")).alias("header_line")
        )
        counts_df = grouped.agg(
            F.count_if(~is_header & ~is_blank("line_text")).alias("line_count")
        )
        per_file_df = counts_df.groupBy("file_id").agg(
            *[F.max(name).alias(name) for name in ("header_line", "line_count")]
        )
        return materialize(self.files.join(per_file_df, "file_id"), "headers")

    @property
    def raw_lines(self) -> DataFrame:
        return self._numbered_lines.where(F.col("line_id") > 0)

    def _lines_per_file(self) -> DataFrame:
        return self.headers.select("file_id", "line_count")

    @cached_property
    def _numbered_lines(self) -> DataFrame:
        """All lines from the selected files only. As with any file scan, the paths are held on the driver."""
        uri = F.col("_metadata.file_path")
        text_df = self.reader.text(
            [file.location for file in self.files.select("location").collect()]
        )
        # A split's line count is less than twice its size in bytes, so IDs increase within a file. ID 0 is the header.
        line_id = (
            2 * F.col("_metadata.file_block_start")
            + F.monotonically_increasing_id() % _ROWS_PER_TASK
        )
        numbered_df = text_df.select(
            uri.alias("file_id"),
            line_id.alias("line_id"),
            F.col("value").alias("line_text"),
        )
        # The union binds the result to the caller's session, while the scan keeps its own session's split size.
        return (
            self.spark.range(0)
            .toDF("line_id")
            .unionByName(numbered_df, allowMissingColumns=True)
        )


def read_landing(
    spark: SparkSession, path: str, files_df: DataFrame | None = None
) -> LandedDeliveries:
    """Read the files under a directory, identified by relative path. Names that start with _ or a dot are skipped.

    Pass ``files_df`` to restrict the read to a micro-batch from ``stream_landing``.
    """
    root = _require_existing_path(spark, path)
    if files_df is None:
        with settings(spark, get_listing_settings(spark)):
            files_df = _build_file_metadata(
                spark.read.format("binaryFile")
                .option("recursiveFileLookup", True)
                .load(path),
                root,
            )
    # Source files may use any line ending, but a carriage return in an archived line is data.
    line_sep_options = {"lineSep": "\n"} if _is_restored(root) else {}
    reader = build_literal_path_reader(_build_text_scan_session(spark)).options(
        recursiveFileLookup=True, **line_sep_options
    )
    # Spark estimates a listing at the total size of its files. Materializing it shows it is small enough to broadcast.
    return LandedDeliveries(materialize(files_df, "files"), reader)


def stream_landing(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream file metadata from a directory, listing each file once regardless of age. File contents aren't read."""
    root = _require_existing_path(spark, path)
    reader = (
        build_file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_LISTING_SCHEMA)
    )
    return _build_file_metadata(
        reader.option("recursiveFileLookup", True).load(path), root
    )


def restore_landing(
    deliveries: Deliveries, path: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Restore archived deliveries as CSV files in a new directory that ``read_landing`` can read.

    Large files are split into chunks, each with the original header, to avoid skew between write tasks.
    """
    spark = deliveries.spark
    manifest_path = join_path(path, MANIFEST_PATH)
    if Location(spark, path).exists():
        raise FileExistsError(f"{path} exists already")
    file_counts_df = deliveries.headers.join(
        deliveries.raw_lines.groupBy("file_id").count(), "file_id", "left"
    )
    manifest_df = file_counts_df.withColumn(
        "pieces", F.greatest(F.ceil(F.col("count") / lines_per_piece), F.lit(1))
    )
    manifest_df.write.parquet(manifest_path)
    files_df = spark.read.schema(manifest_df.schema).parquet(manifest_path)

    chunk_index = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    headers_df = files_df.select(
        "file_id", chunk_index.alias("piece"), F.col("header_line").alias("line_text")
    )
    lines_df = deliveries.raw_lines.join(
        files_df.select("file_id", "pieces"), "file_id"
    ).select(
        "file_id",
        F.pmod(F.xxhash64("line_id"), "pieces").alias("piece"),
        "line_text",
        "line_id",
    )
    output_df = (
        lines_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition("file_id", "piece")
        .sortWithinPartitions("file_id", "piece", F.asc_nulls_first("line_id"))
        .drop("line_id")
    )
    with settings(spark, EXECUTION_SETTINGS):
        output_df.write.mode("append").partitionBy("file_id", "piece").option(
            "maxRecordsPerFile", 0
        ).text(path)


def restore_landing_to_scratch(deliveries: Deliveries) -> str:
    """Restore archived deliveries to a landing area in scratch space and return its path."""
    path = new_scratch_path(deliveries.spark, "landing")
    restore_landing(deliveries, path)
    return path


def _require_existing_path(spark: SparkSession, path: str) -> Location:
    root = Location(spark, path)
    if not root.exists():
        raise FileNotFoundError(f"there is no landing area at {path}")
    return root


def _is_restored(root: Location) -> bool:
    return not root.is_file() and (root / MANIFEST_PATH).exists()


def _build_file_metadata(listing_df: DataFrame, root: Location) -> DataFrame:
    """Build the file metadata for ``LandedDeliveries``. Restored files keep their original paths and arrival times."""
    relative_path = F.substr("path", F.lit(len(root.qualified()) + 2))
    files_df = listing_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.coalesce(F.nullif(relative_path, F.lit("")), F.lit(root.name)).alias(
            "file_path"
        ),
        to_utc_ntz("modificationTime").alias("arrived_at"),
        F.col("path").alias("location"),
    )
    if not _is_restored(root):
        return files_df
    manifest_df = root.spark.read.parquet((root / MANIFEST_PATH).path).select(
        F.concat(F.lit("file_id="), "file_id").alias("folder"),
        "file_path",
        "arrived_at",
    )
    chunks_df = files_df.select(
        "file_id", "location", F.substring_index("file_path", "/", 1).alias("folder")
    )
    return chunks_df.join(manifest_df, "folder").drop("folder")


def _build_text_scan_session(spark: SparkSession) -> SparkSession:
    """Clone the session, configured for one file split per task so that a task's first row is its split's first line.

    Use it only for the text scan. Other scans should still pack small files into shared partitions.
    """
    scan_session = spark.newSession()
    inherited_conf = scan_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        # Non-Spark keys, such as object store settings, are forwarded to Hadoop.
        if inherited_conf.get(key) != value and (
            spark.conf.isModifiable(key) or not key.startswith("spark.")
        ):
            scan_session.conf.set(key, value)
    scan_session.conf.set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    for key, value in get_listing_settings(spark).items():
        scan_session.conf.set(key, value)
    return scan_session
