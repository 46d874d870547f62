"""Convert raw documents to token IDs: filter, strip boilerplate, deduplicate, decontaminate and tokenize.

Each stage takes a session, the previous stage's output, and the corpus directory. Its result is materialized as
Parquet in the shared scratch space, so losing an executor does not recompute earlier stages. Once the result is
written, the stage's input and intermediate tables are deleted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmere.llm.boilerplate import remove_boilerplate
from tillmere.llm.bpe import BytePairTokenizer, round_trip
from tillmere.llm.decontamination import decontaminate
from tillmere.llm.minhash import drop_near_duplicates
from tillmere.llm.quality import filter_quality, fit_quality
from tillmere.llm.tables import document_site_columns, read_table
from tillmere.sources.scratch import materialize_with_cleanup


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, toxic and wordless documents (including null texts) using a model trained on ``labels``."""
    return filter_quality(
        docs,
        fit_quality(docs, read_table(spark, sf_dir, "labels")),
        document_site_columns(),
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified texts. All other rows and columns are unchanged.
    """
    cleaned = remove_boilerplate(
        docs.select(
            "doc_id", "source", "text", F.struct("*").dropFields("text").alias("row")
        )
    )
    is_modified = F.col("removed_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
    filtered = cleaned.where(~is_modified | F.col("text").rlike(r"\S"))
    updated = filtered.withColumn("row", F.col("row").withField("n_chars", n_chars))
    return updated.select("text", "row.*").to(docs.schema.toNullable())


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, that with the least id, of each group of near duplicates. Wordless texts all stay."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from ``benchmark``. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and decoded-text checksum. A null text has no tokens."""
    return round_trip(docs, BytePairTokenizer.load()).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    return _run_stages(spark, sf_dir, len(STAGES))


def _run_stages(spark: SparkSession, sf_dir: str, num_stages: int) -> DataFrame:
    if not num_stages:
        return read_table(spark, sf_dir, "documents")
    name, stage = STAGES[num_stages - 1]
    return materialize_with_cleanup(
        spark,
        lambda: stage(spark, _run_stages(spark, sf_dir, num_stages - 1), sf_dir),
        name,
    )
