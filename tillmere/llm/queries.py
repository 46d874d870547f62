"""Corpus operators configured with production parameters. Each takes a SparkSession and a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmere.llm.boilerplate import remove_boilerplate
from tillmere.llm.bpe import BytePairTokenizer, round_trip
from tillmere.llm.decontamination import flag_contaminated
from tillmere.llm.frames import text_or_empty
from tillmere.llm.language_model import score_documents
from tillmere.llm.license_texts import KEY_PHRASES, TEMPLATES
from tillmere.llm.licenses import scan_licenses
from tillmere.llm.minhash import find_near_duplicates
from tillmere.llm.ngram_counts import train_language_model
from tillmere.llm.pii import PATTERNS, detect_pii, fit_tagger
from tillmere.llm.pii_examples import generate_weak_examples
from tillmere.llm.quality import fit_quality, score_quality
from tillmere.llm.search import quantize_vectors, search_top_k
from tillmere.llm.sharding import assign_shards, text_size_bytes
from tillmere.llm.tables import document_site_columns, read_table

QUERY_ID_STEP = 100
FOLDS, HELD_OUT_FOLD = 5, 1
NUM_SHARDS = 16


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for each vector whose id is divisible by 100."""
    vectors = quantize_vectors(read_table(spark, folder, "embeddings"))
    top_k_df = search_top_k(
        vectors.where(F.col("id") % QUERY_ID_STEP == 0), vectors, k=10, skip_own_id=True
    )
    return top_k_df.withColumnRenamed("id", "vec_id")


def compute_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 checksums of its token ids and decoded text."""
    return round_trip(
        read_table(spark, folder, "documents"), BytePairTokenizer.load()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates by pairs of words, and whether it is the one to keep."""
    return find_near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a checksum of the regex matches."""
    docs = read_table(spark, folder, "documents")
    return detect_pii(docs, fit_tagger(generate_weak_examples(docs))).select(
        "doc_id",
        *[_count_pattern_spans(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(_serialize_spans("pattern_spans"), 256).alias("base_sha256"),
        _serialize_spans("spans").alias("spans"),
    )


def score_with_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a trigram model trained on an 80% split."""
    docs = read_table(spark, folder, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = train_language_model(docs.where(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def assign_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents in id order to 16 shards of roughly equal byte size, and include each text's checksum."""
    docs = read_table(spark, folder, "documents")
    metadata_df = docs.select(
        "doc_id",
        text_size_bytes().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(metadata_df, NUM_SHARDS, size=F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines shared by many sources and return each document's cleaned text and removed line count."""
    return remove_boilerplate(
        read_table(spark, folder, "documents").select("doc_id", "source", "text")
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels, with the count and positions of its key phrase matches."""
    key_phrase_ids = [TEMPLATES.index(phrase) for phrase in KEY_PHRASES]
    key_phrase_spans = F.filter(
        "spans", lambda span: span["template"].isin(key_phrase_ids)
    )
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(key_phrase_spans).cast("long").alias("n_base"),
        F.array_min(key_phrase_spans["start_word"]).alias("first_word"),
        F.array_max(key_phrase_spans["start_word"]).alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(key_phrase_spans["label"])), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def detect_benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that leak benchmark items and report the matching items."""
    return flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities and its ``keep`` flag."""
    docs = read_table(spark, folder, "documents")
    classifiers = fit_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, classifiers, document_site_columns()).drop("text_hash")


def _count_pattern_spans(kind: str) -> Column:
    return F.size(F.filter("pattern_spans", lambda span: span["kind"] == kind)).cast(
        "long"
    )


def _serialize_spans(spans_column: str) -> Column:
    return F.array_join(
        F.transform(
            spans_column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
