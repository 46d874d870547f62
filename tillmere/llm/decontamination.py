"""Detect benchmark contamination in a corpus, including items with substituted numbers, names and units.

Texts are normalized to *templates* by replacing each number, name and unit with a typed placeholder. Sliding windows
(word n-grams) of both the verbatim text and the template are hashed and joined to the benchmark's windows. A
template match counts only if its slots are substituted consistently: "Ann gives to Bob" may become "Cem gives to
Dee", but a third name can't take over halfway through.

Verbatim matching ignores case and punctuation. Any capitalised word is treated as a name, since a name may start a
sentence. A multi-word name or number, such as Mary Lou or twenty-five, fills one slot. Only built-in Spark
functions are used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmere.llm.frames import ROW_KEY, row_key, text_or_empty, exclude_rows
from tillmere.operators.joins import null_safe_join
from tillmere.sources.scratch import materialize

WINDOW_WORDS = 8
MIN_ITEM_WORDS = 4
MIN_MATCHED_WORDS = 13
MIN_COVERAGE = 0.6
SEGMENT_WORDS = 128
# With 64-bit blocks, a benchmark of ten million windows gives a false positive rate of about 1 in 300.
BLOOM_FILTER_BLOCKS = 1 << 22

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ € £ ¥ cent cents dollar dollars euro euros yen % percent ° degree degrees
""".split()

LETTER = r"[\p{L}\p{M}]"
DIGITS = r"[0-9]++(?:[.,][0-9]++)*+"
WORD_PATTERN = rf"\p{{L}}{LETTER}*+|{DIGITS}|[$%€£¥°]"
NUMBER_WORD = f"(?i:{'|'.join(NUMBER_WORDS)})(?!{LETTER})"
NAME_WORD = rf"\p{{Lu}}{LETTER}*+"
# A term is a complete number, a complete name, or any other single word.
TERM_PATTERN = f"(?:{DIGITS}|{NUMBER_WORD})(?:[ -]{NUMBER_WORD})*+|{NAME_WORD}(?:[ -]{NAME_WORD})*+|{WORD_PATTERN}"
ITEM_KEY = ("item_id", "item_hash", "item_words")


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_matched_words: int = MIN_MATCHED_WORDS,
    min_coverage: float = MIN_COVERAGE,
    min_item_words: int = MIN_ITEM_WORDS,
    filter_rows: int = BLOOM_FILTER_BLOCKS,
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    A match requires ``min_matched_words`` of the item's words or a ``min_coverage`` fraction of them; a substituted
    slot counts as one word. The output has the document key, ``item_id``, ``matched_words``, ``coverage`` and a
    ``reworded`` flag for slot substitutions. Items shorter than a window must match in full. Items with fewer than
    ``min_item_words`` words are skipped to avoid chance matches; those with that few non-slot words only match
    verbatim.

    To avoid shuffling the corpus, its windows are prefiltered with a Bloom filter of at most ``filter_rows`` rows,
    regardless of benchmark size.
    """
    index_df = materialize(
        _item_windows(benchmark, window_words, min_item_words), "item-windows"
    )
    widths = sorted(
        row[0] for row in index_df.select(F.size("places")).distinct().collect()
    ) or [window_words]

    variants_df = _encode_variants(docs.select(*row_key(), "text")).withColumn(
        "width", F.explode(F.lit(widths))
    )
    hits_df = _apply_bloom_filter(
        _windows(variants_df, "terms"), index_df, filter_rows
    ).join(index_df, ["window_hash", "verbatim"])
    matches_df = (
        _matched_words(hits_df)
        .groupBy(*ROW_KEY, *ITEM_KEY)
        .agg(
            F.size(F.collect_set("word")).alias("matched_words"),
            F.size(F.collect_set(F.when(F.col("verbatim"), F.col("word")))).alias(
                "verbatim_words"
            ),
        )
        .withColumn("coverage", F.col("matched_words") / F.col("item_words"))
    )
    is_reworded = (F.col("verbatim_words") < F.col("matched_words")).alias("reworded")
    meets_threshold = (F.col("matched_words") >= min_matched_words) | (
        F.col("coverage") >= min_coverage
    )
    return matches_df.where(meets_threshold).select(
        *ROW_KEY, "item_id", "matched_words", "coverage", is_reworded
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``item_ids``, maximum ``coverage`` and ``reworded`` flag.

    ``reworded`` is true if any match was reworded. ``options`` are passed to ``find_benchmark_matches``. Null and
    empty texts on either side never match, and an empty benchmark flags nothing. Returns one row per input row,
    including duplicates and null ids. Items with a null id still flag a document but are omitted from ``item_ids``.
    Other columns are ignored. Empty input produces empty output.
    """
    matches_df = (
        find_benchmark_matches(docs, benchmark, **options)
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.bool_or("reworded").alias("reworded"),
        )
    )
    return null_safe_join(
        docs.select(*row_key()),
        materialize(matches_df, "contaminated"),
        ROW_KEY,
        "left",
    ).select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("reworded", F.lit(False)).alias("reworded"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    return exclude_rows(docs, find_benchmark_matches(docs, benchmark, **options))


def normalize_term(term: Column, lowercased: Column) -> Column:
    """Return the placeholder for a number, unit or name, otherwise the ``lowercased`` term."""
    first_char_code = F.ascii(term)
    first_word = F.substring_index(F.substring_index(lowercased, " ", 1), "-", 1)
    return (
        F.when(
            first_char_code.between(ord("0"), ord("9")) | first_word.isin(NUMBER_WORDS),
            NUMBER,
        )
        .when(lowercased.isin(UNIT_WORDS), UNIT)
        .when(first_char_code != F.ascii(lowercased), NAME)
        .otherwise(lowercased)
    )


def _encode_variants(df: DataFrame) -> DataFrame:
    """Return two rows of hash ``codes`` per ``text``: one for ``verbatim`` words and one for templated ``terms``."""

    def split_lines(text: Column) -> Column:
        return F.array_remove(F.split(text, "\n"), "")

    # Lowercasing one newline-joined string is much cheaper than lowercasing each term.
    tokenized_df = (
        df.withColumn(
            "written", F.regexp_extract_all(text_or_empty(), F.lit(TERM_PATTERN), 0)
        )
        .withColumn("folded", F.lower(F.array_join("written", "\n")))
        .withColumn("terms", split_lines(F.col("folded")))
    )
    words = split_lines(
        reduce(
            lambda text, sep: F.replace(text, F.lit(sep), F.lit("\n")),
            " -",
            F.col("folded"),
        )
    )
    verbatim_variant = F.struct(
        F.lit(True).alias("verbatim"),
        F.transform(words, lambda word: F.xxhash64(word)).alias("codes"),
        F.array().cast("array<string>").alias("terms"),
    )
    template_variant = F.struct(
        F.lit(False).alias("verbatim"),
        F.zip_with(
            "written",
            "terms",
            lambda term, lower: F.xxhash64(normalize_term(term, lower)),
        ).alias("codes"),
        "terms",
    )
    return tokenized_df.select(
        *df.drop("text").columns, F.inline(F.array(verbatim_variant, template_variant))
    )


def _windows(variants_df: DataFrame, *array_cols: str) -> DataFrame:
    """Return sliding windows of ``width`` codes with a one-based ``place``, ``window_hash`` and sliced ``array_cols``.

    Texts are first split into overlapping segments so that window rows don't each carry the full text.
    """
    sliced_cols = ("codes", *array_cols)
    width = F.col("width")
    passthrough_cols = variants_df.drop(*sliced_cols).columns

    def build_segment(offset: Column) -> Column:
        slices = (
            F.slice(name, offset + 1, SEGMENT_WORDS + width - 1).alias(name)
            for name in sliced_cols
        )
        return F.struct(offset.alias("skipped"), *slices)

    segment_offsets = F.sequence(F.lit(0), F.size("codes"), F.lit(SEGMENT_WORDS))
    segments_df = variants_df.select(
        *passthrough_cols, F.inline(F.transform(segment_offsets, build_segment))
    )
    last_start = F.size("codes") - width + 1
    return segments_df.withColumn(
        "step", F.explode(F.when(last_start >= 1, F.sequence(F.lit(1), last_start)))
    ).select(
        *passthrough_cols,
        (F.col("skipped") + F.col("step")).alias("place"),
        F.xxhash64("verbatim", F.slice("codes", "step", "width")).alias("window_hash"),
        *[F.slice(name, "step", "width").alias(name) for name in sliced_cols],
    )


def _is_placeholder(code: Column, *placeholders: str) -> Column:
    return code.isin(*[F.xxhash64(F.lit(placeholder)) for placeholder in placeholders])


def _item_windows(
    benchmark: DataFrame, window_words: int, min_item_words: int
) -> DataFrame:
    """Return each item's windows with word positions in ``places``, excluding windows that are mostly placeholders."""
    items_df = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    items_df = items_df.withColumns(
        {
            "item_hash": F.xxhash64("text"),
            "item_words": F.regexp_count("text", F.lit(WORD_PATTERN)),
        }
    )
    positions_in_term = F.flatten(
        F.transform(
            "terms",
            lambda term: F.sequence(
                F.lit(1), F.regexp_count(term, F.lit(WORD_PATTERN))
            ),
        )
    )
    term_starts = F.array_compact(
        F.transform(positions_in_term, lambda position, i: F.when(position == 1, i + 1))
    )
    positions = F.when(
        F.col("verbatim"), F.sequence(F.lit(1), F.size("codes"))
    ).otherwise(term_starts)

    num_literals = F.size(
        F.filter("codes", lambda code: ~_is_placeholder(code, NUMBER, NAME, UNIT))
    )
    variants_df = _encode_variants(items_df).where(
        num_literals >= max(min_item_words, 1)
    )
    variants_df = variants_df.withColumns(
        {"width": F.least(F.size("codes"), F.lit(window_words)), "places": positions}
    )
    windows_df = (
        _windows(variants_df, "terms", "places")
        .where(3 * num_literals >= F.col("width"))
        .drop("width")
    )
    return windows_df.withColumnsRenamed(
        {"place": "item_place", "codes": "slot_types", "terms": "item_terms"}
    )


def _apply_bloom_filter(
    windows_df: DataFrame, index_df: DataFrame, filter_rows: int
) -> DataFrame:
    """Filter windows with a blocked Bloom filter of the index. Each hash selects one block and three bits in it."""
    block = F.pmod("window_hash", F.lit(filter_rows)).alias("block")
    bit_positions = (
        F.shiftright("window_hash", shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    mask = reduce(
        Column.bitwiseOR,
        [
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ],
    )
    blocks_df = index_df.groupBy(block).agg(F.bit_or(mask).alias("set_bits"))
    probed_df = windows_df.select("*", block).join(F.broadcast(blocks_df), "block")
    return probed_df.where(F.col("set_bits").bitwiseAND(mask) == mask).drop(
        "block", "set_bits"
    )


def _matched_words(hits_df: DataFrame) -> DataFrame:
    """Return each matched position in an item as ``word``. Windows at the same offset must fill slots consistently."""
    aligned_terms = F.arrays_zip("slot_types", "item_terms", "terms")
    slots = F.filter(
        aligned_terms, lambda slot: _is_placeholder(slot["slot_types"], NAME, UNIT)
    )
    offset = (F.col("place") - F.col("item_place")).alias("offset")
    passages_df = hits_df.groupBy(*ROW_KEY, *ITEM_KEY, "verbatim", offset).agg(
        F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"),
        F.array_distinct(F.flatten(F.collect_set("places"))).alias("places"),
    )
    consistent_df = passages_df.where(_has_consistent_substitutions(F.col("slots")))
    return consistent_df.select(
        *ROW_KEY, *ITEM_KEY, "verbatim", F.explode("places").alias("word")
    )


def _has_consistent_substitutions(slots: Column) -> Column:
    """Check that names map one-to-one and each unit maps to one unit. Skip numbers, which may be equal by chance."""

    def are_distinct(terms: Column) -> Column:
        return F.size(F.array_distinct(terms)) == F.size(terms)

    name_slots = F.filter(slots, lambda slot: _is_placeholder(slot["slot_types"], NAME))
    return are_distinct(slots["item_terms"]) & are_distinct(name_slots["terms"])
