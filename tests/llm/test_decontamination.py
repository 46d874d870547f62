"""Test that benchmark items are detected verbatim and with substituted parameters. The questions are synthetic."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_IDS,
    collect_by_id,
    documents,
    sorted_ids,
    empty_documents,
    edge_case_documents,
    random_text,
)
from tillmere.llm.decontamination import (
    find_benchmark_matches,
    decontaminate,
    flag_contaminated,
)
from tillmere.llm.frames import create_local_df

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{} walks {} {} to the shop of {} and then {} {} back home. How far has {} walked when {} closes the shop?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Ann", 3, "miles", "Bob", "two", "miles", "Ann", "Bob"
)


@pytest.mark.parametrize("filter_rows", [1, 1000])
def test_flags_copies_and_consistent_substitutions(spark, filter_rows):
    cases = {
        BENCHMARK_ITEM: ([1], False),
        BENCHMARK_ITEM.upper().replace(" ", "!! "): ([1], False),
        BENCHMARK_ITEM.lower(): ([1], False),
        BENCHMARK_ITEM.replace("back home", "all the way back home"): ([1], False),
        QUESTION_TEMPLATE.format(
            "Çem", "1,250.5", "km", "Dee", 12, "km", "Çem", "Dee"
        ): ([1], True),
        QUESTION_TEMPLATE.format("Çem", 4, "km", "Dee", 12, "km", "Eve", "Dee"): (
            [],
            False,
        ),
        QUESTION_TEMPLATE.format("Çem", 4, "km", "Çem", 12, "km", "Çem", "Çem"): (
            [],
            False,
        ),
        QUESTION_TEMPLATE.format("Çem", 4, "km", "Dee", 12, "hours", "Çem", "Dee"): (
            [],
            False,
        ),
        " ".join(BENCHMARK_ITEM.split()[:9]): ([], False),
        "name the largest moon of saturn": ([2], False),
        "yes": ([], False),
    }
    benchmark = create_local_df(
        spark,
        [(1, BENCHMARK_ITEM), (2, "Name the largest moon of Saturn."), (3, "Yes")],
        BENCHMARK_SCHEMA,
    )
    docs = documents(
        spark,
        [
            f"{random_text(seed)} {text} {random_text(99)}"
            for seed, text in enumerate(cases)
        ],
    )
    rows = collect_by_id(flag_contaminated(docs, benchmark, filter_rows=filter_rows))
    assert [
        (rows[doc_id]["item_ids"], rows[doc_id]["reworded"]) for doc_id in sorted(rows)
    ] == list(cases.values())
    assert rows[0]["coverage"] == 1 and all(
        row["contaminated"] == bool(row["item_ids"]) for row in rows.values()
    )


def test_multiword_name_or_number_fills_one_template_slot(spark):
    multiword_item = QUESTION_TEMPLATE.format(
        "Mary Lou",
        "twenty-five",
        "km",
        "Jean-Luc",
        "3 million",
        "km",
        "Mary Lou",
        "Jean-Luc",
    )
    inconsistent_item = multiword_item.replace("has Mary Lou", "has Mary Sue")
    docs = documents(
        spark,
        [BENCHMARK_ITEM, multiword_item, inconsistent_item.replace("km", "yards")],
    )
    matches = find_benchmark_matches(
        docs,
        create_local_df(
            spark, [(1, BENCHMARK_ITEM), (2, multiword_item)], BENCHMARK_SCHEMA
        ),
    )
    actual = sorted(
        map(
            tuple,
            matches.select("doc_id", "item_id", "matched_words", "reworded").collect(),
        )
    )
    assert actual == [
        (0, 1, 25, False),
        (0, 2, 25, True),
        (1, 1, 25, True),
        (1, 2, 31, False),
    ]


def test_item_of_mostly_names_only_matches_verbatim(spark):
    docs = documents(
        spark,
        [
            "she works at the Bank of the West now",
            "she read the keeper of the tides twice",
        ],
    )
    benchmark = create_local_df(spark, [(1, "Keeper of the Tides")], BENCHMARK_SCHEMA)
    assert [row["doc_id"] for row in decontaminate(docs, benchmark).collect()] == [0]


def test_handles_very_long_items_names_and_numbers(spark):
    texts = [random_text(1, 30_000), "Name " * 100_000, "one " * 100_000]
    rows = collect_by_id(
        flag_contaminated(
            documents(spark, texts),
            create_local_df(spark, [(1, texts[0])], BENCHMARK_SCHEMA),
        )
    )
    assert [rows[doc_id]["coverage"] for doc_id in range(3)] == [1, 0, 0]


def test_matches_full_item_at_any_offset(spark):
    docs = documents(
        spark, [f"{random_text(0, offset)} {BENCHMARK_ITEM}" for offset in range(300)]
    )
    matches = find_benchmark_matches(
        docs, create_local_df(spark, [(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA)
    ).collect()
    assert [row["coverage"] for row in matches] == [1] * 300


def test_number_lists_only_match_verbatim(spark):
    benchmark = create_local_df(
        spark, [(1, "sort " + " ".join(map(str, range(20))))], BENCHMARK_SCHEMA
    )
    docs = documents(
        spark, [" ".join(map(str, range(start, start + 20))) for start in (0, 50)]
    )
    assert [row["doc_id"] for row in decontaminate(docs, benchmark).collect()] == [1]


def test_plan_has_no_python_udfs_or_cross_joins(spark, plan_of):
    plan = plan_of(
        find_benchmark_matches(
            documents(spark, [BENCHMARK_ITEM]),
            create_local_df(spark, [(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA),
        )
    )
    assert not any(
        operator in plan
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    items = [
        (1, random_text(5)),
        (1, random_text(5)),
        (2, random_text(7)),
        (None, random_text(8)),
        (3, None),
        (4, ""),
    ]
    benchmark = create_local_df(spark, items, BENCHMARK_SCHEMA)
    rows = flag_contaminated(docs, benchmark).collect()
    assert sorted_ids(rows) == EDGE_CASE_IDS and sorted_ids(
        row for row in rows if row["contaminated"]
    ) == [5, 5, 6, None]
    clean_docs = decontaminate(docs, benchmark)
    assert clean_docs.columns == docs.columns and sorted_ids(clean_docs.collect()) == [
        -7,
        1,
        2,
        3,
        4,
        6,
        8,
        9,
        None,
    ]
    assert decontaminate(docs, benchmark.limit(0)).count() == len(EDGE_CASE_IDS)
    assert flag_contaminated(empty_documents(spark), benchmark).isEmpty()
