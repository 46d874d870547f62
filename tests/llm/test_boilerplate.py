"""Test that boilerplate lines are removed based on the number of distinct sites that contain them."""

from tests.llm.corpus import (
    EDGE_CASE_IDS,
    collect_by_id,
    sorted_ids,
    empty_documents,
    edge_case_documents,
)
from tillmere.llm import frames
from tillmere.llm.boilerplate import (
    explode_lines,
    merge_sketches,
    remove_boilerplate,
    build_site_sketches,
    find_boilerplate_lines,
)
from tillmere.llm.frames import create_local_df
from tillmere.session import settings

PAGE_SCHEMA = "doc_id long, source string, text string"


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [
        (0, "a", "Accept cookies\nown\n\nrare\n Accept cookies\r"),
        (1, "b", "rare\nAccept cookies\n"),
        (2, "c", "Accept cookies"),
        (3, None, "accept cookies\nAccept cookies\nrare"),
        *[(4, "hot", "our footer\n\n")] * 200,
    ]
    cleaned = remove_boilerplate(create_local_df(spark, rows, PAGE_SCHEMA), min_sites=3)
    assert cleaned.count() == len(rows)
    assert {doc_id: row[2:] for doc_id, row in collect_by_id(cleaned).items()} == {
        0: ("own\n\nrare", 2),
        1: ("rare\n", 1),
        2: ("", 1),
        3: ("accept cookies\nrare", 1),
        4: ("our footer\n\n", 0),
    }


def test_counts_near_threshold_are_exact_after_merging_sketches(spark):
    site_counts = [5, *range(590, 611), 3000]
    rows = [
        (
            site,
            f"site{site}",
            "\n".join(
                f"line {count}"
                for count in site_counts
                if (site + 7 * count) % 3000 < count
            ),
        )
        for site in range(3000)
    ]
    lines = explode_lines(create_local_df(spark, rows, PAGE_SCHEMA))
    sketches = merge_sketches(
        *[
            build_site_sketches(lines.where(predicate), 7)
            for predicate in ("doc_id < 2000", "doc_id > 999")
        ]
    )
    boilerplate = find_boilerplate_lines(
        lines, sketches, min_sites=600, bits=7
    ).collect()
    assert sorted(row["sites"] for row in boilerplate if row["exact"]) == list(
        range(600, 611)
    )
    assert [2000 < row["sites"] < 4000 for row in boilerplate if not row["exact"]] == [
        True
    ]


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    unchanged = remove_boilerplate(docs)
    assert unchanged.columns == [*docs.columns, "removed_lines"]
    assert sorted(map(str, unchanged.drop("removed_lines").collect())) == sorted(
        map(str, docs.collect())
    )

    rows = remove_boilerplate(docs, min_sites=1).collect()
    assert sorted_ids(rows) == EDGE_CASE_IDS and {
        row["text"] for row in rows if row["source"]
    } == {None, ""}
    assert remove_boilerplate(empty_documents(spark)).isEmpty()


def test_falls_back_to_shuffle_join_above_broadcast_limit(spark, monkeypatch, plan_of):
    pages = create_local_df(
        spark,
        [(doc_id, f"site{doc_id}", f"menu\nown {doc_id}") for doc_id in range(9)],
        PAGE_SCHEMA,
    )
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in plan_of(
            pages.join(
                frames.materialize_for_join(pages.select("doc_id"), "ids"), "doc_id"
            )
        )
        assert sorted(row["text"] for row in remove_boilerplate(pages).collect()) == [
            f"own {doc_id}" for doc_id in range(9)
        ]
