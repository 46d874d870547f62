"""Test every data quality check and audit on small synthetic inputs against hand-computed results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.compare import assert_same_rows
from tests.samples import line, write_snapshot
from tillmere.quality import queries
from tillmere.session import settings

LOAD = datetime(2024, 10, 1)
NEXT_LOAD = datetime(2024, 10, 8)
MONDAY = date(2024, 3, 4)
SENT_MONDAY = "04/03/2024"
ISO_MONDAY = "2024-03-04"
FIRST_ARRIVAL = datetime(2025, 6, 27)
SECOND_ARRIVAL = datetime(2025, 6, 28)
DELAYS = (-1, 0, 7, 7, 8, 30, 31, 180, 181)
LOAD_SIZES = (10, 5, 13, 6, 8)
REVISIONS = [
    (10, "A", 3.0),
    (9, "A", 3.0),
    (9, "A", 2.0),
    (1, None, 1.0),
    (None, "B", 0.0),
]
OUTLIER_AMOUNTS = [
    ("slip", 29, 110.0),
    ("cent", 26, 1.11),
    ("few", 16, 110.0),
    ("fixed", 40, 1.1),
]
TWO_FILES = {
    "a/1.csv": ["Zip Code,zip_code", "007,x", "2147483647,"],
    "b/1.csv": ["Zip Code,Sub-Cat", "2147483648"],
}


def with_pass_flag(*checks):
    return [(*check, check[2] == 0) for check in checks]


CASES = {
    queries.bronze_validation: (
        {
            "files": {
                "web/1/a.csv": ["H", "1", " ", "2", "3"],
                "unloaded/a.csv": ["H", "1"],
            },
            "bronze": [
                line(order_date=SENT_MONDAY, sales=None),
                line(order_date="4/3/2024"),
                line(file_path="gone/"),
            ],
        },
        with_pass_flag(
            ("row_count", "bronze", 1),
            *[
                ("not_null", *nulls)
                for nulls in (
                    ("order_id", 0),
                    ("product_id", 0),
                    ("order_date", 1),
                    ("sales", 1),
                )
            ],
            *[("partition", name, 2) for name in ("year", "month", "day")],
            *[("metadata", name, 0) for name in ("file_path", "execution_datetime")],
        ),
    ),
    queries.silver_validation: (
        {
            "silver": [
                line(),
                line(),
                line(row_id=2),
                line(order_id="o1"),
                line(order_date=""),
            ]
        },
        with_pass_flag(
            ("snake_case", "silver", 0),
            ("unique_key", "silver", 1),
            *[("metadata", name, 0) for name in ("file_path", "execution_datetime")],
        ),
    ),
    queries.gold_validation: (
        {
            "silver": [
                line(order_date=ISO_MONDAY),
                line(segment="Firm"),
                line(order_id=None, customer_id=None),
            ]
        },
        with_pass_flag(
            ("partition", "sales", 2),
            *[
                ("row_count", "sales", 0),
                ("not_null", "sales", 1),
                ("duplicate", "sales", 0),
            ],
            *[
                ("row_count", "customer", 0),
                ("not_null", "customer", 1),
                ("duplicate", "customer", 1),
            ],
        ),
    ),
    queries.column_name_normalization: (
        {"files": TWO_FILES},
        [
            (0, 1, "Zip Code", "zip_code", True, True),
            (0, 2, "zip_code", "zip_code", True, True),
            (1, 1, "Zip Code", "zip_code", True, False),
            (1, 2, "Sub-Cat", "sub-cat", False, False),
        ],
    ),
    queries.csv_type_inference: (
        {"files": TWO_FILES},
        [
            (0, 1, "Zip Code", 2, "int", 1),
            (0, 2, "zip_code", 1, "string", 0),
            (1, 1, "Zip Code", 1, "bigint", 0),
            (1, 2, "Sub-Cat", 0, "string", 0),
        ],
    ),
    queries.csv_schema_drift: (
        {"files": TWO_FILES},
        [
            ("zip_code", 2, FIRST_ARRIVAL, SECOND_ARRIVAL, "bigint", True),
            ("sub-cat", 1, SECOND_ARRIVAL, SECOND_ARRIVAL, "string", False),
        ],
    ),
    queries.schema_merge_read: (
        {
            "files": TWO_FILES
            | {"c/1.csv": ["SUB-CAT,zip code", "y,007"], "d/1.csv": ["No Lines"]}
        },
        [("zip_code", 4, 0, 3), ("sub-cat", 1, 3, 1)],
    ),
    queries.date_parse_audit: (
        {
            "bronze": [
                line(order_date=text) for text in ("29/02/2024", "29/02/2023", "", "")
            ]
        },
        [
            ("order_date", "29/02/2024", "valid", "2024-02-29", 1),
            ("order_date", "29/02/2023", "impossible", None, 1),
            ("order_date", "", "wrong_format", None, 2),
            ("ship_date", None, "missing", None, 4),
        ],
    ),
    queries.date_recovery_audit: (
        {
            "bronze": [
                line(order_date=text)
                for text in (
                    SENT_MONDAY,
                    None,
                    "4.3.2024 9:30",
                    ISO_MONDAY,
                    "31.2.2024",
                )
            ]
        },
        [
            ("4.3.2024 9:30", "dots", MONDAY, 1),
            (ISO_MONDAY, "iso", MONDAY, 1),
            ("31.2.2024", None, None, 1),
        ],
    ),
    queries.late_arrival_report: (
        {
            "bronze": [
                *[
                    line(order_date=f"{LOAD - timedelta(days):%d/%m/%Y}")
                    for days in DELAYS
                ],
                line(),
            ]
        },
        [
            (LOAD, "future", 1, 1, -1),
            (LOAD, "0-7", 3, 2, 7),
            (LOAD, "8-30", 2, 2, 30),
            (LOAD, "31-180", 2, 2, 180),
            (LOAD, "over_180", 1, 1, 181),
            (LOAD, "undated", 1, 0, None),
        ],
    ),
    queries.delivery_resend_report: (
        {
            "bronze": [
                line(),
                line(),
                line(row_id=2),
                *[line(file_path="again/", execution_datetime=NEXT_LOAD)] * 2,
            ]
        },
        [("web/1/", LOAD, 3, 2, 0, 1, False), ("again/", NEXT_LOAD, 2, 0, 2, 0, True)],
    ),
    queries.delivery_volume_report: (
        {
            "bronze": [
                line(file_path=f"web/{week}/")
                for week, size in enumerate(LOAD_SIZES)
                for _ in range(size)
            ]
        },
        [
            ("web/", "web/0/", LOAD, 10, 0, None, "new"),
            ("web/", "web/1/", LOAD, 5, 1, 10.0, "low"),
            ("web/", "web/2/", LOAD, 13, 2, 7.5, "high"),
            ("web/", "web/3/", LOAD, 6, 3, 10.0, "usual"),
            ("web/", "web/4/", LOAD, 8, 4, 8.0, "usual"),
        ],
    ),
    queries.delivery_quality_gate: (
        {
            "bronze": [line(sales=None), line(order_date="")]
            + [line(order_id="", order_date=SENT_MONDAY, execution_datetime=NEXT_LOAD)]
        },
        [
            ("web/1/", NEXT_LOAD, 1, 0, 0, 0, 0, 0, True),
            ("web/1/", LOAD, 2, 0, 0, 1, 1, 1, False),
        ],
    ),
    queries.delivery_row_reconciliation: (
        {
            "files": {
                "a/1": ["H", "1", " "],
                "b/1": ["H", "1", "1"],
                "c/1": ["H"],
                "d/1": ["H", "1"],
                "e/1": ["H"],
            },
            "bronze": [line(file_path=f"{folder}/") for folder in "abcf"],
        },
        [
            *[
                ("a/", 1, 1, 1, "match"),
                ("b/", 2, 1, 1, "short"),
                ("c/", 0, 1, 1, "excess"),
            ],
            *[
                ("d/", 1, 0, 0, "not_loaded"),
                ("e/", 0, 0, 0, "match"),
                ("f/", None, 1, 1, "archived"),
            ],
        ],
    ),
    queries.layer_key_reconciliation: (
        {
            "bronze": [
                line(order_id=order_id) for order_id in ("new", "new", "stale", None)
            ],
            "silver": [
                line(order_id="stale", row_id=None),
                line(order_id=None),
                line(order_date=ISO_MONDAY),
            ],
        },
        [(None, 4, 2, 1, 0, 1, 1), (MONDAY, 0, 1, 0, 1, 0, 0)],
    ),
    queries.silver_source_lineage: (
        {
            "bronze": [
                *[
                    line(order_date=SENT_MONDAY, file_path=folder)
                    for folder in ("a/", "b/", "b/")
                ],
                line(),
            ]
        },
        [(ISO_MONDAY, "a/", 1, 0), (ISO_MONDAY, "b/", 2, 1), (None, "web/1/", 1, 1)],
    ),
    queries.partition_gaps: (
        {
            "silver": [
                line(order_date=f"2024-03-0{day}", country="N" if day == 7 else None)
                for day in (1, 2, 5, 7, 9)
            ]
        },
        [
            (None, date(2024, 3, 3), MONDAY, 2, True),
            (None, date(2024, 3, 6), date(2024, 3, 8), 3, False),
        ],
    ),
    queries.duplicate_key_report: (
        {
            "silver": [line(order_id=order_id) for order_id in "ABCD"]
            + [line(order_id="A", sales=2.0), line(order_id="B", row_id=None)]
            + [line(order_id="C", execution_datetime=NEXT_LOAD)]
        },
        [
            ("A", "P1", None, 2, 1, 1, "conflict"),
            ("B", "P1", None, 2, 2, 1, "correction"),
            ("C", "P1", None, 2, 1, 2, "repeat"),
        ],
    ),
    queries.line_revision_log: (
        {
            "bronze": [
                line(order_date=SENT_MONDAY, row_id=row_id, city=city, sales=sales)
                for row_id, city, sales in REVISIONS
            ]
        },
        [
            ("O1", "P1", MONDAY, 9, 1, "city,sales", 1.0, 3.0, False),
            ("O1", "P1", MONDAY, 10, 9, "", 3.0, 3.0, True),
        ],
    ),
    queries.incomplete_key_audit: (
        {
            "bronze": [
                line(
                    order_id=None, row_id=None, order_date=SENT_MONDAY, customer_id=name
                )
                for name in "AAB"
            ]
            + [
                line(row_id=row_id, order_date=day)
                for row_id in (1, 2)
                for day in (SENT_MONDAY, "soon")
            ]
        },
        [
            (None, "P1", MONDAY, None, "A", 1.0, None, True),
            ("O1", "P1", None, 1, "C1", 1.0, 2, False),
        ],
    ),
    queries.redated_line_audit: (
        {
            "silver": [
                line(row_id=2, order_date=ISO_MONDAY),
                line(sales=5.0),
                line(order_date="2024-04-03"),
            ]
            + [line(order_id="O2")]
        },
        [("O1", "P1", MONDAY, 3, 6.0)],
    ),
    queries.customer_attribute_conflicts: (
        {
            "silver": [
                line(),
                line(customer_name="Ann Lee Roy"),
                line(customer_name=None, segment="Firm"),
            ]
            + [line(customer_id="C2")]
        },
        [("C1", 2, 2, 2, 1)],
    ),
    queries.customer_name_split_audit: (
        {
            "silver": [
                line(customer_name=name)
                for name in ("Ann Lee  ", " Ann Lee", "Cher", "Ann de la Roy", None)
            ]
        },
        [
            (" Ann Lee", "", "Ann", "Lee", "empty_first", 1),
            ("Cher", "Cher", "", "", "empty_last", 1),
            ("Ann de la Roy", "Ann", "de", "la Roy", "lost_words", 1),
        ],
    ),
    queries.spelling_variant_audit: (
        {
            "silver": [
                line(city="Port Lee"),
                line(city="Port\xa0Lee"),
                line(order_id="o1 "),
            ]
        },
        [("order_id", "o1 ", "O1", 1), ("city", "Port\xa0Lee", "Port Lee", 1)],
    ),
    # A single outlier among n otherwise equal values has a z-score of sqrt(n - 1).
    queries.sales_outlier_lines: (
        {
            "silver": [
                line(
                    order_id=f"O{i}",
                    product_id=product_id,
                    sales=outlier_amount if i == 0 else 1.1,
                )
                for product_id, num_lines, outlier_amount in OUTLIER_AMOUNTS
                for i in range(num_lines)
            ]
        },
        [
            ("O0", "slip", None, 110.0, 1.1 * 100 ** (1 / 29), math.sqrt(28)),
            ("O0", "cent", None, 1.11, 1.1 * (1.11 / 1.1) ** (1 / 26), 5.0),
        ],
    ),
}


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_audit_returns_expected_rows(spark, tmp_path, query):
    tables, expected = CASES[query]
    assert_same_rows(
        query(spark, write_snapshot(tmp_path, **tables)).collect(), expected
    )


def test_resend_report_task_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillmere.session.ROWS_PER_TASK", 5)
    folder = write_snapshot(
        tmp_path, bronze=[line(row_id=row_id) for row_id in range(200)]
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "resends")
    try:
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            [report_row] = queries.delivery_resend_report(spark, folder).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup("resends")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        >= 40
    )
    assert report_row.new_rows == 200
