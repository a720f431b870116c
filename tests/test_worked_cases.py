"""Check job outputs against hand-computed results for a synthetic site.

The test data includes a tie, a null or a boundary value for each job.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from bintally.plans.catalog import JOBS
from bintally.plans.warehouse import DEFAULT_CONFIG
from tests.support import to_multiset, read_csv_rows, utc, write_feeds

SINGLE_BIN_CONFIG = replace(DEFAULT_CONFIG, bin_count=1)
START = utc("2024-03-01")
MARCH_5 = utc("2024-03-05")
JUNE = utc("2024-06-01")
AUDIT_NAME_PREFIX = "Audit_20240601_090000_"

_AUDIT_LINE_COLUMNS = "audit_name bin ts_raw item_code owner_code quantity observed_1 observed_2 observed_3"
_AUDIT_LINES = [
    ("A1", "A", "2024-03-02 00:00:00", "i", "o", "5", "7"),
    ("A1", "A", "2024-03-02 00:00:00", "j", "o", "5", "4", "3.0", "3"),
    ("A1", "B", "2024-03-02 15:00:00", "i", None, "7", "6", " 7.0 "),
    ("A1", "C", "soon", "i", "o", "x", "1"),
    ("A2", "A", "2024-03-05 00:00:00", "i", "o", "7", "7", None, None, "1", "2"),
    ("A2", "B", "2024-03-05 00:00:01", "i", None, "7"),
    ("A2", None, "2024-03-05 00:00:00", "j", "o", "2", "1"),
    ("at the start", "F", "2024-03-02 00:00:00", "i", "o", "1", "0"),
    *(("X", bin_name) for bin_name in "ABC"),
    *((f"{AUDIT_NAME_PREFIX}01", bin_name) for bin_name in "GGH"),
    (f"{AUDIT_NAME_PREFIX}5", "G"),
    ("lost", "A"),
]


def _make_inventory_rows(*rows: tuple, site: str = " ASRS-1") -> list[tuple]:
    return [
        (site, *fields, None, None if qty is None else Decimal(qty))
        for *fields, qty in rows
    ]


FEEDS = {
    "descriptors": [
        (0, "T", False, True, 2, 1),
        (1, "Z", False, True, 0, 1),
        (2, "Tote", True),
    ],
    "bin_groups": [(0, "書籍", ["T"], 2), (1, "STD", ["Z"], 1)],
    "containers": [
        (bin_name, {"name": bin_type}, "DOCK" if bin_name == "E" else "ASRS-1")
        for bin_name, bin_type in zip(
            "ABCDEFGH", ["T", "T", "Z", "Tote", "T", " t ", "T", "T"]
        )
    ],
    "inventory": _make_inventory_rows(
        *[("A", 1, "i", "o", 5), ("A", 1, "j", "o", 1), ("A", 3, "j", "o", 1)],
        *[("A", None, None, "o", None), ("B", 2, "i", None, 2), ("B", 2, "i", None, 2)],
        *[("C", 1, "i", "o", 1), ("D", 1, "i", "o", 4), ("E", 1, "i", "o", 1)],
        (None, 1, "i", "o", 1),
    ),
    "past_inventory": [
        *(
            (START, *row)
            for row in _make_inventory_rows(
                ("A", 1, "i", "o", 6), ("A", 1, "j", "o", 1)
            )
        ),
        *(
            (START, *row)
            for row in _make_inventory_rows(
                ("B", 1, "i", None, 4), ("B", 1, "j", None, 0)
            )
        ),
        *((START, *row) for row in _make_inventory_rows(("G", 1, "i", "o", 3))),
        *(
            (START, *row)
            for row in _make_inventory_rows(("C", 1, "i", "o", 1), site="DOCK")
        ),
        *((JUNE, *row) for row in _make_inventory_rows(("H", 1, "i", "o", 9))),
    ],
    "container_txns": [
        (1, "MOVE", "H", "ASRS-1", JUNE),
        (3, "MOVE", "E", "ASRS-1", JUNE),
        (2, "MOVE", "E", "DOCK", JUNE),
        (4, "move", "H", "DOCK", utc("2024-06-02")),
    ],
    "inventory_txns": [
        *[(1, "TRANSFER_USABLE", "A", "G", "i", Decimal(1), utc("2024-03-02"))] * 2,
        (2, "SHIPPING", "G", None, "i", Decimal(4), START),
        (3, "DAMAGE", "B", "B", "i", Decimal(2), utc("2024-03-03")),
        (4, "OTHER", "A", None, "j", Decimal(9), utc("2024-03-03")),
        (5, "SHIPPING", "G", None, "i", None, None),
    ],
    "audits": [
        ("1", "A1", "COMPLETED", "CONTAINER", utc("2024-03-02")),
        ("2", "A2", None, "CONTAINER", MARCH_5),
        ("3", "X", "CANCELLED", "CONTAINER", MARCH_5),
        ("4", "at the start", "COMPLETED1", "CONTAINER", START),
        ("5", f"{AUDIT_NAME_PREFIX}01", "RECEIVED"),
        ("6", f"{AUDIT_NAME_PREFIX}01", "CANCELLED"),
        ("7", f"{AUDIT_NAME_PREFIX}04", "CANCELLED"),
        ("8", f"{AUDIT_NAME_PREFIX}5", "AUDITING1"),
    ],
    "audit_lines": [
        dict(
            zip(
                ["line_no", *_AUDIT_LINE_COLUMNS.split(), "adjusted", "damaged"],
                (line_no, *line),
            )
        )
        for line_no, line in enumerate(_AUDIT_LINES)
    ],
}

EXPECTED = {
    "audit_accuracy": [
        ("A1", 4, 3, 2, 2, 1, 0, 4, 1 / 3),
        ("A2", 3, 2, 1, 1, 0, -1, 1, 0.5),
    ],
    "recount_funnel": [
        *[("o", 1, 5, 1, 0), ("o", 2, 1, 0, 0), ("o", 3, 1, 0, 1)],
        *[(None, 1, 1, 0, 0), (None, 2, 1, 1, 0), (None, 3, 0, 0, 0)],
    ],
    "cycle_comparison": [
        ("T", "wrong", "right", 1, 1.0),
        ("T", "right", "unchecked", 1, 1.0),
    ],
    "item_shrinkage_top": [("o", "j", 1, 3, 2, 1)],
    "campaign_count_statement": [
        ("o", "i", 1, 7, 7, 1, 2, 0, -1, 1),
        (None, "i", 1, 7, 7, 0, 0, 0, 0, 0),
    ],
    "cancelled_count_backlog": [("A", 1, MARCH_5, "X"), ("C", 1, MARCH_5, "X")],
    "uploaded_run_check": [("20240601_090000", 2, 2, 1, 0, 2, False)],
    "double_booked_bins": [
        ("G", 2, f"{AUDIT_NAME_PREFIX}01", f"{AUDIT_NAME_PREFIX}5", 3)
    ],
    "audit_link_check": [
        (f"{AUDIT_NAME_PREFIX}01", "shared_name", 2, 1, 3),
        (f"{AUDIT_NAME_PREFIX}04", "no_lines", 1, 1, 0),
        ("lost", "no_audit", 0, 0, 1),
    ],
    "ongoing_audits": [
        ("5", f"{AUDIT_NAME_PREFIX}01", "RECEIVED", None, 2),
        ("8", f"{AUDIT_NAME_PREFIX}5", "AUDITING1", None, 1),
    ],
    "baseline_drift": [
        *[
            ("A", 2, 4, 7, 7, "changed"),
            ("B", 2, 2, 4, 4, "same"),
            ("G", 1, 0, 3, 0, "unloaded"),
        ],
        *[
            ("C", 0, 1, 0, 1, "stowed"),
            ("D", 0, 1, 0, 4, "stowed"),
            ("E", 0, 1, 0, 1, "stowed"),
        ],
    ],
    "stock_roll_forward": [
        *[
            ("A", "i", 6, 0, 1, 5, 0),
            ("A", "j", 1, 0, 0, 2, 1),
            ("B", "i", 4, 2, 2, 4, 0),
        ],
        *[
            ("B", "j", 0, 0, 0, 0, 0),
            ("C", "i", 1, 0, 0, 1, 0),
            ("G", "i", 3, 1, 0, 0, -4),
        ],
    ],
    "slot_occupancy": [
        *[("A", 2, 1, 1, 2, 0.5), ("B", 2, 1, 0, 0, 0.5), ("C", 0, 0, 0, 1, None)],
        *[("F", 1, 0, 0, 0, 0.0), ("G", 2, 0, 0, 0, 0.0), ("H", 2, 0, 0, 0, 0.0)],
    ],
    "orphan_stock": [
        ("D", "order_bin", 1, 4),
        ("E", "elsewhere", 1, 1),
        (None, "no_bin", 1, 1),
    ],
    "ungrouped_bins": [("F", " t ", 0, 0, "T")],
    "group_config_check": [
        ("書籍", "T", 2, 2, "stock", 4, 1),
        ("STD", "Z", 1, 1, "stock", 1, 1),
    ],
    "location_mismatches": [("E", "DOCK", "ASRS-1", JUNE, 3)],
    "campaign_progress": [
        *(("書籍", bin_type, 4, 2, 0, 2, 11, 11, 0.5) for bin_type in ("T", None)),
        *(("STD", bin_type, 1, 1, 0, 0, 1, 0, 0.0) for bin_type in ("Z", None)),
    ],
    "item_count_coverage": [
        *[("o", "i", 2, 1, 6, 5, False), ("o", "j", 1, 1, 2, 2, True)],
        *[("o", None, 1, 1, 0, 0, True), (None, "i", 1, 1, 4, 4, True)],
    ],
    "idle_stock_bands": [
        *[("T", "90_179", 3, 1, 1, 11), ("T", "30_89", 1, 1, 1, 0)],
        *[("Z", "unknown", 1, 0, 1, 1), (" t ", "unknown", 1, 1, 1, 0)],
    ],
    "bin_velocity_classes": [
        *[("G", 3, 1, 0, "A"), ("A", 1, 2, 3, "A"), ("B", 1, 3, 4, "B")],
        *[("C", 0, 4, 5, "C"), ("F", 0, 5, 5, "C"), ("H", 0, 6, 5, "C")],
    ],
    "selection_shortfall": [("書籍", 1, 2, 1, 0, 1, 1), ("STD", 1, 1, 1, 0, 1, 1)],
    "selection_reasons": [
        *[("A", "T", "ASRS-1", "done", None), ("B", "T", "ASRS-1", "done", None)],
        *[
            ("C", "Z", "ASRS-1", "other_group", None),
            ("F", " t ", "ASRS-1", "other_group", None),
        ],
        *[
            ("D", "Tote", "ASRS-1", "order_bin", None),
            ("E", "T", "DOCK", "elsewhere", None),
        ],
        *[("G", "T", "ASRS-1", "selected", 1), ("H", "T", "ASRS-1", "waiting", 2)],
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("worked"), **FEEDS)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, data_dir, name):
    takes_config = "config" in JOBS[name].__annotations__
    result_df = JOBS[name](spark, data_dir, *[SINGLE_BIN_CONFIG] * takes_config)
    assert to_multiset(result_df) == to_multiset(EXPECTED[name])


def test_burndown_rolling_average_handles_partial_windows(spark, data_dir):
    rows = to_multiset(JOBS["campaign_burndown"](spark, data_dir))
    expected_march = [
        (4, 0, 4, 0.0),
        (5, 2, 2, 2 / 5),
        (11, 0, 2, 2 / 7),
        (12, 0, 2, 0.0),
    ]
    assert (
        to_multiset(
            ("書籍", date(2024, 3, day), *metrics) for day, *metrics in expected_march
        )
        <= rows
    )
    assert rows["STD", date(2024, 7, 1), 0, 1, 0.0] == 1 and rows.total() == 2 * 123


def test_count_statement_writes_owner_partitions_and_open_item_reports(
    spark, data_dir, tmp_path
):
    JOBS["campaign_count_statement"](spark, data_dir, folder=str(tmp_path))
    assert [
        row[:2] for row in read_csv_rows(tmp_path / "statement" / "owner=o")[1:]
    ] == [["o", "i"]]
    (correction,) = read_csv_rows(tmp_path / "open_corrections.csv")[1:]
    assert (correction[:3], correction[-1]) == (["4", "A2", "A"], "-1.000")
    assert sorted(
        row[0] for row in read_csv_rows(tmp_path / "uncounted_bins.csv")[1:]
    ) == [*"CFGH"]
