"""Tests for paginated API responses. The malformed response bodies are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from bintally.errors import FeedError
from bintally.operators.bins import classify_descriptors
from bintally.plans import loads
from bintally.sources.endpoints import AUDITS, DESCRIPTORS, INVENTORY_TXNS
from bintally.sources.landing import scan_paged_json
from bintally.sources.pages import (
    validate_fetches,
    extract_page_metadata,
    get_latest_pages,
)
from tests.support import to_multiset, records, create_df, utc, write_feeds

NOW = utc("2024-07-01")


def make_page_body(*items: dict, pages: int = 1) -> str:
    return json.dumps({"items": items, "pages": pages})


def write_pages(folder, bodies: dict[str, str]) -> None:
    for name, body in bodies.items():
        (folder / name).write_text(body)


def test_page_must_be_single_json_object_with_items_array(spark):
    valid_bodies = ['{"items":[],"pages":1}', ' {\n"pages":1,"items":[1,null,{}]}\r\n']
    invalid_bodies = [
        *(
            f'{{"items":[],"pages":1}},{{"end_mark":{marker}}}]}} junk'
            for marker in ("true", 0)
        ),
        *(None, "", "null", "[]", '{"items":"[]","pages":1}', "{'items':[],'pages':1}"),
        *(
            '{"items":[],"pages":1} x',
            '{"items":[],"pages":1}]',
            '{"items":[],"pages":1},{}',
        ),
        *(
            '{"items":[NaN],"pages":1}',
            '{"items":[1,],"pages":1}',
            '{"Items":[],"pages":1}',
        ),
    ]
    rows = [
        (n, n, "audits", 1, NOW, body)
        for n, body in enumerate(valid_bodies + invalid_bodies)
    ]
    metadata_df = extract_page_metadata(create_df(spark, "api_pages", rows))
    validation_df = validate_fetches(get_latest_pages(metadata_df)).orderBy("fetch_id")
    assert [(row["reason"], row["record_count"]) for row in records(validation_df)] == [
        (None, 0),
        (None, 3),
        *[("bad_page", None)] * len(invalid_bodies),
    ]


def test_rejected_fetches_are_reported_and_not_loaded(spark, tmp_path):
    high_precision_body = (
        '{"items":[{"id":9007199254740993,"quantity":123456789012345.678}],"pages":1}'
    )
    bodies = [
        (1, 1, "<html>"),
        (1, 1, high_precision_body),
        (1, 2, make_page_body({"id": 9, "insertTime": "beyond the last page"})),
        (2, 1, make_page_body({"id": 2}, pages=2)),
        (3, 1, make_page_body({"id": 3}, {"insertTime": "soon"})),
        (4, 1, '{"items":[]}'),
    ]
    rows = [
        (n, fetch_id, INVENTORY_TXNS.name, page_no, NOW, body)
        for n, (fetch_id, page_no, body) in enumerate(bodies)
    ]
    data_dir = write_feeds(tmp_path / "data", api_pages=rows)
    output_dir = tmp_path / "out"

    loaded_df = loads.load_movement_pages(spark, data_dir, str(output_dir)).select(
        "txn_id", "quantity"
    )
    assert to_multiset(loaded_df) == to_multiset(
        [(9007199254740993, Decimal("123456789012345.678"))]
    )
    rejected_fetches_df = spark.read.parquet(
        str(output_dir / "rejected_inventoryTransactions_fetches")
    )
    assert to_multiset(rejected_fetches_df.select("fetch_id", "reason")) == to_multiset(
        [(2, "missing_page"), (3, "unreadable_time"), (4, "no_page_count")]
    )

    loads.paged_fetch_check(spark, data_dir, str(output_dir))
    rejected_pages_df = spark.read.parquet(str(output_dir / "rejected_pages")).select(
        "body", "reason"
    )
    assert to_multiset(rejected_pages_df) == to_multiset(
        [(bodies[3][2], "missing_page"), (bodies[5][2], "no_page_count")]
    )


def test_page_files_are_read_in_numeric_order(folder, tmp_path):
    write_pages(
        tmp_path,
        {
            f"page-{n}.json": make_page_body({"id": -n}, {"id": n}, pages=11)
            for n in range(1, 13)
        },
    )
    rows = scan_paged_json(folder, INVENTORY_TXNS).orderBy("seq").collect()
    assert [row.txn_id for row in rows] == [
        sign * n for n in range(1, 12) for sign in (-1, 1)
    ]


@pytest.mark.parametrize(
    "reason, bodies",
    [
        ("missing_page", {}),
        (
            "missing_page",
            {"page-1.json": make_page_body(pages=3), "page-3.json": make_page_body()},
        ),
        (
            "bad_page",
            {"page-1.json": make_page_body(pages=2), "page-2.json": '{"items": ['},
        ),
        ("bad_page", {"page-1.json": make_page_body({"id": "not a number"})}),
        (
            "repeated_page",
            {"page-1.json": make_page_body(), "page-01.json": make_page_body()},
        ),
        ("unreadable_time", {"page-1.json": make_page_body({"insertTime": "soon"})}),
    ],
)
def test_invalid_page_folder_raises_feed_error(folder, tmp_path, reason, bodies):
    write_pages(tmp_path, bodies)
    with pytest.raises(FeedError, match=reason):
        scan_paged_json(folder, INVENTORY_TXNS)


def test_unparseable_audit_timestamp_becomes_null(folder, tmp_path):
    write_pages(
        tmp_path, {"page-1.json": make_page_body({"id": "a", "createTime": "soon"})}
    )
    audits_df = scan_paged_json(folder, AUDITS)
    assert to_multiset(audits_df.select("audit_id", "created_ts")) == to_multiset(
        [("a", None)]
    )


def test_order_flag_is_true_when_missing_and_false_when_null(folder, tmp_path):
    missing_flag_item = {"name": "absent", "isItemContainable": True}
    null_flag_item = missing_flag_item | {"name": "null", "isUsableForOrders": None}
    write_pages(
        tmp_path, {"page-1.json": make_page_body(missing_flag_item, null_flag_item)}
    )
    classified_df = classify_descriptors(scan_paged_json(folder, DESCRIPTORS))
    assert to_multiset(classified_df.select("type_name", "type_class")) == to_multiset(
        [("absent", "order"), ("null", "stock")]
    )
