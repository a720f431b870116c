"""Test parsing of downloaded CSV exports against a character-by-character reference parser."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from bintally.plans import loads
from bintally.sources.csv_documents import AUDIT_KIND, INVENTORY_KIND, stock_lines
from bintally.sources.layouts import AUDIT_EXPORT, INVENTORY
from tests.support import (
    to_multiset,
    read_feed,
    records,
    get_sample_data_dir,
    create_df,
    write_feeds,
)

BYTE_ORDER_MARK = chr(0xFEFF)
STOCK_HEADER = ",".join(INVENTORY.required_headers)
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"


def split(body: str) -> tuple[list[list[str]], bool]:
    """Parse a CSV body and return its records and whether it ends inside a quoted field."""
    rows, record, field, state = [], [], "", "start"
    for token in re.findall(r"\r\n|.", body.removeprefix(BYTE_ORDER_MARK), re.DOTALL):
        if state == "quoted":
            state, field = ("closed", field) if token == '"' else (state, field + token)
        elif token == '"' and state in ("start", "closed"):
            state, field = "quoted", field + ('"' if state == "closed" else "")
        elif token == ",":
            record = [*record, field]
            field = ""
            state = "start"
        elif token in ("\n", "\r\n"):
            if record or state != "start":
                rows.append([*record, field])
            record, field, state = [], "", "start"
        else:
            state, field = "plain", field + token
    if record or state != "start":
        rows.append([*record, field])
    return rows, state == "quoted"


def read_document(document: dict) -> tuple[str, list[dict]]:
    """Return a document's validation verdict and its records as dicts keyed by column name."""
    layout = AUDIT_EXPORT if document["export_kind"] == AUDIT_KIND else INVENTORY
    rows, ends_in_quotes = split(document["body"] or "")
    if not rows:
        return "empty", []
    header, *rows = rows
    if ends_in_quotes:
        return "open_quote", []
    if set(layout.required_headers) - set(header):
        return "missing_column", []
    if any(len(row) > len(header) for row in rows):
        return "long_record", []
    row_dicts = [dict(reversed(list(zip(header, row)))) for row in rows]
    return "ok", [
        {c: row.get(h) or None for c, h in layout.headers.items()} for row in row_dicts
    ]


def generate_fuzzed_documents() -> list[tuple]:
    """Generate synthetic exports from random CSV tokens."""
    rng = random.Random(0)
    tokens = [
        '"',
        '""',
        '"x"',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "ASRS-1",
        "1.5",
        BYTE_ORDER_MARK,
    ]
    tokens += ["\\", "𠀋", ",2024-03-01 00:00:00,"]
    prefixes = [
        "",
        '"',
        BYTE_ORDER_MARK,
        BYTE_ORDER_MARK * 2,
        f"{BYTE_ORDER_MARK}\r\n\n",
        "",
        "",
        "",
    ]
    documents = [
        (-n, "Other", body) for n, body in enumerate([None, "", "\r\n", '""', '"'], 1)
    ]
    for document_id in range(1500):
        kind, layout = rng.choice(
            [(AUDIT_KIND, AUDIT_EXPORT), (INVENTORY_KIND, INVENTORY)]
        )
        names = [
            *layout.required_headers,
            rng.choice([*layout.required_headers, "Note", ""]),
        ]
        header = ",".join(
            rng.choice([n, f'"{n}"']) for n in rng.sample(names, len(names))
        )
        text = "".join(rng.choices(tokens, k=rng.randrange(25)))
        documents.append((document_id, kind, f"{rng.choice(prefixes)}{header}\n{text}"))
    return documents


@pytest.fixture(scope="module", params=["garbled", "sample"])
def exports(
    request, tmp_path_factory
) -> tuple[str, list[tuple[dict, str, list[dict]]]]:
    if request.param == "sample":
        data_dir = get_sample_data_dir("sf0.01")
    else:
        data_dir = write_feeds(
            tmp_path_factory.mktemp("csv"), csv_exports=generate_fuzzed_documents()
        )
    return data_dir, [
        (doc, *read_document(doc)) for doc in read_feed(data_dir, "csv_exports")
    ]


def test_verdicts_and_rejected_documents_match_reference(spark, exports, tmp_path):
    data_dir, documents = exports
    assert to_multiset(
        loads.csv_export_check(spark, data_dir, str(tmp_path))
    ) == to_multiset(
        (
            doc["document_id"],
            doc["export_kind"],
            verdict,
            len(rows) if verdict == "ok" else None,
        )
        for doc, verdict, rows in documents
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "rejected_exports"))
    ) == to_multiset(
        (*doc.values(), verdict) for doc, verdict, _ in documents if verdict != "ok"
    )


def test_stock_lines_match_reference(spark, exports):
    data_dir, documents = exports
    expected = []
    for doc, _, rows in documents:
        for record_no, row in enumerate(
            rows if doc["export_kind"] == INVENTORY_KIND else [], 1
        ):
            raw_quantity = row["quantity"] or ""
            decimal_match = re.fullmatch(
                r"-?\d{1,15}(\.\d{1,3})?", raw_quantity.strip(), re.ASCII
            )
            flags = (
                bool(raw_quantity) and not decimal_match,
                (row["site"] or "").strip() == "ASRS-1",
            )
            quantity = Decimal(raw_quantity.strip()) if decimal_match else None
            expected.append(
                (
                    doc["document_id"],
                    record_no,
                    row["site"],
                    row["bin"],
                    quantity,
                    *flags,
                )
            )
    assert to_multiset(loads.load_inventory_csv(spark, data_dir)) == to_multiset(
        expected
    )


def parse_timestamp(text: str | None) -> datetime | None:
    if not re.fullmatch(TIMESTAMP_PATTERN, text or "", re.ASCII):
        return None
    try:
        timestamp = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def test_audit_records_and_counts_match_reference(spark, exports, tmp_path):
    data_dir, documents = exports
    expected_records = []
    lines_by_key = defaultdict(list)
    for doc, _, rows in documents:
        for record_no, row in enumerate(
            rows if doc["export_kind"] == AUDIT_KIND else [], 1
        ):
            expected_records.append((doc["document_id"], record_no, *row.values()))
            lines_by_key[doc["document_id"], row["audit_name"], row["bin"]] += [
                (record_no, row["ts_raw"])
            ]
    assert to_multiset(
        loads.load_audit_csv(spark, data_dir, str(tmp_path))
    ) == to_multiset(
        (*key, len(lines), lines[0][0], parse_timestamp(lines[0][1]))
        for key, lines in lines_by_key.items()
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "audit_records"))
    ) == to_multiset(expected_records)


def test_large_documents_fields_and_records_are_not_truncated(spark):
    long_name = 'a "b"\r,\n' * 200_000
    escaped = long_name.replace('"', '""')
    extra_columns = ',"x"' * 50_000
    body = f'{STOCK_HEADER}{extra_columns}\nS,"{escaped}",1\n' + "S,B,2\n" * 100_000
    lines_df = stock_lines(
        create_df(spark, "csv_exports", [(1, INVENTORY_KIND, body)]), "S"
    )
    counts_by_bin = {
        row["bin"]: row["count"] for row in records(lines_df.groupBy("bin").count())
    }
    assert counts_by_bin == {long_name: 1, "B": 100_000}
