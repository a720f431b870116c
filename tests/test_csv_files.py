from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import raise_error

from bintally.errors import FeedError
from bintally.functions.times import parse_date
from bintally.plans.loads import import_batches
from bintally.sources.bulk_import import export_import_batches
from bintally.sources.csv_files import scan_csv, write_csv
from bintally.sources.layouts import INVENTORY, STATUS_REPORT, TASK_LIST
from tests.support import to_multiset, read_csv_rows, records, create_df, write_feeds

EDGE_CASE_NAMES = ["007", "NA", "null", " pad ", 'x "y", z', '"']
EDGE_CASE_NAMES += ["a\nb", "a\r\nb", "a\rb", "\\", "#", "\uffff", "", None]


def test_round_trip_preserves_edge_case_names(spark, folder, tmp_path):
    rows = [(name, name) for name in EDGE_CASE_NAMES]
    written_df = write_csv(create_df(spark, TASK_LIST.schema, rows), folder, TASK_LIST)
    assert (
        to_multiset(written_df)
        == to_multiset(scan_csv(folder / TASK_LIST.file_name, TASK_LIST))
        == to_multiset(rows)
    )

    header, *raw_rows = read_csv_rows(tmp_path / TASK_LIST.file_name)
    assert header == ["棚卸し作業名", "Bin"]
    assert to_multiset(raw_rows) == to_multiset(
        (name or "", name or "") for name in EDGE_CASE_NAMES
    )


def test_writes_header_for_empty_dataframe(spark, folder, tmp_path):
    assert write_csv(
        create_df(spark, TASK_LIST.schema, []), folder, TASK_LIST
    ).isEmpty()
    assert read_csv_rows(tmp_path / TASK_LIST.file_name) == [["棚卸し作業名", "Bin"]]


def test_overwrite_is_atomic(spark, folder, tmp_path):
    write_csv(create_df(spark, TASK_LIST.schema, [("t", "old")]), folder, TASK_LIST)
    new_df = create_df(spark, TASK_LIST.schema, [("t", "new")])
    failing_df = new_df.withColumn("bin", raise_error("disk full").cast("string"))
    with pytest.raises(Exception, match="disk full"):
        write_csv(failing_df, folder, TASK_LIST)
    assert read_csv_rows(tmp_path / TASK_LIST.file_name)[1:] == [["t", "old"]]

    write_csv(new_df, folder, TASK_LIST)
    assert read_csv_rows(tmp_path / TASK_LIST.file_name)[1:] == [["t", "new"]]
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert read_csv_rows(backup_path)[1:] == [["t", "old"]]


def test_maps_columns_by_header_name_and_keeps_unknown_columns(folder, tmp_path):
    header = "Inventory quantity,Note (v1.0),Inventory container,Inventory MHE"
    csv_text = header + '\r\n 5,"a,b",007,S\r\nx\r\n'
    (tmp_path / "stock.csv").write_bytes(csv_text.encode("utf-8-sig"))
    df = scan_csv(folder / "stock.csv", INVENTORY)
    assert to_multiset(
        df.select("site", "bin", "quantity", "item_code", "`Note (v1.0)`")
    ) == to_multiset([("S", "007", Decimal(5), None, "a,b"), (None,) * 5])


def test_missing_file_or_column_raises(folder, tmp_path):
    (tmp_path / "stock.csv").write_text("Inventory MHE,Inventory container\n")
    with pytest.raises(FeedError, match="Inventory quantity"):
        scan_csv(folder / "stock.csv", INVENTORY)
    with pytest.raises(FeedError, match="does not exist"):
        scan_csv(folder / "other.csv", INVENTORY)


def test_reads_and_writes_empty_duplicate_and_conflicting_headers(folder, tmp_path):
    header = (
        "Inventory MHE,Site,Inventory container,Inventory quantity,Inventory container,"
    )
    (tmp_path / "stock").mkdir()
    for name in ("a.csv", "b.csv"):
        (tmp_path / "stock" / name).write_text(
            f"{header}\nS,north,first,1,second,last\n"
        )
    df = scan_csv(folder / "stock", INVENTORY)
    assert to_multiset(df.select("site", "bin", "`Site (2)`")) == to_multiset(
        [("S", "first", "north")] * 2
    )

    write_csv(df, folder, INVENTORY)
    written_header, first_row, _ = read_csv_rows(tmp_path / INVENTORY.file_name)
    assert written_header[:6] == [*header.split(",")[:4], "Inventory container (5)", ""]
    assert first_row[:6] == ["S", "north", "first", "1.000", "second", "last"]

    (tmp_path / "stock" / "c.csv").write_text("Inventory container\nB\n")
    with pytest.raises(FeedError, match="differ in their headers"):
        scan_csv(folder / "stock", INVENTORY)


def test_parse_date_accepts_only_complete_dates_in_supported_formats(spark):
    valid = [
        "2024-03-05",
        "2024/3/5",
        "3/5/2024",
        "\u30002024-3-05 9:07 ",
        "3/05/2024 23:59:59",
    ]
    invalid = [
        "45356",
        "2024",
        "2024-03",
        "3/5",
        "2024-03-05 not counted",
        "2024-03-05T10:00",
        "",
    ]
    invalid += [
        "2024-3/5",
        "3-5-2024",
        "2024/2/30",
        "2024/3/5 24:00",
        "2100-01-01",
        "２024-03-05",
    ]
    df = create_df(spark, "text string", zip(valid + invalid))
    assert dict(df.select("text", parse_date("text")).collect()) == (
        dict.fromkeys(valid, date(2024, 3, 5)) | dict.fromkeys(invalid)
    )


def test_unparseable_report_dates_become_null(folder, tmp_path):
    header = ",".join(STATUS_REPORT.headers.values())
    text = f"{header}\nB1,T,1,0,0,2024/1/5,2024-02-30,A,soon,B\n"
    (tmp_path / "report.csv").write_text(text, encoding="utf-8")
    (row,) = records(scan_csv(folder / "report.csv", STATUS_REPORT))
    assert (row["last_activity_date"], row["cycle1_date"], row["cycle2_date"]) == (
        date(2024, 1, 5),
        None,
        None,
    )


def test_line_numbers_are_ordered_by_file_name_not_size(folder, tmp_path):
    (tmp_path / "a list 100%").mkdir()
    bins_by_file = {
        "part 1.csv": range(3),
        "part 2.csv": range(3, 500),
        "part 3.csv": range(500, 520),
    }
    for name, bin_ids in bins_by_file.items():
        text = "棚卸し作業名,Bin\n" + "".join(f"t,{bin_id}\n" for bin_id in bin_ids)
        (tmp_path / "a list 100%" / name).write_text(text, encoding="utf-8")
    df = scan_csv(folder / "a list 100%", TASK_LIST, line_numbers=True)
    assert [int(row.bin) for row in df.orderBy("line_no").collect()] == list(range(520))


def test_import_batches_respect_row_limit_and_preserve_all_rows(spark, tmp_path):
    stock = [
        {"bin": ["", None, "007", "7"][n % 4], "lot_number": "a\nb"}
        for n in range(25_000)
    ]
    data_dir = write_feeds(tmp_path / "data", inventory=stock)
    totals_df = import_batches(spark, data_dir, str(tmp_path / "out"))
    assert to_multiset(totals_df) == to_multiset(
        [
            ("Containers", 1_000_000, 0, 0, 1, 0),
            ("Inventory", 10_000, 25_000, 2, 3, 10_000),
        ]
    )
    assert len(read_csv_rows(tmp_path / "out" / "Inventory")) == 1 + 25_000


def test_unknown_import_kind_raises(spark, folder):
    with pytest.raises(ValueError, match="Pallets"):
        export_import_batches(spark.range(1), "Pallets", folder)
    assert folder.names() == []
