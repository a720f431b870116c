"""Tests for CSV file validation and parsing. All malformed files are synthetic."""

from __future__ import annotations

import csv
import gzip
import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from bintally.errors import FeedError, MalformedFileError
from bintally.functions.csv import CLOSED, OPEN, count_separators
from bintally.sources import csv_records
from bintally.sources.csv_files import scan_csv
from bintally.sources.layouts import CsvLayout
from tests.support import records, session_settings, create_df

PAIRS_LAYOUT = CsvLayout("pairs.csv", {"left": "a", "right": "b"})


def use_split_size(spark, split_bytes: int):
    """Set the file split size and use small Arrow batches that can end mid-record."""
    settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    return session_settings(spark, settings)


def read(source) -> list[list[str]]:
    rows = records(scan_csv(source, PAIRS_LAYOUT, line_numbers=True))
    assert sorted(row["line_no"] for row in rows) == list(range(len(rows)))
    rows.sort(key=lambda row: row["line_no"])
    return [[row["left"] or "", row["right"] or ""] for row in rows]


@pytest.mark.parametrize(
    "line_end, chunk_bytes", [("\n", 150), ("\r\n", 333), ("\r", 1 << 20)]
)
def test_preserves_records_and_order_for_any_chunk_size(
    spark, folder, tmp_path, line_end, chunk_bytes
):
    rng = random.Random(0)
    tokens = ['"', '""', ",", "\n", "\r\n", "\n\n", "書", "x", " ", "a,b"]
    fields = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(800)]
    rows = [fields[offset : offset + 2] for offset in range(0, len(fields), 2)]
    rows[200][1] = "looks,like\nmany,records\n" * 40
    with (tmp_path / "pairs.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows([["a", "b"], *rows])
    with use_split_size(spark, chunk_bytes):
        assert read(folder / "pairs.csv") == rows


def test_large_file_is_read_in_parallel_with_minimal_shuffle(spark, folder, tmp_path):
    lines = (
        f'{n},"two\nlines"\n' if n % 1000 == 0 else f'{n},"x,y"\n'
        for n in range(100_000)
    )
    (tmp_path / "pairs.csv").write_text("a,b\n" + "".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "150000"}):
        df = scan_csv(folder / "pairs.csv", PAIRS_LAYOUT, line_numbers=True)
        partition_counts = (
            df.filter("left = line_no").groupBy(spark_partition_id()).count().collect()
        )
    sizes = sorted(row["count"] for row in partition_counts)
    assert sum(sizes) == 100_000 and sizes[0] == 100 and sizes[-1] < 15_000


@pytest.mark.parametrize(
    "damage, rest, fault",
    [
        ('"x', "t,C\nt,D\n", "open_quote"),
        ('t,"B', 't,C\nt,"D,1"\n', "open_quote"),
        ('t,"B', 't,C\nt,"D\nt,E,7\n', "open_quote"),
        ("t,B,7", 't,"C\n', "long_record"),
        ('t,"B\n",', "t,C,7", "long_record"),
    ],
)
def test_error_reports_first_malformed_record(
    spark, folder, tmp_path, damage, rest, fault
):
    valid_csv = 't,"two\nlines"\n\nt,A\n' * 20
    (tmp_path / "pairs.csv").write_text(f"a,b\n{valid_csv}{damage}\n{rest * 20}")
    with use_split_size(spark, 100), pytest.raises(
        MalformedFileError, match="41 of .*pairs"
    ) as exc_info:
        scan_csv(folder / "pairs.csv", PAIRS_LAYOUT)
    assert (exc_info.value.record_no, exc_info.value.fault) == (41, fault)


def test_validation_parses_only_header_and_suspect_chunks(
    spark, folder, tmp_path, monkeypatch
):
    def with_fields_spy(df, with_fields=csv_records._with_fields):
        parsed_counts.append(df.count())
        return with_fields(df)

    parsed_counts = []
    valid_csv = 't,"x,y"\n,\n\nshort\n' * 1000
    monkeypatch.setattr(csv_records, "_with_fields", with_fields_spy)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        (tmp_path / "pairs.csv").write_text(f'a,b\n"two,\n,lines",t\n{valid_csv}')
        scan_csv(folder / "pairs.csv", PAIRS_LAYOUT)
        assert parsed_counts == [1, 3001]
        # A chunk holds at most 1,000 of the 6,001 records.
        for malformed_record, max_parsed in {"t,B,7\n": 1001, '"x\n': 1}.items():
            (tmp_path / "pairs.csv").write_text(
                f"a,b\n{valid_csv}{malformed_record}" + "t,C\n" * 3000
            )
            with pytest.raises(MalformedFileError, match="record 3001 of"):
                scan_csv(folder / "pairs.csv", PAIRS_LAYOUT)
            assert parsed_counts[-1] <= max_parsed


@pytest.mark.parametrize("chunk_bytes", [40, 1 << 20])
def test_field_counts_accumulate_across_lines_batches_and_chunks(
    spark, folder, tmp_path, chunk_bytes
):
    multiline = '"' + 'x,""\n\n' * 20 + '"'
    header = "\n" * 50 + f"a,{multiline},b\n"
    valid_csv = f"{multiline},{multiline},\n,,\n,,\n"
    (tmp_path / "1.csv").write_text(header + valid_csv)
    error_cases = {
        "long_record": (
            4,
            f"{header}{valid_csv}{multiline},{multiline},{multiline},{multiline}\n{valid_csv}",
        ),
        "other_header": (0, header.replace("b", "c") + valid_csv),
    }
    with use_split_size(spark, chunk_bytes):
        assert read(folder) == [['x,"\n\n' * 20, ""], ["", ""], ["", ""]]
        for fault, (record_no, text) in error_cases.items():
            (tmp_path / "2.csv").write_text(text)
            with pytest.raises(MalformedFileError, match="2.csv") as exc_info:
                scan_csv(folder, PAIRS_LAYOUT)
            assert (exc_info.value.record_no, exc_info.value.fault) == (
                record_no,
                fault,
            )


@pytest.mark.parametrize(
    "state, expected",
    [
        (CLOSED, {"": 0, ",書,\r": 2, '"a,"",",b': 1, '5" bin,"x",y': 2, 'a,"b,c,': 1}),
        (OPEN, {"": 0, "a,b": 0, ',"",': 0, ',",b,': 2, '","c,d': 1}),
    ],
)
def test_count_separators_ignores_quoted_commas(spark, state, expected):
    lines_df = create_df(spark, "line string", zip(expected))
    assert (
        dict(lines_df.select("line", count_separators(col("line"), state)).collect())
        == expected
    )


def test_tolerates_benign_format_irregularities(folder, tmp_path):
    (tmp_path / "1.csv").write_bytes(
        b'\r\n"a",b\r\n5" bin,x\ry\r\n\r\nshort\r\n,\r\nlast,"no end"'
    )
    (tmp_path / "2.csv").write_bytes(b"")
    (tmp_path / "3.csv").write_bytes(b"a,b\n")
    (tmp_path / "4.csv.gz").write_bytes(gzip.compress(b"a,b\npacked,too\n"))
    expected = [
        ['5" bin', "x\ry"],
        ["short", ""],
        ["", ""],
        ["last", "no end"],
        ["packed", "too"],
    ]
    assert read(folder) == expected

    (tmp_path / "3.csv").write_bytes(b'a,b\nt,A\nt,"cut sho')
    with pytest.raises(MalformedFileError, match="record 2 of .*3.csv"):
        read(folder)


@pytest.mark.parametrize(
    "text, message", [("", "lacks the columns"), ('a,"b\n1,2', "the header")]
)
def test_missing_or_malformed_header_raises(folder, tmp_path, text, message):
    (tmp_path / "pairs.csv").write_text(text)
    with pytest.raises(FeedError, match=message):
        read(folder / "pairs.csv")
