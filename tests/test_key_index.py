"""Check that key lookups in stored tables scan only the relevant files and Parquet pages."""

from __future__ import annotations

import json
import random

import pytest

from bintally.cli import main
from bintally.errors import CampaignError
from bintally.plans.timeline import bin_timeline, look_up_timeline
from bintally.workspace import key_index
from bintally.workspace.locations import Location
from bintally.workspace.tables import KeyedTable
from tests import small_site
from tests.support import to_multiset, create_df, utc, write_feeds

NUM_BINS = 1_000_000
EDGE_CASE_NAMES = ["", "it's", "${x}\\", "書籍😀", "￿", "B" * 250]


def name_of(number: int) -> str:
    return f"B{number:07d}"


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory) -> KeyedTable:
    """Build a table of one million bins from unsorted input, then upsert a few rows."""
    folder = Location(spark, tmp_path_factory.mktemp("large"))
    table = KeyedTable(folder, "bin string, value long", ["bin"], file_rows=50_000)
    unsorted_bin_expr = f"format_string('B%07d', id * 7919 % {NUM_BINS}) bin"
    table.replace(
        spark.range(0, NUM_BINS, 1, 8).selectExpr(
            unsorted_bin_expr, "xxhash64(id) value"
        )
    )
    updates = [(name, 0) for name in [name_of(5), *EDGE_CASE_NAMES]]
    table.upsert(create_df(spark, "bin string, value long", updates))
    return table


def count_scanned_rows(spark, folder: Location, key_filter) -> tuple[int, int]:
    """Return the matched and scanned row counts for a key filter on the table's first commit."""
    first_commit = folder / folder.finished_names()[0]
    df = (
        spark.read.options(**key_index.READ_OPTIONS)
        .parquet(first_commit.path)
        .filter(key_filter.condition)
    )
    matched_count = len(df.collect())
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return matched_count, scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("count, share", [(64, 0.009), (320, 0.042), (5000, 0.5)])
def test_random_key_lookup_scans_one_parquet_page_per_key(spark, large, count, share):
    lookup_keys = list(
        map(name_of, random.Random(count).sample(range(NUM_BINS), count))
    )
    key_filter = large.part_with(create_df(spark, "bin string", zip(lookup_keys)))
    assert to_multiset(large.read(key_filter).select("bin")) == to_multiset(
        zip(lookup_keys)
    )
    matched_count, scanned_count = count_scanned_rows(spark, large.folder, key_filter)
    assert matched_count == count and scanned_count <= share * NUM_BINS


def test_lookup_prunes_files_that_cannot_contain_keys(spark, large):
    lookup_keys = [
        name_of(5),
        name_of(5),
        name_of(NUM_BINS - 1),
        "unknown",
        None,
        *EDGE_CASE_NAMES,
    ]
    result_df = large.rows_of(create_df(spark, "bin string", zip(lookup_keys)))
    assert len(large.read().inputFiles()) > 20
    assert sum("whole" in path for path in result_df.inputFiles()) == 2
    values_by_bin = dict(result_df.collect())
    assert values_by_bin.pop(name_of(NUM_BINS - 1)) and values_by_bin == dict.fromkeys(
        [name_of(5), *EDGE_CASE_NAMES], 0
    )
    assert large.rows_of(create_df(spark, "bin string", [])).isEmpty()


@pytest.mark.parametrize("bound", ["_MOST_PUSHED", "_MOST_LISTED"])
def test_lookup_returns_all_rows_when_key_limit_is_exceeded(
    spark, large, monkeypatch, bound
):
    monkeypatch.setattr(key_index, bound, 3)
    lookup_keys = list(map(name_of, range(300_000, 400_001, 20_000)))
    result_df = large.rows_of(create_df(spark, "bin string", zip(lookup_keys)))
    assert to_multiset(result_df.select("bin")) == to_multiset(zip(lookup_keys))
    assert sum("whole" in path for path in result_df.inputFiles()) <= 5


def test_timeline_is_persisted_and_queryable_by_bin(spark, folder, tmp_path, capsys):
    bins_df = create_df(spark, "bin string", [("B1",), ("B6",)])
    with pytest.raises(CampaignError, match="no timeline"):
        look_up_timeline(folder, bins_df)
    moves = [
        (7, "MOVE", "B6", None, utc("2024-01-05")),
        (8, "MOVE", "B1", "DOCK", None),
    ] * 2
    feeds = small_site.FEEDS | {
        "container_txns": small_site.FEEDS["container_txns"] + moves
    }
    bin_timeline(spark, write_feeds(tmp_path / "data", **feeds), folder=folder.path)
    assert to_multiset(
        look_up_timeline(folder, bins_df).drop("event_ts")
    ) == to_multiset(
        [
            ("B1", 1, "move", 1, "ASRS-1", "ASRS-1"),
            ("B1", 2, "movement", 1, "TRANSFER_USABLE", "ASRS-1"),
            ("B1", 3, "move", 2, "ASRS-1", "ASRS-1"),
            ("B1", 4, "move", 8, "DOCK", None),
            ("B6", 1, "move", 6, "ASRS-1", "ASRS-1"),
            ("B6", 2, "move", 7, None, None),
            ("B6", 3, "movement", 1, "TRANSFER_USABLE", None),
            ("B6", 4, "count", 4, "A1", None),
        ]
    )
    assert main(["history", "B5", "--folder", folder.path]) == 0
    details = [
        json.loads(line)["detail"] for line in capsys.readouterr().out.splitlines()
    ]
    assert details == ["ASRS-1", "A1", "A2", "A4"]
