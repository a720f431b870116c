"""Test the iterative graph algorithms on graphs with the most iterations or the worst key skew."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from bintally.operators import transfers
from bintally.operators.places import resolve_root_locations
from bintally.operators.transfers import shortage_trace, transfer_clusters
from tests.support import to_multiset, create_df, utc


def timestamp_at_hour(hour: int):
    return utc("2024-01-01") + timedelta(hours=hour)


def create_transfers_df(spark, edges):
    rows = [
        (
            txn_id,
            "TRANSFER_USABLE",
            source,
            target,
            "item",
            None,
            timestamp_at_hour(hour),
        )
        for txn_id, (source, target, hour) in enumerate(edges)
    ]
    return create_df(spark, "inventory_txns", rows)


def test_resolves_deep_hierarchies_and_terminates_on_cycles(spark):
    chain = [
        (f"c{depth}", f"c{depth - 1}" if depth else "DOCK") for depth in range(300)
    ]
    cyclic_edges = [(f"r{n}", f"r{(n + 1) % 7}") for n in range(7)] + [
        ("self", "self"),
        ("tail", "r0"),
    ]
    containers_df = create_df(
        spark, "bin string, parent_name string", [*chain, *cyclic_edges, ("lost", None)]
    )
    assert to_multiset(resolve_root_locations(containers_df)) == to_multiset(
        [
            *((f"c{depth}", "c0", "DOCK", depth, False) for depth in range(300)),
            *((name, None, None, None, True) for name, _ in cyclic_edges),
            ("lost", "lost", None, 0, False),
        ]
    )


def test_long_chain_and_large_star_each_form_one_connected_component(spark):
    chain = [(f"c{n:04d}", f"c{n + 1:04d}", 0) for n in range(999)]
    star = [("hub", f"a{n:03d}", 0) for n in range(500)]
    transfers_df = create_transfers_df(
        spark, [*chain, *star, ("x", "y", 0), ("y", "x", 1), ("z", "z", 0)]
    )
    assert to_multiset(transfer_clusters(transfers_df)) == to_multiset(
        [
            *(
                (f"c{n:04d}", "c0000", 1000, 1 if n in (0, 999) else 2)
                for n in range(1000)
            ),
            *((f"a{n:03d}", "a000", 501, 1) for n in range(500)),
            *(("hub", "a000", 501, 500), ("x", "x", 2, 1), ("y", "x", 2, 1)),
        ]
    )


def test_shortage_trace_respects_time_order_and_finds_earlier_arrival_via_longer_path(
    spark,
):
    long_path = [(f"d{n}", f"d{n + 1}", n + 1) for n in range(10)]
    edges = [
        *(("short", "d0", 0), *long_path, ("d10", "hub", 20), ("short", "hub", 50)),
        *(("hub", "early", 30), ("hub", "late", 60), ("hub", "too early", 20)),
        ("hub", "short", 70),
    ]
    schema = "item_code string, bin string, variance_qty decimal(28,3)"
    lines_df = create_df(
        spark, schema, [("item", "short", Decimal(-1)), ("other", "hub", Decimal(-1))]
    )
    assert to_multiset(
        shortage_trace(lines_df, create_transfers_df(spark, edges))
    ) == to_multiset(
        [
            *(("item", f"d{n}", timestamp_at_hour(n), n + 1) for n in range(11)),
            ("item", "hub", timestamp_at_hour(20), 1),
            ("item", "early", timestamp_at_hour(30), 13),
            ("item", "late", timestamp_at_hour(60), 2),
        ]
    )


def test_shortage_trace_prunes_converged_items_from_later_iterations(
    spark, monkeypatch
):
    def spy_improved(reached_df, arrivals_df, original_improved=transfers._improved):
        rows_read.append(spark.read.parquet(*reached_df.inputFiles()).count())
        return original_improved(reached_df, arrivals_df)

    item_hops = [(f"item {n}", 0) for n in range(100)] + [
        ("far", hop) for hop in range(4)
    ]
    txns = [
        (0, "TRANSFER_USABLE", f"b{n}", f"b{n + 1}", item, None, timestamp_at_hour(n))
        for item, n in item_hops
    ]
    shortages = [(item, "b0", -1) for item, _ in item_hops]
    lines_df = create_df(
        spark, "item_code string, bin string, variance_qty int", shortages
    )
    rows_read = []
    monkeypatch.setattr(transfers, "_improved", spy_improved)
    assert (
        shortage_trace(lines_df, create_df(spark, "inventory_txns", txns)).count()
        == 104
    )
    assert rows_read[2:] == [5, 5, 5]
