"""Incrementally merge new rows into stored tables.

Every merge writes only changed rows and is idempotent, so an interrupted job can safely be rerun.
``order_by`` names the columns that define the arrival order of fetched records, and ``key_set``
specifies the keys to read if the caller already has them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    some,
    struct,
    when,
)

from bintally.functions.numbers import sum_quantity
from bintally.operators.cycles import CYCLE_COLUMNS
from bintally.operators.joins import skew_safe_semi_join
from bintally.operators.ordering import (
    collapse_consecutive_duplicates,
    add_window_columns,
)
from bintally.workspace.key_index import LazyKeySet
from bintally.workspace.scratch import materialize_to_parquet
from bintally.workspace.tables import DatePartitionedLog, KeyedTable

# Maps each change flag to the status report columns it tracks.
REPORT_COLUMNS_BY_CHANGE_FLAG = {
    "stock_changed": ("line_count", "total_pieces"),
    "activity_changed": ("last_activity_date",),
    "cycles_changed": CYCLE_COLUMNS,
}


def _join_stored_rows(
    df: DataFrame, stored: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join each row to the stored row with the same key, if any, as the struct ``stored``."""
    return df.join(
        stored.select(*join_keys, struct("*").alias("stored")), list(join_keys), how
    )


def _differs_from_stored(columns: Iterable[str]) -> Column:
    return reduce(or_, (~col(name).eqNullSafe(col("stored")[name]) for name in columns))


def _stored_order_key(order_by: Sequence[str]) -> Column:
    return struct(*(col("stored")[name].alias(name) for name in order_by))


def get_latest_updates(
    table: KeyedTable, records: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest fetched record per key, if the key is new or its stored row is older.

    The row it would replace is included as the struct ``stored``.
    """
    value_columns = [
        name for name in table.columns if name not in (*table.key, *order_by)
    ]
    latest_struct = F.max(struct(*order_by, *value_columns)).alias("last")
    latest = records.groupBy(table.key).agg(latest_struct).select(*table.key, "last.*")
    joined = _join_stored_rows(
        latest, table.read(table.part_with(records)), table.key, "left"
    )
    return joined.filter(struct(*order_by) > _stored_order_key(order_by))


def upsert_latest(
    table: KeyedTable, records: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Upsert the latest fetched record per key, if the key is new or its stored row is older.

    The table must have the ``order_by`` columns, which are null in rows that were never fetched.
    Returns the keys whose values changed, with an ``outcome`` of inserted or updated.
    """
    value_columns = [
        name for name in table.columns if name not in (*table.key, *order_by)
    ]
    changes = materialize_to_parquet(get_latest_updates(table, records, order_by))
    table.upsert(changes)
    outcome = when(isnull("stored"), "inserted").when(
        _differs_from_stored(value_columns), "updated"
    )
    return changes.select(*table.key, outcome.alias("outcome")).dropna(subset="outcome")


def get_earliest_updates(
    table: KeyedTable,
    records: DataFrame,
    order_by: Sequence[str],
    key_set: LazyKeySet | None = None,
) -> DataFrame:
    """Return the earliest fetched record per key, if the key is new or its stored row is newer.

    The row it would replace is included as the struct ``stored``.
    """
    value_columns = [
        name for name in table.columns if name not in (*table.key, *order_by)
    ]
    earliest_struct = F.min(struct(*order_by, *value_columns)).alias("first")
    earliest = (
        records.groupBy(table.key).agg(earliest_struct).select(*table.key, "first.*")
    )
    stored = table.read(key_set or table.part_with(records))
    joined = _join_stored_rows(earliest, stored, table.key, "left")
    return joined.filter(
        isnull("stored") | (struct(*order_by) < _stored_order_key(order_by))
    )


def upsert_max_timestamps(
    table: KeyedTable,
    updates: DataFrame,
    ts_columns: Sequence[str],
    key_set: LazyKeySet | None = None,
) -> None:
    """Upsert the rows that advance any of ``ts_columns``. Stored timestamps never decrease."""
    max_timestamps = {
        ts_col: greatest(ts_col, col("stored")[ts_col]) for ts_col in ts_columns
    }
    stored = table.read(key_set or table.part_with(updates))
    merged = _join_stored_rows(updates, stored, table.key, "left").withColumns(
        max_timestamps
    )
    table.upsert(merged.filter(_differs_from_stored(ts_columns)))


def upsert_earliest_counts(
    table: KeyedTable, counts: DataFrame, key_set: LazyKeySet | None = None
) -> None:
    """Upsert the counts that are new or take their timestamp from an earlier export line."""
    stored = table.read(key_set or table.part_with(counts))
    joined = _join_stored_rows(counts, stored, table.key, "left")
    is_earlier = col("first_line_no") < col("stored.first_line_no")
    table.upsert(joined.filter(isnull("stored") | is_earlier))


def append_new_records(
    log: DatePartitionedLog, records: DataFrame, order_by: Sequence[str]
) -> None:
    """Append the earliest fetched record for each key that is not already in the log.

    A fetched record's date may differ from the stored one, so all date partitions are scanned. Only
    the log's key column is read, and it is not shuffled as long as the new keys fit in a broadcast.
    """
    value_columns = [
        name for name in records.columns if name not in (*log.key, *order_by)
    ]
    earliest_struct = F.min(struct(*order_by, *value_columns)).alias("first")
    fetched = materialize_to_parquet(
        records.groupBy(log.key).agg(earliest_struct).select(*log.key, "first.*")
    )
    existing = log.compact().join(fetched, log.key, "left_semi")
    log.append(fetched.join(existing, log.key, "left_anti"))


def merge_status_history(
    history: KeyedTable,
    observations: KeyedTable,
    records: DataFrame,
    order_by: Sequence[str],
) -> None:
    """Maintain an SCD Type 2 history of ``audit_status`` from the fetched audit records.

    A late-arriving fetch can belong in the middle of a history, so all observations are retained
    and versions are recomputed for audits with new ones. Adding observations never reduces the
    number of versions, so no deletes are needed.
    """
    new_observations = observations.upsert(records)
    key_set = observations.part_with(new_observations)
    # A status known before any fetch has null ordering columns, so it sorts first.
    initial_versions = history.read(key_set).filter(isnull("from_fetch_id"))
    all_observations = observations.read(key_set).unionByName(
        initial_versions.select("audit_id", "audit_status"), allowMissingColumns=True
    )
    affected_observations = skew_safe_semi_join(
        all_observations, new_observations, ["audit_id"]
    )
    versions = collapse_consecutive_duplicates(
        affected_observations, ["audit_id"], order_by, "audit_status"
    )
    history.upsert(
        versions.withColumns(
            {
                "version_no": col("run_no").cast("int"),
                "from_fetch_id": col("fetch_id"),
                "to_fetch_id": col("next_run.fetch_id"),
                "is_current": isnull("next_run"),
            }
        )
    )


def report_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the current rows of the bins that differ between two status reports.

    ``change`` is added, removed or updated, and the flags in ``REPORT_COLUMNS_BY_CHANGE_FLAG``
    indicate which column groups changed.
    """
    joined = _join_stored_rows(
        current.withColumn("listed", lit(True)), previous, ["bin"], "full"
    )
    change_type = (
        when(isnull("stored"), "added")
        .when(isnull("listed"), "removed")
        .when(_differs_from_stored(current.columns), "updated")
    )
    flags = [
        _differs_from_stored(columns).alias(flag)
        for flag, columns in REPORT_COLUMNS_BY_CHANGE_FLAG.items()
    ]
    changes = joined.select(*current.columns, *flags, change_type.alias("change"))
    return changes.filter(isnotnull("change"))


def extend_stock_history(
    history: KeyedTable, export_times: DataFrame, stock_lines: DataFrame
) -> None:
    """Merge full stock snapshots into an SCD Type 2 history of quantity per bin and item.

    Args:
        export_times: The ``exported_at`` of every export, including those with no lines.
            Exports no newer than the history's last change are skipped.
        stock_lines: The stock lines of those exports.
    """
    key_columns = ["bin", "item_code"]
    stored = history.read()
    last_change_ts = stored.agg(F.max(greatest("valid_from", "valid_to"))).scalar()
    is_new = coalesce(col("exported_at") > last_change_ts, lit(True))
    new_export_times = export_times.select("exported_at").distinct().filter(is_new)
    periods = materialize_to_parquet(
        add_window_columns(
            new_export_times,
            [],
            ["exported_at"],
            following={"valid_to": col("exported_at")},
        )
    )

    # Each export is valid until the next one, and each open version until the first new export.
    snapshots = (
        stock_lines.dropna(subset=key_columns)
        .groupBy(*key_columns, "exported_at")
        .agg(sum_quantity("quantity").alias("quantity"))
        .join(periods, "exported_at")
        .withColumnsRenamed({"exported_at": "valid_from"})
        .withColumn("was_open", lit(False))
    )
    first_new_export_ts = periods.agg(F.min("exported_at")).scalar()
    open_versions = stored.filter(isnull("valid_to")).withColumns(
        {"valid_to": first_new_export_ts, "was_open": lit(True)}
    )

    # Each (bin, item) key has at most one row per export, so these window partitions are small.
    window = Window.partitionBy(*key_columns).orderBy("valid_from")
    extends_previous = (lag("valid_to").over(window) == col("valid_from")) & (
        lag("quantity").over(window) == col("quantity")
    )
    versions = (
        snapshots.unionByName(open_versions)
        .withColumn(
            "opens_at", when(extends_previous, None).otherwise(col("valid_from"))
        )
        .withColumn("opened_at", F.max("opens_at").over(window))
        .groupBy(*key_columns, "opened_at", "quantity")
        .agg(
            max_by("valid_to", "valid_from").alias("valid_to"),
            some("was_open").alias("was_open"),
        )
        .withColumnRenamed("opened_at", "valid_from")
    )
    history.upsert(versions.filter(~col("was_open") | isnotnull("valid_to")))
