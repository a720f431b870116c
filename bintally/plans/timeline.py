"""Jobs that store and query each container's event history, for investigating counts and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bintally.config import CampaignConfig
from bintally.errors import CampaignError
from bintally.operators import planning, timeline
from bintally.plans.warehouse import DEFAULT_CONFIG, Warehouse
from bintally.workspace.leases import Lease
from bintally.workspace.locations import Location
from bintally.workspace.scratch import materialize_to_parquet, resolve_work_folder
from bintally.workspace.tables import KeyedTable

_EVENT_SCHEMA = (
    "bin string, event_no bigint, event_kind string, event_ts timestamp, event_id bigint, "
    "detail string, place string"
)
_TABLE_NAME = "bin_timeline"


def _open_timeline_table(folder: Location) -> KeyedTable:
    return KeyedTable(folder, _EVENT_SCHEMA, ["bin", "event_no"])


def bin_timeline(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
) -> DataFrame:
    """Persist each container's moves, stock movements and counts as one chronological timeline."""
    warehouse = Warehouse.open(spark, data_dir, config)
    moves = warehouse.feeds["container_txns"]
    with Lease(resolve_work_folder(spark, folder) / _TABLE_NAME) as locked_folder:
        events = timeline.bin_timeline(moves, warehouse.movements, warehouse.counts)
        return _open_timeline_table(locked_folder).replace(events)


def look_up_timeline(folder: Location, bins: DataFrame) -> DataFrame:
    """Return the stored events for each ``bin``. Lookup cost does not grow with table size."""
    table = _open_timeline_table(folder / _TABLE_NAME)
    if not table.exists():
        raise CampaignError(f"{folder} holds no timeline")
    return table.rows_of(bins)


def selected_bin_timelines(
    spark: SparkSession,
    data_dir: str,
    config: CampaignConfig = DEFAULT_CONFIG,
    folder: str | None = None,
) -> DataFrame:
    """Return the timeline of each bin in the next run, building the table first if missing."""
    warehouse = Warehouse.open(spark, data_dir, config)
    work_folder = resolve_work_folder(spark, folder)
    if not _open_timeline_table(work_folder / _TABLE_NAME).exists():
        bin_timeline(spark, data_dir, config, work_folder.path)
    selected = planning.select_bins(
        warehouse.pending(warehouse.own_group), config.bin_count
    )
    ranks = materialize_to_parquet(selected.select("bin", "priority_rank"))
    return look_up_timeline(work_folder, ranks).join(ranks, "bin")
