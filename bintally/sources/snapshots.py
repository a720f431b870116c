"""Inventory snapshots in the state directory.

The first run of a campaign saves the site's inventory as a baseline. The timestamp in the latest
baseline's name is the only record of when the campaign started, so a baseline is never overwritten,
and adding a newer one starts a new campaign. A baseline is committed only if it reconciles with its
source export, and is stored with control totals for later verification.
"""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, to_json, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from bintally.config import TIMESTAMP_PATTERN, CampaignConfig, parse_timestamp
from bintally.errors import BaselineError, FeedError
from bintally.functions.text import empty_as_null
from bintally.operators.stock import site_inventory
from bintally.session import run_concurrently
from bintally.sources.csv_files import scan_csv, write_csv
from bintally.sources.layouts import INVENTORY
from bintally.workspace.locations import Location

# The baseline file name, formatted with the run timestamp, and the status set on baseline lines.
BASELINE_NAME_TEMPLATE = "asrs_initial_inventory_{}.csv"
BASELINE_STATUS = "Initial"

SNAPSHOT_LAYOUT = replace(
    INVENTORY,
    headers={**INVENTORY.headers, "line_status": "status"},
    optional=(*INVENTORY.optional, "line_status"),
)

_TOTALS_FILE = "_control_totals.json"


class ControlTotals(NamedTuple):
    """Record counts and checksum captured when a baseline is created.

    Attributes:
        export_records: The number of records read across all sites, including duplicates.
        kept_records: The number of lines in the baseline.
        checksum: An order-independent sum of the hashes of each line's text.
    """

    export_records: int
    kept_records: int
    checksum: str


def list_baselines(state: Location) -> list[str]:
    """Return the sorted baseline names, covering single files and fully written directories."""
    pattern = BASELINE_NAME_TEMPLATE.format("*")
    finished = state.finished_names(pattern)
    return [
        name
        for name in state.names(pattern)
        if name in finished or (state / name).is_file()
    ]


def get_latest_baseline(state: Location) -> str:
    """Return the name of the active baseline: the last in sort order, regardless of content."""
    names = list_baselines(state)
    if not names:
        raise BaselineError(f"there is no baseline in {state}")
    return names[-1]


def parse_baseline_stamp(name: str) -> str:
    """Extract the timestamp string from a baseline name."""
    prefix, suffix = map(re.escape, BASELINE_NAME_TEMPLATE.split("{}"))
    match = re.fullmatch(f"{prefix}({TIMESTAMP_PATTERN}){suffix}", name)
    if match is None:
        raise BaselineError(f"the name of the baseline {name} has no stamp")
    return match[1]


def campaign_start(name: str, zone: str) -> datetime:
    """Parse the campaign start time from a baseline name."""
    try:
        return parse_timestamp(parse_baseline_stamp(name), zone)
    except ValueError as error:
        raise BaselineError(
            f"the stamp of the baseline {name} is not a time"
        ) from error


def _build_snapshot_lines(inventory: DataFrame, site: str) -> DataFrame:
    string_columns = [
        name for name in INVENTORY.headers if (name, "string") in inventory.dtypes
    ]
    return site_inventory(inventory, site).withColumns(
        {name: empty_as_null(name) for name in string_columns}
    )


def _compute_line_totals(lines: DataFrame) -> tuple[int, str]:
    """Return the row count and checksum of ``lines``, whose columns must all be strings."""
    hashes = lines.select(
        xxhash64(to_json(array("*"))).cast("decimal(19,0)").alias("hash")
    )
    count, hash_sum = hashes.agg(F.count("*"), F.sum("hash")).first()
    return count, f"{int(hash_sum or 0) % 2**64:016x}"


def create_baseline(
    inventory: DataFrame, config: CampaignConfig, state: Location
) -> DataFrame:
    """Start a campaign by writing a baseline at the run time, and return its lines as strings.

    Raises:
        BaselineError: A baseline with the same or a later timestamp exists, or the written lines,
            when read back, differ from the export in row count or checksum. No baseline is added
            in either case.
    """
    name = BASELINE_NAME_TEMPLATE.format(config.stamp)
    if any(existing >= name for existing in list_baselines(state)):
        raise BaselineError(
            f"{state} already has a baseline from {config.stamp} or later"
        )
    lines = _build_snapshot_lines(inventory, config.site)
    # The baseline status replaces any status column already in the export.
    with_status = lines.drop("status").withColumn("line_status", lit(BASELINE_STATUS))
    string_fields = [
        StructField(field.name, StringType(), metadata=field.metadata)
        for field in with_status.schema
    ]
    baseline_df = with_status.to(StructType(string_fields))

    def reconcile(staging_dir: Location, written_df: DataFrame) -> None:
        export_count, expected, actual = run_concurrently(
            state.spark,
            inventory.count,
            *(partial(_compute_line_totals, df) for df in (baseline_df, written_df)),
        )
        if actual != expected:
            raise BaselineError(
                f"{name} does not reconcile with its export: {actual}, not {expected}"
            )
        (staging_dir / _TOTALS_FILE).write_json(
            ControlTotals(export_count, *actual)._asdict()
        )

    return write_csv(
        baseline_df, state, replace(SNAPSHOT_LAYOUT, file_name=name), reconcile
    )


def read_control_totals(state: Location) -> ControlTotals | None:
    """Return the active baseline's control totals, or None for a manually added baseline."""
    baseline = state / get_latest_baseline(state)
    if baseline.is_file() or not (baseline / _TOTALS_FILE).exists():
        return None
    return ControlTotals(**(baseline / _TOTALS_FILE).read_json())


def verify_baseline(state: Location) -> None:
    """Read the baseline in force, and raise ``BaselineError`` unless it has its control totals."""
    totals = read_control_totals(state)
    baseline = state / get_latest_baseline(state)
    if totals is None:
        return
    try:
        actual = _compute_line_totals(
            scan_csv(baseline, SNAPSHOT_LAYOUT, verbatim=True)
        )
    except FeedError as error:
        raise BaselineError(f"the baseline is damaged: {error}") from error
    if actual != (totals.kept_records, totals.checksum):
        raise BaselineError(f"{baseline} does not agree with its control totals")


def snapshot_inventory(
    inventory: DataFrame, config: CampaignConfig, state: Location
) -> None:
    """Overwrite the current snapshot with the site's inventory, creating a baseline if needed."""
    if list_baselines(state):
        lines = _build_snapshot_lines(inventory, config.site)
    else:
        lines = create_baseline(inventory, config, state)
    write_csv(lines, state, SNAPSHOT_LAYOUT)


def read_snapshots(state: Location) -> DataFrame:
    """Union the active baseline and the current snapshot, labeled by ``snapshot_kind``."""

    def read_snapshot(kind: str, name: str, stamp: str | None) -> DataFrame:
        return scan_csv(state.output(name), SNAPSHOT_LAYOUT).select(
            lit(kind).alias("snapshot_kind"),
            lit(stamp).cast("string").alias("stamp"),
            *SNAPSHOT_LAYOUT.headers,
        )

    baseline = get_latest_baseline(state)
    return read_snapshot(
        "baseline", baseline, parse_baseline_stamp(baseline)
    ).unionByName(read_snapshot("current", SNAPSHOT_LAYOUT.file_name, None))
