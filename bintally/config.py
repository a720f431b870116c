"""Run configuration. Jobs read the run time, time zone and seed from here, never from the host."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone, tzinfo
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from bintally.vocabulary import CANCELLED, MOVEMENT_TYPES

# Format of the local timestamps used in task and baseline names.
TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"
TIMESTAMP_PATTERN = "[0-9]{8}_[0-9]{6}"


def resolve_time_zone(name: str) -> tzinfo:
    """Resolve a region such as ``Asia/Tokyo`` or a fixed offset such as ``+09:00``."""
    if name.startswith(("+", "-")):
        return datetime.strptime(name, "%z").tzinfo
    try:
        return ZoneInfo(name)
    except ZoneInfoNotFoundError as error:
        raise ValueError(f"unknown time zone {name!r}") from error


def parse_timestamp(timestamp: str, zone: str) -> datetime:
    """Parse a local timestamp string in the given time zone and return it as a UTC datetime."""
    local_time = datetime.strptime(timestamp, TIMESTAMP_FORMAT).replace(
        tzinfo=resolve_time_zone(zone)
    )
    return local_time.astimezone(timezone.utc)


@dataclass(frozen=True)
class CampaignConfig:
    """Configuration for selecting bins to count and splitting them into tasks.

    Attributes:
        site: The storage system whose bins are counted.
        group: The group of bin types that this run selects from.
        run_time: Time of the run, used in task names and as the as-of time for current stock.
        start: Campaign start time. The full pipeline reads it from the baseline;
            standalone reports need it set explicitly.
        zone: The site's time zone, used for all local dates and timestamps.
        bin_count: Number of bins to select per run.
        task_count: Number of tasks to split the selected bins into.
        seed: Seed for all random choices. Defaults to the formatted run timestamp.
        publish: Whether to publish the tasks to the outbox.
        refuse_ongoing: Whether to fail the run if an audit is in progress.
        ignored_statuses: Audit statuses to exclude.
        movement_types: Stock transaction types that count as activity.
        time_format: Spark datetime pattern for timestamps in JSON pages and CSV exports, which
            are then interpreted as UTC. If unset, timestamps are parsed as ISO 8601.
    """

    site: str
    group: str
    run_time: datetime
    start: datetime | None = None
    zone: str = "UTC"
    bin_count: int = 700
    task_count: int = 13
    seed: str | None = None
    publish: bool = False
    refuse_ongoing: bool = False
    ignored_statuses: tuple[str, ...] = (CANCELLED,)
    movement_types: tuple[str, ...] = MOVEMENT_TYPES
    time_format: str | None = None

    def __post_init__(self) -> None:
        if self.bin_count < 1 or self.task_count < 1:
            raise ValueError("bin_count and task_count must be at least 1")
        if any(
            timestamp and timestamp.tzinfo is None
            for timestamp in (self.run_time, self.start)
        ):
            raise ValueError("run_time and start must carry a time zone")
        resolve_time_zone(self.zone)

    def local(self, timestamp: datetime) -> datetime:
        """Convert a datetime to the site's time zone."""
        return timestamp.astimezone(resolve_time_zone(self.zone))

    @property
    def campaign_start(self) -> datetime:
        """The campaign start time, defaulting to the run time."""
        return self.start or self.run_time

    @property
    def stamp(self) -> str:
        """The local run time, formatted for use in task and baseline names."""
        return self.local(self.run_time).strftime(TIMESTAMP_FORMAT)

    @property
    def draw_seed(self) -> str:
        """The effective random seed: ``seed`` if set, otherwise ``stamp``."""
        return self.stamp if self.seed is None else self.seed
