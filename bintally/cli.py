"""Plan warehouse cycle counts on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from bintally.config import CampaignConfig, parse_timestamp
from bintally.errors import CampaignError
from bintally.plans.campaign import begin_campaign, run_campaign
from bintally.plans.catalog import JOBS
from bintally.plans.recovery import back_up_state, restore_state
from bintally.plans.timeline import look_up_timeline
from bintally.session import build_session
from bintally.sources.feeds import Feeds, open_parquet_feeds
from bintally.sources.landing import open_landing_feeds, scan_bin_groups
from bintally.sources.outbox import publish_tasks
from bintally.workspace.locations import Location
from bintally.workspace.tables import write_table

log = logging.getLogger("bintally")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 0 on success and 1 if a check or a stage failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if getattr(args, "landing", None) and not args.groups:
        parser.error("--landing needs --groups")
    if args.command == "publish" and not args.stamp:
        parser.error("publish needs the --stamp of the run that wrote the task list")
    try:
        config = _config(args) if "site" in args else None
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), config, args)
    except CampaignError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0


def _run_command(
    spark: SparkSession, config: CampaignConfig, args: argparse.Namespace
) -> None:
    """Write the status report and the next tasks."""
    state = Location(spark, args.state)
    output = Location(spark, args.output)
    run_campaign(_load_feeds(spark, args), config, state, output)
    log.info("run %s is complete", config.stamp)


def _new_campaign_command(
    spark: SparkSession, config: CampaignConfig, args: argparse.Namespace
) -> None:
    """Start a new campaign with a new baseline and write its status report."""
    state = Location(spark, args.state)
    output = Location(spark, args.output)
    begin_campaign(_load_feeds(spark, args), config, state, output)


def _publish_command(
    spark: SparkSession, config: CampaignConfig, args: argparse.Namespace
) -> None:
    """Publish an existing task list, or resume a failed publish."""
    publish_tasks(Location(spark, args.output), config)


def _job_command(
    spark: SparkSession, config: CampaignConfig, args: argparse.Namespace
) -> None:
    """Run a built-in job and write its result as Parquet to FOLDER/results/NAME."""
    job = JOBS[args.name]
    available_kwargs = {
        "config": config,
        "folder": args.folder,
        "sites": args.sites or [config.site],
        "report_csv": args.report,
        "previous_run": parse_timestamp(args.previous_run or args.start, args.zone),
    }
    job_kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in available_kwargs
    }
    write_table(
        job(spark, args.data, **job_kwargs),
        Location(spark, args.folder) / "results",
        args.name,
    )


def _backup_command(spark: SparkSession, _: None, args: argparse.Namespace) -> None:
    """Create a verified backup of the state folder."""
    backup_number = back_up_state(
        Location(spark, args.state), Location(spark, args.backups)
    )
    log.info("backup %d is complete", backup_number)


def _restore_command(spark: SparkSession, _: None, args: argparse.Namespace) -> None:
    """Restore the latest valid backup into a state folder whose baseline is missing."""
    restored = restore_state(Location(spark, args.backups), Location(spark, args.state))
    log.info("backup %d was restored", restored.number)


def _history_command(spark: SparkSession, _: None, args: argparse.Namespace) -> None:
    """Print the stored timeline events for the given bins as JSON lines."""
    bins_df = spark.createDataFrame(zip(args.bins), "bin string")
    events_df = look_up_timeline(Location(spark, args.folder), bins_df).orderBy(
        "bin", "event_no"
    )
    for (line,) in events_df.selectExpr("to_json(struct(*))").toLocalIterator():
        print(line)


def _load_feeds(spark: SparkSession, args: argparse.Namespace) -> Feeds:
    if args.landing:
        feeds = open_landing_feeds(Location(spark, args.landing), args.time_format)
    else:
        feeds = open_parquet_feeds(spark, args.data)
    if args.groups:
        return feeds.replacing(bin_groups=scan_bin_groups(Location(spark, args.groups)))
    return feeds


def _config(args: argparse.Namespace) -> CampaignConfig:
    options = {
        field.name: getattr(args, field.name, None) for field in fields(CampaignConfig)
    }
    now = datetime.now(timezone.utc).replace(microsecond=0)
    options["run_time"] = parse_timestamp(args.stamp, args.zone) if args.stamp else now
    options["start"] = options["start"] and parse_timestamp(options["start"], args.zone)
    if args.ignored_statuses is not None:
        options["ignored_statuses"] = tuple(args.ignored_statuses)
    return CampaignConfig(
        **{name: value for name, value in options.items() if value is not None}
    )


def _build_parser() -> argparse.ArgumentParser:
    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument(
        "--site", required=True, help="the storage system to count"
    )
    config_parser.add_argument(
        "--group", required=True, help="the group of bin types to select from"
    )
    config_parser.add_argument(
        "--zone", required=True, help="the site's time zone, e.g. Asia/Tokyo"
    )
    config_parser.add_argument(
        "--stamp", help="the run's local time as yyyyMMdd_HHmmss; default now"
    )
    config_parser.add_argument(
        "--bins", dest="bin_count", type=int, help="bins per run"
    )
    config_parser.add_argument(
        "--tasks", dest="task_count", type=int, help="tasks per run"
    )
    config_parser.add_argument(
        "--seed", help="fixes the random choices; default the stamp"
    )
    config_parser.add_argument(
        "--time-format", help="the feeds' UTC times, e.g. 'yyyy/MM/dd HH:mm:ss'"
    )
    config_parser.add_argument(
        "--ignored-statuses",
        nargs="*",
        help="audits in these do not count; default CANCELLED",
    )

    paths_parser = argparse.ArgumentParser(add_help=False)
    source_group = paths_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="a folder of Parquet feeds")
    source_group.add_argument(
        "--landing", help="a folder of JSON pages and CSV exports"
    )
    paths_parser.add_argument(
        "--groups", help="a JSON file with the groups of bin types"
    )
    paths_parser.add_argument(
        "--state", required=True, help="the folder to keep between runs"
    )
    paths_parser.add_argument(
        "--output", required=True, help="the folder for the report and the tasks"
    )

    parser = argparse.ArgumentParser(prog="bintally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, parents=[config_parser, *parents]
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run_command, paths_parser)
    run_parser.add_argument(
        "--publish", action="store_true", help="put the tasks in the outbox"
    )
    run_parser.add_argument(
        "--refuse-ongoing", action="store_true", help="stop if an audit is ongoing"
    )

    add_command("new-campaign", _new_campaign_command, paths_parser)

    publish_parser = add_command("publish", _publish_command)
    publish_parser.add_argument(
        "--output", required=True, help="the folder that holds the task list"
    )
    publish_parser.set_defaults(publish=True)

    job_parser = add_command("job", _job_command)
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument("--data", required=True, help="a folder of Parquet feeds")
    job_parser.add_argument(
        "--folder", required=True, help="where the job keeps its files"
    )
    job_parser.add_argument(
        "--start", required=True, help="the stamp of the campaign's baseline"
    )
    job_parser.add_argument(
        "--sites", nargs="+", help="for jobs over several sites; default --site"
    )
    job_parser.add_argument(
        "--report", help="a status report CSV to plan from, instead of the logs"
    )
    job_parser.add_argument(
        "--previous-run", help="the stamp that a first refresh compares with"
    )
    job_parser.add_argument(
        "--publish", action="store_true", help="let the job fill the outbox"
    )

    for name, action in {
        "backup": _backup_command,
        "restore": _restore_command,
    }.items():
        recovery_parser = subparsers.add_parser(name, help=action.__doc__)
        recovery_parser.add_argument(
            "--state", required=True, help="the folder to keep between runs"
        )
        recovery_parser.add_argument(
            "--backups", required=True, help="the folder of numbered backups"
        )
        recovery_parser.set_defaults(action=action)

    history_parser = subparsers.add_parser("history", help=_history_command.__doc__)
    history_parser.add_argument("bins", nargs="+", metavar="BIN")
    history_parser.add_argument(
        "--folder", required=True, help="the folder of the job bin_timeline"
    )
    history_parser.set_defaults(action=_history_command)

    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    return parser
