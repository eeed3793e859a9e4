"""Run a site's jobs and queries. Defaults to the scheduled refresh if no command is given."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millgain.config import SiteConfig
from millgain.functions.clock import parse_clock_time
from millgain.jobs.actions import CurrentActions
from millgain.jobs.archiving import ReadingTiers
from millgain.jobs.backfill import backfill
from millgain.jobs.database import refresh_database
from millgain.jobs.downsampling import summarize_readings, get_summary_table
from millgain.jobs.ingestion import FEEDS, Delivery, Ingestion
from millgain.jobs.landing import Landing
from millgain.jobs.migration import migrate
from millgain.jobs.onboarding import onboard_mills
from millgain.jobs.refresh import StoredReport, horizon_start, refresh
from millgain.jobs.restatement import StoredGains
from millgain.jobs.retention import REPLAY_WINDOW, reclaim_store
from millgain.queries import available_queries
from millgain.session import build_session
from millgain.sources.folder import Folder
from millgain.sources.plant import INPUTS, scan_stored_report_as_found, table_path
from millgain.streaming.landing import LandingJob
from millgain.streaming.monitoring import StoppageAlertJob, SignalStatusJob
from millgain.streaming.pairing import BaselineJob, ValidReadingsJob
from millgain.streaming.report import GainReportJob, SlotRunsJob

Options = argparse.Namespace
Command = Callable[[SparkSession, SiteConfig, Options], None]

LIVE_JOBS = {
    "landing": LandingJob,
    "valid-readings": ValidReadingsJob,
    "baseline": BaselineJob,
    "slot-runs": SlotRunsJob,
    "report": GainReportJob,
    "board": SignalStatusJob,
    "alerts": StoppageAlertJob,
}


def run_refresh(spark: SparkSession, site: SiteConfig, options: Options) -> None:
    """Recompute the report's last 48 hours, or everything from --start, and keep older history."""
    start = (
        horizon_start(datetime.now(), site.settings)
        if options.wall_clock
        else options.start
    )
    if site.databases:
        mills = site.mills or site.plant(spark).mills
        refresh_database(spark, site.databases, mills, site.settings, start)
    else:
        plant = site.plant(spark)
        refresh(
            plant, StoredReport(site.open_store(spark, "report"), plant.mills), start
        )


def run_backfill(spark: SparkSession, site: SiteConfig, options: Options) -> None:
    """Backfill the stored report over the full history, or resume an interrupted backfill."""
    plant = site.plant(spark)
    target = StoredReport(site.open_store(spark, "report"), plant.mills)
    finished = backfill(
        plant, target, options.name, options.stretches, options.stop_after
    )
    print("finished" if finished else "stopped; run it again to go on")


def run_import_report(spark: SparkSession, site: SiteConfig, options: Options) -> None:
    """Initialize the stored report from the one in the plant directory, unless it already has rows."""
    mills = site.plant(spark).mills
    target = StoredReport(site.open_store(spark, "report"), mills)
    if not target.table.partitions:
        target.adopt(scan_stored_report_as_found(spark, site.data))


def run_onboard(spark: SparkSession, site: SiteConfig, options: Options) -> None:
    """Add newly registered mills to the stored report and backfill their history."""
    plant = site.plant(spark)
    onboard_mills(
        plant,
        StoredReport(site.open_store(spark, "report"), plant.mills),
        options.again,
    )


def run_archive(spark: SparkSession, site: SiteConfig, options: Options) -> None:
    """Archive landed readings that the report no longer needs."""
    ReadingTiers(site.open_store(spark, "landing")).archive_old(site.plant(spark))


def run_land(spark: SparkSession, site: SiteConfig, options: Options) -> None:
    """Load the plant's readings into daily landing partitions and quarantine invalid rows."""
    plant = site.plant(spark)
    Landing(site.open_store(spark, "landing")).load(
        plant.readings, plant.catalog, options.delivery
    )


def run_merge_late(spark: SparkSession, site: SiteConfig, options: Options) -> None:
    """Merge late-arriving readings into the stored history, initializing it from the plant's readings if empty."""
    plant = site.plant(spark)
    history = site.reading_history(spark)
    if not history.table.partitions:
        history.add(plant.readings)
    history.merge(plant.late_readings, options.delivery)


def run_merge_actions(spark: SparkSession, site: SiteConfig, options: Options) -> None:
    """Upsert the action log into the current actions table."""
    CurrentActions(site.open_store(spark, "actions")).merge(
        site.plant(spark).actions, options.delivery
    )


def run_ingest(spark: SparkSession, site: SiteConfig, options: Options) -> None:
    """Ingest a directory of new readings, corrections and actions, and update the report."""
    entry_names = Folder(spark, options.folder).names()
    paths = {role: table_path(options.folder, INPUTS[role][0]) for role in FEEDS}
    feeds = {
        role: spark.read.parquet(path)
        for role, path in paths.items()
        if path.rpartition("/")[2] in entry_names
    }
    if not feeds:
        raise SystemExit(f"{options.folder} holds no readings, corrections or actions")
    Ingestion(site.plant(spark), site.open_store(spark, "report")).ingest(
        Delivery(options.delivery, **feeds)
    )


def run_reclaim(spark: SparkSession, site: SiteConfig, options: Options) -> None:
    """Compact a store's tables, expire old delivery ids, and print expired paths left by earlier runs."""
    retention_periods = timedelta(hours=options.grace_hours), timedelta(
        days=options.replay_days
    )
    for path in reclaim_store(
        site.open_store(spark, options.store), *retention_periods
    ).left:
        print(path)


def run_downsample(spark: SparkSession, site: SiteConfig, options: Options) -> None:
    """Store 15-minute, per-slot and daily aggregates of every signal."""
    get_summary_table(site.open_store(spark, "summaries")).replace(
        summarize_readings(site.plant(spark).readings)
    )


def run_restate(spark: SparkSession, site: SiteConfig, options: Options) -> None:
    """Restate the stored gains with new runs, actions and late-arriving readings, and show change counts."""
    plant = site.plant(spark)
    gains = StoredGains(site.open_store(spark, "gains"), plant)
    if not gains.table.partitions:
        gains.rebuild()
    gains.restate(plant.late_readings).groupBy("kind").count().show()


def run_migrate(spark: SparkSession, site: SiteConfig, options: Options) -> None:
    """Migrate the wide-format report in the plant directory to a long-format table."""
    mills = site.plant(spark).mills
    migrate(
        scan_stored_report_as_found(spark, site.data),
        mills,
        site.open_store(spark, "long-report"),
    )


def run_stream(spark: SparkSession, site: SiteConfig, options: Options) -> None:
    """Run a streaming job on files arriving in a directory."""
    is_report = options.job == "report"
    if options.take_over and not is_report:
        raise SystemExit("only the report can be taken over")
    store = site.open_store(spark, "report" if is_report else f"live-{options.job}")
    job = LIVE_JOBS[options.job](site.plant(spark), store)
    if options.take_over:
        job.take_over()
    if options.grace_hours is not None:
        job.grace = timedelta(hours=options.grace_hours)
    trigger = {"processingTime": options.every} if options.every else {}
    job.start_on_files(options.inbox, options.max_files, **trigger).awaitTermination()


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def run_show(spark: SparkSession, site: SiteConfig, options: Options) -> None:
    """Show or export the current rows of a stored table."""
    store = site.open_store(spark, options.store)
    paths = store.paths(options.table)
    if not paths:
        raise SystemExit(
            f"store {options.store} has no rows in a table named {options.table}"
        )
    _write_or_show(
        spark.read.schema(store.stored_schema(options.table)).parquet(*paths),
        options.output,
    )


def run_query(options: Options) -> None:
    """Run a query on a plant directory. No configuration file is required."""
    _write_or_show(
        available_queries()[options.query](build_session(), options.data_dir),
        options.output,
    )


def run_list(options: Options) -> None:
    """List the available queries."""
    for name, query in available_queries().items():
        print(f"{name:28}{inspect.getdoc(query)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millgain", description=__doc__)
    parser.add_argument(
        "--config", default="millgain.toml", help="default: %(default)s"
    )
    parser.set_defaults(
        run=run_refresh, start=None, wall_clock=False, block_minutes=None
    )
    subparsers = parser.add_subparsers(metavar="command")

    def add_command(
        name: str, handler: Command | Callable[[Options], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command("refresh", run_refresh)
    backfill_parser = add_command("backfill", run_backfill)
    start_group = refresh_parser.add_mutually_exclusive_group()
    start_group.add_argument(
        "--start", type=parse_clock_time, help="plant time, as YYYY-MM-DD HH:MM"
    )
    start_group.add_argument(
        "--wall-clock",
        action="store_true",
        help="count back from now, not from the newest run",
    )
    for scoring_parser in (refresh_parser, backfill_parser):
        scoring_parser.add_argument(
            "--block-minutes", type=int, help="width of the response blocks"
        )
    backfill_parser.add_argument(
        "--name", default="initial", help="a new name starts over"
    )
    backfill_parser.add_argument(
        "--stretches", type=int, default=12, help="default: %(default)s"
    )
    backfill_parser.add_argument(
        "--stop-after", type=int, help="the most stretches to publish now"
    )
    add_command("import-report", run_import_report)
    add_command("onboard", run_onboard).add_argument(
        "--again",
        type=int,
        nargs="+",
        default=(),
        metavar="MILL",
        help="refill these, though they have columns",
    )
    add_command("archive", run_archive)
    ingest_parser = add_command("ingest", run_ingest)
    for load_parser in (
        ingest_parser,
        add_command("land", run_land),
        add_command("merge-late", run_merge_late),
        add_command("merge-actions", run_merge_actions),
    ):
        load_parser.add_argument(
            "delivery", help="names this load, so that a repeat doubles nothing"
        )
    ingest_parser.add_argument(
        "folder", help="holds the delivered tables, named as in a plant's folder"
    )
    reclaim_parser = add_command("reclaim", run_reclaim)
    reclaim_parser.add_argument(
        "store", help="a folder of the site's store, such as 'report'"
    )
    reclaim_parser.add_argument(
        "--grace-hours", type=float, default=24, help="default: %(default)s"
    )
    reclaim_parser.add_argument(
        "--replay-days",
        type=float,
        default=REPLAY_WINDOW.days,
        help="default: %(default)s",
    )
    add_command("downsample", run_downsample)
    add_command("restate", run_restate)
    add_command("migrate", run_migrate)
    stream_parser = add_command("stream", run_stream)
    stream_parser.add_argument("job", choices=LIVE_JOBS)
    stream_parser.add_argument(
        "inbox", help="holds a folder per table, named as in a plant's folder"
    )
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files per table and batch"
    )
    stream_parser.add_argument(
        "--take-over",
        action="store_true",
        help="start the report from the plant's own tables",
    )
    stream_parser.add_argument(
        "--grace-hours",
        type=float,
        help="free the files that this run superseded so long ago",
    )
    show_parser = add_command("show", run_show)
    query_parser = add_command("query", run_query)
    show_parser.add_argument(
        "store", help="a folder of the site's store, such as 'report'"
    )
    show_parser.add_argument("table", help="a table in that store, such as 'report'")
    query_parser.add_argument("query", choices=available_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    for read_parser in (show_parser, query_parser):
        read_parser.add_argument(
            "--output", help="a new Parquet folder; without it, show the first rows"
        )
    add_command("list", run_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments and configuration before starting Spark, then run the command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("millgain").setLevel(logging.INFO)
    if options.run in (run_query, run_list):
        options.run(options)
        return
    try:
        site = SiteConfig.load(options.config)
        if options.block_minutes is not None:
            site = replace(
                site,
                settings=replace(site.settings, block_minutes=options.block_minutes),
            )
    except ValueError as exc:
        parser.error(str(exc))
    options.run(build_session(), site, options)
