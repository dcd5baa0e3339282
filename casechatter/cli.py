"""Command-line interface with one subcommand per job.

Each subcommand is a function in this module. Its docstring is used as the help text, and its
parameters map to entries in ``OPTIONS``. Parameters without a default become required options.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from casechatter.functions.dates import date_range
from casechatter.jobs import feed, reports, tweets, views, weekly
from casechatter.jobs import publishers as publisher_jobs
from casechatter.jobs.ledger import Ledger
from casechatter.jobs.schedule import Schedule, raise_on_failures
from casechatter.plans.countries import CountryList
from casechatter.queries.directory import discover_queries
from casechatter.queries.inputs import read_country_lookup
from casechatter.session import build_session
from casechatter.sources.inbox import ReportInbox
from casechatter.sources.standard_countries import (
    build_standard_countries,
    build_standard_overrides,
)
from casechatter.storage import tables
from casechatter.storage.database import Database
from casechatter.storage.lake import Lake, TableSpec
from casechatter.streaming import cases as case_streams
from casechatter.streaming import files as file_streams
from casechatter.streaming import tweets as tweet_streams

OPTIONS = {
    "report_folder": {"help": "folder with MM-dd-yyyy.csv files at any depth"},
    "tweet_folder": {"help": "folder with text files below feed/yyyy/MM/dd/"},
    "countries": {
        "help": "folder with countries.parquet and country_overrides.parquet (default: ISO 3166)"
    },
    "day": {"type": date.fromisoformat, "help": "the date to process, as yyyy-MM-dd"},
    "start": {"type": date.fromisoformat, "help": "the first date, as yyyy-MM-dd"},
    "end": {
        "type": date.fromisoformat,
        "help": "the last date, inclusive (default: the first)",
    },
    "redo": {"action": "store_true", "help": "also redo the runs that have completed"},
    "search_names": {
        "action": "store_true",
        "help": "give unresolved names the code of the nearest country",
    },
    "by_country": {
        "action": "store_true",
        "help": "from now on also keep the copy reports_by_country",
    },
    "publisher": {"help": "the publisher's folder below the report folder"},
    "publishers": {
        "help": "pattern for the publishers' folders, such as '*', to spare listing all earlier reports"
    },
    "replace": {
        "action": "store_true",
        "help": "replace the rows that the database has for these days",
    },
    "issue_no": {
        "type": int,
        "help": "the number of this issue, from 1; greater is newer",
    },
    "case_table": {"help": "the table of running totals to read"},
    "tweet_table": {"help": "the table of tweets to read"},
    "rows_per_file": {"type": int, "help": "the most rows that a file may hold"},
    "url": {"help": "the database's JDBC URL"},
    "table": {"help": "the database table to append to"},
    "properties": {
        "type": Path,
        "help": "JSON file with connection properties such as user and password",
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute' (default: stop when caught up)"
    },
    "statement": {"help": "the SQL to run"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "data_folder": {"help": "folder with one <table>.parquet per table"},
    "rows": {"type": int, "help": "how many rows to show"},
}

COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def run_day(
    lake: Lake, report_folder, tweet_folder, day=None, countries=None, publishers=None
) -> None:
    """Run both daily jobs for a date (default: yesterday), plus the weekly join on Wednesdays."""
    scheduler = Schedule(
        lake, report_folder, tweet_folder, _country_list(lake, countries), publishers
    )
    raise_on_failures(scheduler.run_day(day))


@command
def backfill(
    lake: Lake, report_folder, tweet_folder, start, end=None, redo=False, countries=None
) -> None:
    """Run the daily and weekly jobs for a range of dates."""
    scheduler = Schedule(
        lake, report_folder, tweet_folder, _country_list(lake, countries)
    )
    raise_on_failures(scheduler.backfill(start, end or start, redo_completed=redo))


@command
def resume(
    lake: Lake, report_folder, tweet_folder, start, end=None, countries=None
) -> None:
    """After a full shutdown, rerun the jobs that failed, stalled or never started."""
    scheduler = Schedule(
        lake, report_folder, tweet_folder, _country_list(lake, countries)
    )
    raise_on_failures(scheduler.resume(start, end or start))


@command
def restart(lake: Lake, report_folder, tweet_folder, countries=None) -> None:
    """After a full shutdown, retry the incomplete runs in the ledger and recompute the affected weeks."""
    raise_on_failures(
        Schedule(
            lake, report_folder, tweet_folder, _country_list(lake, countries)
        ).restart()
    )


@command
def expect_reports(lake: Lake, publisher, start, end=None) -> None:
    """Register a publisher's reports for a range of dates as pending in publisher_loads."""
    publishers_df = lake.spark.range(1).select(F.lit(publisher).alias("publisher"))
    publisher_jobs.register_expected_reports(
        lake, publishers_df, date_range(start, end or start)
    )


@command
def retry_reports(lake: Lake, report_folder, countries=None) -> None:
    """Load the pending reports in publisher_loads whose files have arrived."""
    publisher_jobs.load_due_reports(lake, report_folder, _country_list(lake, countries))


@command
def load_reports(
    lake: Lake,
    report_folder,
    start,
    end=None,
    search_names=False,
    by_country=False,
    countries=None,
) -> None:
    """Load report files into cleaned_reports and country_totals."""
    days = date_range(start, end or start)
    reports.load_reports(
        lake,
        days,
        report_folder,
        _country_list(lake, countries),
        search_names,
        by_country,
    )


@command
def load_states(lake: Lake, report_folder, start, end=None, countries=None) -> None:
    """Aggregate report files by state and country into state_totals."""
    reports.load_state_totals(
        lake,
        date_range(start, end or start),
        report_folder,
        _country_list(lake, countries),
    )


@command
def merge_reissues(lake: Lake, report_folder, issue_no, countries=None) -> None:
    """Upsert reissued report files from another folder, matching loaded files by relative path."""
    with ReportInbox(lake.spark, report_folder).lines() as lines_df:
        reports.upsert_reissued_reports(
            lake,
            lines_df.withColumn("issue_no", F.lit(issue_no)),
            _country_list(lake, countries),
        )


@command
def parse_tweets(lake: Lake, tweet_folder, start, end=None) -> None:
    """Parse tweet files into parsed_tweets and quarantined_lines."""
    feed.parse_feed(lake, date_range(start, end or start), tweet_folder)


@command
def summarise_tweets(
    lake: Lake, start, end=None, tweet_table=tables.PARSED_TWEETS.name
) -> None:
    """Write each country's tweet count, top words and top hashtags per day to tweet_summary."""
    tweets.run_tweet_summary(
        lake, date_range(start, end or start), _resolve_table_name(lake, tweet_table)
    )


@command
def compact_tweets(
    lake: Lake,
    start,
    end=None,
    tweet_table=file_streams.LANDED_TWEETS.name,
    rows_per_file=tweets.ROWS_PER_FILE,
) -> None:
    """Compact the tweets for a range of dates into fewer, larger files in compact_tweets."""
    tweets.compact_tweets(
        lake,
        _resolve_table_name(lake, tweet_table),
        date_range(start, end or start),
        rows_per_file,
    )


@command
def join_week(
    lake: Lake,
    day,
    case_table=tables.COUNTRY_TOTALS.name,
    tweet_table=tables.TWEET_SUMMARY.name,
) -> None:
    """Join cases and tweets over the seven days before a date into weekly_join."""
    weekly.join_week(
        lake,
        day,
        _resolve_table_name(lake, case_table),
        _resolve_table_name(lake, tweet_table),
    )


@command
def export_week(lake: Lake, day, url, table, properties=None, replace=False) -> None:
    """Append the joined rows for the seven days before a date to a relational database table."""
    database = Database(url, json.loads(properties.read_text()) if properties else {})
    weekly.export_week(lake, day, database, table, replace)


@command
def stream_tweets(lake: Lake, tweet_folder, every=None) -> None:
    """Stream new tweet files into landed_tweets, ingesting each line exactly once."""
    file_streams.ingest_tweets(lake, tweet_folder, every).awaitTermination()


@command
def stream_summaries(lake: Lake, every=None) -> None:
    """Incrementally update hourly_tweet_counts, live_top_tags, tag_activity and unique_tweets from landed_tweets."""
    landed_tweets_df = lake.table(file_streams.LANDED_TWEETS).stream()
    tweet_streams.track_hourly_counts(lake, landed_tweets_df, every)
    tweet_streams.track_top_tags(lake, landed_tweets_df, every)
    tweet_streams.track_tag_activity(lake, landed_tweets_df, every)
    tweet_streams.track_unique_tweets(lake, landed_tweets_df, every)
    if every:
        lake.spark.streams.awaitAnyTermination()


@command
def stream_reports(lake: Lake, report_folder, every=None, countries=None) -> None:
    """Stream new report files into live_report_totals."""
    file_streams.track_report_totals(
        lake, report_folder, _country_list(lake, countries), every
    ).awaitTermination()


@command
def status(lake: Lake, rows=20) -> None:
    """Update the run ledger and its outbox, then show the latest runs."""
    Ledger(lake).merge()
    runs_df = lake.read(tables.RUN_LEDGER).orderBy(F.col("job_date").desc(), "etl")
    runs_df.select(
        "job_date", "etl", "run_status", "app_id", "app_runtime", "submissions"
    ).show(rows, truncate=False)


@command
def sql(lake: Lake, statement, rows=20) -> None:
    """Run SQL on the lake's tables and the views country_stats, coordinate_stats, top_hashtags and unique_tweets."""
    for spec in _get_existing_table_specs(lake).values():
        lake.table(spec)
    views.register_dashboard_views(lake)
    if lake.has(tweet_streams.TWEET_DELIVERIES):
        tweet_streams.unique_tweets(lake).createOrReplaceTempView("unique_tweets")
    lake.spark.catalog.setCurrentDatabase(lake.database)
    lake.spark.sql(statement).show(rows, truncate=False)


@command
def query(lake: Lake, name, data_folder, rows=20) -> None:
    """Run a predefined query, write its result under results/ in the lake and show the first rows."""
    result_df = discover_queries()[name](lake.spark, data_folder)
    output_folder = (lake.folder / "results").new_subfolder(name)
    result_df.write.mode("append").parquet(str(output_folder))
    lake.spark.read.parquet(str(output_folder)).show(rows, truncate=False)
    print(f"Stored in {output_folder}")


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("casechatter").setLevel(logging.INFO)
    lake = Lake(build_session(), options.pop("lake"), options.pop("database"))
    COMMANDS[options.pop("command")](lake, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="casechatter", description="Epidemic reports and tweets on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.add_argument(
            "--lake", required=True, help="the output folder that holds the tables"
        )
        subparser.add_argument(
            "--database", help="its catalog database (default: the folder's name)"
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            option_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **option_kwargs,
                **OPTIONS[parameter.name],
            )
    return parser


def _country_list(lake: Lake, folder: str | None) -> CountryList:
    if folder:
        return read_country_lookup(lake.spark, folder)
    return CountryList(
        build_standard_countries(lake.spark), build_standard_overrides(lake.spark)
    )


def _get_existing_table_specs(lake: Lake) -> dict[str, TableSpec]:
    """Return the specs of this package's tables that exist in the lake, keyed by table name."""
    modules = (tables, case_streams, file_streams, tweet_streams)
    specs = [
        value
        for module in modules
        for value in vars(module).values()
        if isinstance(value, TableSpec)
    ]
    return {spec.name: spec for spec in specs if lake.has(spec)}


def _resolve_table_name(lake: Lake, table: str) -> str:
    """Return the catalog name of a lake table. Other names are returned unchanged for the catalog to resolve."""
    spec = _get_existing_table_specs(lake).get(table)
    return lake.table(spec).name if spec else table
