"""Streaming jobs that ingest tweet and report files as they arrive in the input folders.

Files must be delivered by an atomic move or upload and must not be modified afterwards.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casechatter.functions.dates import REPORT_DATE_COLUMNS
from casechatter.jobs.reports import alert_on_new_headers
from casechatter.plans.cases import COUNT_COLUMNS, build_sum_aggregates
from casechatter.plans.countries import CountryList
from casechatter.plans.feed import classify_scan, parse_lines, get_rejected_lines
from casechatter.plans.reports import (
    audited_scan,
    clean_reports,
    is_loadable,
    parse_report_cells,
)
from casechatter.sources.inbox import ReportInbox, TweetInbox
from casechatter.sources.lines import scan_whole_files, stream_file_list, stream_text
from casechatter.storage.lake import Lake, TableSpec
from casechatter.storage.tables import PARSED_TWEETS, REJECT_FIELDS, TOTAL_FIELDS
from casechatter.streaming.runner import merge_aggregates, run_stream

FILES_PER_BATCH = 2_000

LANDED_TWEETS = replace(PARSED_TWEETS, name="landed_tweets")
LANDED_REJECTS = TableSpec("landed_rejects", REJECT_FIELDS, dated_by=("file_path",))
LIVE_REPORT_TOTALS = TableSpec(
    "live_report_totals",
    f"country string, {TOTAL_FIELDS}, file_count bigint, month string, day string",
    partition_by=("month",),
    dated_by=REPORT_DATE_COLUMNS,
)
REPORTS_SET_ASIDE = TableSpec(
    "reports_set_aside",
    "file_path string, report_date date, header string, verdict string",
    dated_by=("report_date",),
)


def ingest_tweets(
    lake: Lake,
    input_folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Parse new tweet files into ``landed_tweets`` and quarantine malformed lines in ``landed_rejects``.

    A late-arriving file is written to the partition for its folder date. Each line is ingested exactly once.
    """
    root = TweetInbox(lake.spark, input_folder).root
    tweets_table = lake.table(LANDED_TWEETS)
    rejects_table = lake.table(LANDED_REJECTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with classify_scan(batch_df, root) as lines_df:
            tweets_table.append_once(
                batch_id, parse_lines(lines_df), key=("file_path", "line_no")
            )
            rejects_table.append_once(
                batch_id, get_rejected_lines(lines_df), key=("file_path", "line_no")
            )

    return run_stream(
        lake,
        tweets_table.spec.name,
        stream_text(root, files_per_batch),
        process_batch,
        every,
    )


def track_report_totals(
    lake: Lake,
    input_folder: str,
    country_lookup: CountryList,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Merge each new report file into the country totals in ``live_report_totals``.

    Files with no date or an unknown header are quarantined in ``reports_set_aside`` without failing
    the stream. A segmented file is read in full by the batch that contains its first segment.
    """
    root = ReportInbox(lake.spark, input_folder).root
    totals_table = lake.table(LIVE_REPORT_TOTALS)
    quarantine_table = lake.table(REPORTS_SET_ASIDE)
    key_columns = ["country", *REPORT_DATE_COLUMNS]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with audited_scan(scan_whole_files(batch_df, root), root) as (
            lines_df,
            files_df,
        ):
            alert_on_new_headers(lake, files_df)
            quarantine_table.append_once(
                batch_id, files_df.filter(~is_loadable()), key=("file_path",)
            )
            cleaned_df = clean_reports(
                parse_report_cells(lines_df, files_df), country_lookup
            )
            file_totals_df = cleaned_df.groupBy(*key_columns, "file_path").agg(
                *build_sum_aggregates(*COUNT_COLUMNS), F.lit(1).alias("file_count")
            )
            merge_aggregates(
                totals_table,
                batch_id,
                file_totals_df,
                key_columns,
                build_sum_aggregates(*COUNT_COLUMNS, "file_count"),
            )

    return run_stream(
        lake,
        totals_table.spec.name,
        stream_file_list(root, files_per_batch),
        process_batch,
        every,
    )
