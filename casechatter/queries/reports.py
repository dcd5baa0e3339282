"""Queries on the raw report files."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casechatter.functions.dates import date_range, report_date
from casechatter.jobs import reports as jobs
from casechatter.jobs.publishers import (
    describe_loads,
    register_expected_reports,
    load_due_reports,
)
from casechatter.plans import publishers, reports
from casechatter.plans.cases import COUNT_COLUMNS, compute_country_totals
from casechatter.queries.inputs import (
    FIRST_DAY,
    LAST_DAY,
    list_archived_days,
    read_country_lookup,
    restored_inbox,
)
from casechatter.sources.dataset import read_table
from casechatter.sources.inbox import (
    ReportInbox,
    parse_file_date,
    extract_parent_folder,
)
from casechatter.storage.lake import Lake
from casechatter.storage.scratch import materialize
from casechatter.storage.tables import COUNTRY_TOTALS, REPORTS_BY_COUNTRY, STATE_TOTALS


def daily_report_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report files for all dates and layouts into one cleaned, typed table."""
    lake = _load_all_reports(
        spark, data_dir, partial(jobs.load_reports, by_country=True)
    )
    return jobs.restore_country_name(lake.read(REPORTS_BY_COUNTRY))


def daily_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load and return confirmed, death and recovered counts per country and day."""
    return (
        _load_all_reports(spark, data_dir, jobs.load_reports)
        .read(COUNTRY_TOTALS)
        .drop("reissued_rows")
    )


def daily_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report files and return confirmed, death and recovered counts per state, country and day."""
    return jobs.restore_country_name(
        _load_all_reports(spark, data_dir, jobs.load_state_totals).read(STATE_TOTALS)
    )


def searched_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute country totals, fuzzy matching misspelt and abbreviated names to the closest country."""
    cells_df = reports.parse_report_cells(_read_report_lines(spark, data_dir))
    return compute_country_totals(
        reports.clean_reports(
            cells_df,
            read_country_lookup(spark, data_dir).with_proposals(cells_df, "country"),
        )
    )


def report_reissue_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reissued and late-arriving reports over their earlier versions and return the country totals."""
    lake = Lake.temporary(spark)
    originals_df = _read_report_lines(spark, data_dir)
    country_lookup = read_country_lookup(spark, data_dir)
    jobs.load_reports(
        lake,
        list_archived_days(originals_df, parse_file_date(F.col("file_path"))),
        originals_df,
        country_lookup,
    )
    jobs.upsert_reissued_reports(
        lake, read_table(spark, data_dir, "report_reissues"), country_lookup
    )
    return lake.read(COUNTRY_TOTALS).select(
        "country", report_date().alias("day"), *COUNT_COLUMNS, "reissued_rows"
    )


def late_report_retry(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Load the original files, retry with the latest reissues, and return the load status per publisher and day."""
    lake = Lake.temporary(spark)
    country_lookup = read_country_lookup(spark, data_dir)
    originals_df = _read_report_lines(spark, data_dir)
    reissues_df = read_table(spark, data_dir, "report_reissues")
    latest_issues_df = materialize(
        reissues_df.groupBy("file_path").agg(F.max("issue_no").alias("issue_no"))
    )
    path_col = F.col("file_path")
    dated_paths_df = (
        originals_df.select(path_col)
        .union(latest_issues_df.select(path_col))
        .distinct()
        .filter(parse_file_date(path_col).isNotNull())
    )
    register_expected_reports(
        lake,
        dated_paths_df.select(extract_parent_folder(path_col).alias("publisher")),
        date_range(start, end),
    )

    latest_lines_df = reissues_df.join(
        latest_issues_df, reports.ISSUE_KEY, "semi"
    ).drop("issue_no")
    for archive_df in (
        originals_df,
        originals_df.join(latest_issues_df, "file_path", "anti").unionByName(
            latest_lines_df
        ),
    ):
        with restored_inbox(archive_df) as input_folder:
            load_due_reports(lake, input_folder, country_lookup)
    return describe_loads(lake)


def report_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each country's counts caused by reissued and late-arriving reports."""
    reissues_df = read_table(spark, data_dir, "report_reissues")
    return publishers.compute_revision_deltas(
        _read_report_lines(spark, data_dir),
        reissues_df,
        read_country_lookup(spark, data_dir),
    )


def report_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report file's header, its layout, and whether it can be loaded."""
    with restored_inbox(_read_report_lines(spark, data_dir)) as input_folder:
        return jobs.audit_headers(Lake.temporary(spark), input_folder)


def report_layout_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which each publisher used each header."""
    return publishers.build_layout_history(_read_report_lines(spark, data_dir))


def report_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that permissive parsing converts to null, per numeric field and day."""
    return reports.audit_values(
        reports.parse_report_cells(_read_report_lines(spark, data_dir))
    )


def country_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each country name in the reports to its code, or flag it as unresolved."""
    return reports.audit_country_names(
        reports.parse_report_cells(_read_report_lines(spark, data_dir)),
        read_country_lookup(spark, data_dir),
    )


def country_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a country for each name that the lookup cannot resolve."""
    country_lookup = read_country_lookup(spark, data_dir)
    return country_lookup.search(
        country_lookup.unresolved(
            reports.parse_report_cells(_read_report_lines(spark, data_dir)), "country"
        )
    )


def _read_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_lines")


def _load_all_reports(spark: SparkSession, data_dir: str, load: Callable) -> Lake:
    lake = Lake.temporary(spark)
    with restored_inbox(_read_report_lines(spark, data_dir)) as input_folder:
        load(
            lake,
            ReportInbox(spark, input_folder).days(),
            input_folder,
            read_country_lookup(spark, data_dir),
        )
    return lake
