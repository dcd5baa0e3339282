"""Load daily report files and upsert the reissued versions that publishers send later."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casechatter.functions.dates import (
    REPORT_DATE_COLUMNS,
    DateOrDates,
    normalize_dates,
    with_month_and_day,
)
from casechatter.jobs.ledger import Job, Ledger, Status
from casechatter.plans.cases import COUNT_COLUMNS, build_sum_aggregates
from casechatter.plans.countries import CountryList
from casechatter.plans.reports import (
    ISSUE_KEY,
    ORIGINAL_ISSUE_NO,
    audit_files,
    audited_scan,
    clean_reports,
    is_loadable,
    get_latest_issues,
    parse_report_cells,
)
from casechatter.sources.inbox import ReportInbox, parse_file_date
from casechatter.storage.lake import Lake
from casechatter.storage.scratch import materialize, materialized
from casechatter.storage.tables import (
    CLEANED_REPORTS,
    COUNTRY_TOTALS,
    HEADER_ALERTS,
    REPORT_FILES,
    REPORTS_BY_COUNTRY,
    STATE_TOTALS,
)

log = logging.getLogger(__name__)

# An input folder (as a path or a ReportInbox), or a DataFrame of archived report lines.
ReportSource = str | ReportInbox | DataFrame


def load_reports(
    lake: Lake,
    days: DateOrDates,
    source: ReportSource,
    country_list: CountryList,
    search_names: bool = False,
    by_country: bool = False,
) -> list[date]:
    """Run ``store_reports``, record the run in the ledger and return the dates that had a loadable file.

    The remaining dates are recorded as failed, so they stay pending. ``by_country`` creates ``reports_by_country``,
    a copy optimized for single-country queries over long date ranges, which all subsequent loads keep up to date.
    """
    days = normalize_dates(days)
    with Ledger(lake).run(Job.REPORTS, days) as run:
        if by_country:
            lake.table(REPORTS_BY_COUNTRY)
        run.completed_days = store_reports(
            lake, days, source, country_list, search_names
        )
    return run.completed_days


def store_reports(
    lake: Lake,
    days: DateOrDates,
    source: ReportSource,
    country_list: CountryList,
    search_names: bool = False,
) -> list[date]:
    """Load the report files for ``days`` into ``cleaned_reports`` and aggregate them into ``country_totals``.

    A file with an unknown header is skipped and marked as failed in ``report_files``; other files for
    the same date are still loaded. A rerun overwrites those dates in all three tables, including any
    upserted reissues. Returns the dates that had a loadable file.

    Country names without an exact match are left unchanged, unless ``search_names`` enables fuzzy
    matching to the closest country.
    """
    days = normalize_dates(days)
    with checked_files(lake, days, source) as (lines_df, files_df):
        parsed_df = parse_report_cells(lines_df, files_df)
        if search_names:
            country_list = country_list.with_proposals(parsed_df, "country")
        lake.table(CLEANED_REPORTS).replace_days(
            clean_reports(parsed_df, country_list), days
        )
        _refresh_derived_tables(lake, days)
        lake.table(REPORT_FILES).replace_days(with_load_status(files_df), days)
        return _collect_report_dates(files_df.filter(is_loadable()))


def load_state_totals(
    lake: Lake, days: DateOrDates, source: ReportSource, country_list: CountryList
) -> None:
    """Aggregate the report files for ``days`` by state and country, overwriting those dates in ``state_totals``."""
    days = normalize_dates(days)
    with checked_files(lake, days, source) as (lines_df, files_df):
        grouped_by_state = clean_reports(
            parse_report_cells(lines_df, files_df), country_list
        ).groupBy("state", "country", *REPORT_DATE_COLUMNS)
        lake.table(STATE_TOTALS).replace_days(
            _with_country_partition(
                grouped_by_state.agg(*build_sum_aggregates(*COUNT_COLUMNS))
            ),
            days,
        )


def upsert_reissued_reports(
    lake: Lake, reissues_df: DataFrame, country_list: CountryList
) -> None:
    """Upsert the latest loadable issue of each file from ``reissues_df``, which holds lines with an ``issue_no``.

    Issues may arrive out of order or more than once. An issue with an unknown header is flagged in
    ``report_files`` and the previous issue is retained. Dates without a newer issue are not rewritten.
    ``report_files`` is written last, so an interrupted upsert is safe to rerun.
    """
    report_files_table = lake.table(REPORT_FILES)
    with materialized(
        audit_files(reissues_df).filter(F.col("report_date").isNotNull())
    ) as incoming_issues_df:
        alert_on_new_headers(lake, incoming_issues_df)
        existing_issues_df = report_files_table.read_days(
            _collect_report_dates(incoming_issues_df)
        )
        new_issues_df = with_load_status(incoming_issues_df).join(
            existing_issues_df, ISSUE_KEY, "anti"
        )
        latest_issues_df = get_latest_issues(
            existing_issues_df.unionByName(new_issues_df)
        )
        with materialized(
            new_issues_df.join(latest_issues_df, ISSUE_KEY, "semi")
        ) as files_to_upsert_df:
            replace_files(lake, reissues_df, files_to_upsert_df, country_list)
        report_files_table.append(new_issues_df)


def replace_files(
    lake: Lake, lines_df: DataFrame, files_df: DataFrame, country_list: CountryList
) -> None:
    """Upsert the rows of the loadable files in ``files_df``, replacing existing rows with the same file path.

    Only the affected dates are rewritten. If none of the paths has existing rows, no rewrite is needed.
    """
    if affected_days := _collect_report_dates(files_df):
        cleaned_table = lake.table(CLEANED_REPORTS)
        updates_df = clean_reports(parse_report_cells(lines_df, files_df), country_list)
        paths_df = files_df.select("file_path")
        cleaned_table.revise_days(
            lambda existing_df: existing_df.join(
                paths_df, "file_path", "anti"
            ).unionByName(updates_df),
            affected_days,
            paths_df,
        )
        _refresh_derived_tables(lake, affected_days)


def audit_headers(lake: Lake, input_folder: str) -> DataFrame:
    """Audit every file in the report folder, including undated files, and alert on previously unseen headers."""
    with checked_files(lake, None, input_folder) as (_, files_df):
        return materialize(files_df.drop("issue_no"))


def alert_on_new_headers(lake: Lake, files_df: DataFrame) -> None:
    """Log each unknown header in the audited ``files_df`` and record it in ``header_alerts``, once per header."""
    alerts_table = lake.table(HEADER_ALERTS)
    unknown_header_files_df = files_df.filter(
        (F.col("verdict") == "unknown_header") & F.col("header").isNotNull()
    )
    new_headers_df = (
        unknown_header_files_df.join(alerts_table.read(), "header", "anti")
        .groupBy("header")
        .agg(
            F.count("*").alias("file_count"),
            F.min_by("file_path", F.struct("report_date", "file_path")).alias(
                "first_file"
            ),
            F.min("report_date").alias("first_date"),
        )
    )
    if not unknown_header_files_df.isEmpty():
        with materialized(new_headers_df) as new_alerts_df:
            for alert in new_alerts_df.toLocalIterator():
                log.warning(
                    "New report header in %s: %s", alert.first_file, alert.header
                )
            alerts_table.append(new_alerts_df)


def with_load_status(files_df: DataFrame) -> DataFrame:
    """Convert audited files to ``report_files`` rows, marking files that cannot be loaded as failed."""
    status = F.when(is_loadable(), Status.COMPLETED.value).otherwise(
        Status.FAILED.value
    )
    return with_month_and_day(
        files_df.withColumn("status", status), F.col("report_date")
    )


def restore_country_name(df: DataFrame) -> DataFrame:
    """Restore the original ``country`` value in rows read from a table partitioned by country."""
    return df.withColumn("country", F.col("country_name")).drop("country_name")


@contextmanager
def checked_files(
    lake: Lake, days: DateOrDates | None, source: ReportSource
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the lines and file audit for ``days`` (or the whole folder if ``None``), alerting on new headers."""
    with ExitStack() as stack:
        if isinstance(source, DataFrame):
            lines_df = source.filter(
                parse_file_date(F.col("file_path")).isin(normalize_dates(days))
            )
            files_df = stack.enter_context(materialized(audit_files(lines_df)))
        else:
            inbox = (
                ReportInbox(lake.spark, source) if isinstance(source, str) else source
            )
            lines_df, files_df = stack.enter_context(
                audited_scan(inbox.scan(days), inbox.root)
            )
        alert_on_new_headers(lake, files_df)
        yield lines_df, files_df


def _with_country_partition(df: DataFrame) -> DataFrame:
    country = F.col("country")
    partition_value = F.when(country.rlike(r"^[A-Z]{2,3}\z"), country).otherwise(
        "other"
    )
    return df.withColumns({"country_name": country, "country": partition_value})


def _refresh_derived_tables(lake: Lake, days: DateOrDates) -> None:
    """Recompute the derived tables for ``days`` from the stored ``cleaned_reports`` rows to keep them consistent."""
    cleaned_df = lake.table(CLEANED_REPORTS).read_days(days)
    totals_df = cleaned_df.groupBy("country", *REPORT_DATE_COLUMNS).agg(
        *build_sum_aggregates(*COUNT_COLUMNS),
        F.count_if(F.col("issue_no") != ORIGINAL_ISSUE_NO).alias("reissued_rows"),
    )
    lake.table(COUNTRY_TOTALS).replace_days(totals_df, days)
    if lake.has(REPORTS_BY_COUNTRY):
        lake.table(REPORTS_BY_COUNTRY).replace_days(
            _with_country_partition(cleaned_df), days
        )


def _collect_report_dates(files_df: DataFrame) -> list[date]:
    return [
        row.report_date for row in files_df.select("report_date").distinct().collect()
    ]
