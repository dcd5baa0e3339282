"""Track each publisher's daily report and retry late-arriving files until they are loaded.

The ``publisher_loads`` ledger has one row per publisher, day and load attempt. Attempt 0 only registers
the report as expected. A report stays pending until an attempt completes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casechatter.functions.dates import (
    DateOrDates,
    normalize_dates,
    format_month,
    report_date,
)
from casechatter.jobs.ledger import Status
from casechatter.jobs.reports import ReportSource, checked_files, replace_files
from casechatter.plans.cases import COUNT_COLUMNS, build_sum_aggregates
from casechatter.plans.countries import CountryList
from casechatter.plans.reports import is_loadable
from casechatter.sources.inbox import extract_parent_folder
from casechatter.storage.lake import Lake
from casechatter.storage.scratch import materialized
from casechatter.storage.tables import CLEANED_REPORTS, PUBLISHER_LOADS

_LOAD_KEY_COLUMNS = ["publisher", "day"]


def register_expected_reports(
    lake: Lake, publishers_df: DataFrame, days: DateOrDates
) -> None:
    """Register ``days`` as pending for each ``publisher`` (a subfolder of the report folder), skipping existing entries."""
    days = normalize_dates(days)
    ledger = lake.table(PUBLISHER_LOADS)
    expected_df = (
        publishers_df.select("publisher")
        .distinct()
        .withColumn("day", F.explode(F.lit(days).cast("array<date>")))
    )
    initial_values = {
        "attempt": F.lit(0),
        "status": F.lit(Status.SUBMITTED.value),
        "outcome": F.lit(None).cast("string"),
    }
    ledger.append(
        _with_month(
            expected_df.join(
                ledger.read_days(days), _LOAD_KEY_COLUMNS, "anti"
            ).withColumns(initial_values)
        )
    )


def load_due_reports(
    lake: Lake, source: ReportSource, country_lookup: CountryList
) -> None:
    """Retry every pending report and add the loadable files to the cleaned reports and totals.

    The ``outcome`` is 'loaded' (even for a file with no data rows), 'missing' or 'unknown_header'. The last two
    are recorded as failed and stay pending. A loaded report is not reloaded even if its file changes. The ledger
    is written last, so if a load is interrupted, the next attempt overwrites any rows it wrote.
    """
    with materialized(
        _get_latest_loads(lake).filter(F.col("status") != Status.COMPLETED.value)
    ) as pending_df:
        if not (
            days := [row.day for row in pending_df.select("day").distinct().collect()]
        ):
            return
        with checked_files(lake, days, source) as (lines_df, files_df):
            keyed_files_df = files_df.withColumns(
                {
                    "publisher": extract_parent_folder(F.col("file_path")),
                    "day": F.col("report_date"),
                }
            )
            with materialized(
                keyed_files_df.join(pending_df, _LOAD_KEY_COLUMNS, "semi")
            ) as received_files_df:
                replace_files(
                    lake,
                    lines_df,
                    received_files_df.filter(is_loadable()),
                    country_lookup,
                )
                is_loaded = F.col("loaded")
                attempts_df = pending_df.join(
                    received_files_df.groupBy(*_LOAD_KEY_COLUMNS).agg(
                        F.bool_or(is_loadable()).alias("loaded")
                    ),
                    _LOAD_KEY_COLUMNS,
                    "left",
                )
                attempts_df = attempts_df.select(
                    *_LOAD_KEY_COLUMNS,
                    (F.col("attempt") + 1).alias("attempt"),
                    F.when(is_loaded, Status.COMPLETED.value)
                    .otherwise(Status.FAILED.value)
                    .alias("status"),
                    F.when(is_loaded, "loaded")
                    .when(~is_loaded, "unknown_header")
                    .otherwise("missing")
                    .alias("outcome"),
                )
                lake.table(PUBLISHER_LOADS).append(_with_month(attempts_df))


def describe_loads(lake: Lake) -> DataFrame:
    """Return the ``first_outcome``, latest ``outcome``, stored row count and totals per publisher and expected day."""
    grouped_by_file = lake.read(CLEANED_REPORTS).groupBy(
        "file_path", report_date().alias("day")
    )
    file_totals_df = grouped_by_file.agg(
        F.count("*").alias("row_count"), *build_sum_aggregates(*COUNT_COLUMNS)
    )
    publisher_totals_df = file_totals_df.groupBy(
        extract_parent_folder(F.col("file_path")).alias("publisher"), "day"
    ).agg(*build_sum_aggregates("row_count", *COUNT_COLUMNS))
    loads_df = _get_latest_loads(lake).select(
        *_LOAD_KEY_COLUMNS, "first_outcome", "outcome"
    )
    return loads_df.join(publisher_totals_df, _LOAD_KEY_COLUMNS, "left").fillna(
        0, "row_count"
    )


def _get_latest_loads(lake: Lake) -> DataFrame:
    return (
        lake.read(PUBLISHER_LOADS)
        .groupBy(*_LOAD_KEY_COLUMNS)
        .agg(
            F.max("attempt").alias("attempt"),
            F.max_by("status", "attempt").alias("status"),
            F.max_by("outcome", "attempt").alias("outcome"),
            F.max(F.when(F.col("attempt") == 1, F.col("outcome"))).alias(
                "first_outcome"
            ),
        )
    )


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", format_month(F.col("day")))
