"""Track how publishers' reports change over time: layout changes and revised counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casechatter.functions.dates import report_date
from casechatter.plans.cases import COUNT_COLUMNS, build_sum_aggregates
from casechatter.plans.countries import CountryList
from casechatter.plans.reports import (
    ORIGINAL_ISSUE_NO,
    audit_files,
    clean_reports,
    get_latest_issues,
    parse_report_cells,
)
from casechatter.sources.inbox import extract_parent_folder
from casechatter.storage.scratch import materialize


def build_layout_history(lines: DataFrame) -> DataFrame:
    """Group each publisher's consecutive reports with the same ``header`` into periods.

    ``publisher`` is the files' parent folder, and ``layout`` is null for an unknown header. A day
    without a report does not end a period.
    """
    dated_files = audit_files(lines).filter(F.col("report_date").isNotNull())
    publisher_window = Window.partitionBy("publisher").orderBy("report_date")
    with_period_id = (
        dated_files.withColumn("publisher", extract_parent_folder(F.col("file_path")))
        .withColumn(
            "changes",
            ~F.col("header").eqNullSafe(F.lag("header").over(publisher_window)),
        )
        .withColumn("spell", F.count_if("changes").over(publisher_window))
    )
    periods = with_period_id.groupBy("publisher", "spell", "header", "layout").agg(
        F.min("report_date").alias("first_day"),
        F.max("report_date").alias("last_day"),
        F.count("*").alias("file_count"),
        *build_sum_aggregates("data_lines"),
    )
    return periods.drop("spell")


def compute_revision_deltas(
    originals: DataFrame, reissues: DataFrame, country_lookup: CountryList
) -> DataFrame:
    """Compute the net change in rows and in each count, per country and day, from merging ``reissues``.

    Null counts are treated as 0. Only the replaced files and their replacements are parsed. Unchanged days are omitted.
    """
    lines = originals.withColumn("issue_no", F.lit(ORIGINAL_ISSUE_NO)).unionByName(
        reissues
    )
    files = materialize(audit_files(lines))
    is_original = F.col("issue_no") == ORIGINAL_ISSUE_NO
    latest_reissues = get_latest_issues(files.filter(~is_original)).withColumnRenamed(
        "issue_no", "newest"
    )
    files_to_compare = files.join(latest_reissues, "file_path").filter(
        is_original | (F.col("issue_no") == F.col("newest"))
    )
    cleaned = clean_reports(
        parse_report_cells(lines, materialize(files_to_compare)), country_lookup
    )

    sign = F.when(is_original, -1).otherwise(1).cast("bigint")
    delta_exprs = {"row_change": sign} | {
        f"{count_col}_change": sign * F.zeroifnull(count_col)
        for count_col in COUNT_COLUMNS
    }
    by_country_day = cleaned.groupBy("country", report_date().alias("day"))
    deltas = by_country_day.agg(
        *[F.sum(expr).alias(name) for name, expr in delta_exprs.items()]
    )
    return deltas.filter(F.greatest(*map(F.abs, delta_exprs)) > 0)
