"""From the lines of daily report CSV files to cleaned, typed rows.

Publishers have changed the header four times, and one day's files can be of several layouts. A
plain multi-file CSV read would take one header and apply it to all by position, so here every file
is matched against the known headers and each line is parsed by the layout of its own file.

Lines come as ``file_path``, ``line_no`` and ``line_text``, plus ``issue_no`` if they are reissues.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casechatter.functions.dates import with_month_and_day
from casechatter.functions.numbers import plain_count, plain_float
from casechatter.plans.countries import CountryList
from casechatter.session import tune_for_many_partitions
from casechatter.sources.inbox import parse_file_date
from casechatter.sources.lines import summarize_files
from casechatter.storage.folders import Folder
from casechatter.storage.scratch import materialize, materialized


@dataclass(frozen=True)
class Layout:
    header: str
    fields: tuple[str, ...]


# The headers that publishers have used, oldest first, and what their columns mean.
_EARLY_HEADER = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
_DISTRICT_HEADER = "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key"
_EARLY_FIELDS = ("state", "country", "last_update", "confirmed", "deaths", "recovered")
_DISTRICT_FIELDS = (
    "district_code",
    "district",
    "state",
    "country",
    "last_update",
    "latitude",
    "longitude",
    "confirmed",
    "deaths",
    "recovered",
    "active",
    "place_name",
)
ALL_FIELDS = (*_DISTRICT_FIELDS, "incidence_rate", "case_fatality_ratio")
LAYOUTS = {
    1: Layout(_EARLY_HEADER, _EARLY_FIELDS),
    2: Layout(
        f"{_EARLY_HEADER},Latitude,Longitude", (*_EARLY_FIELDS, "latitude", "longitude")
    ),
    3: Layout(_DISTRICT_HEADER, _DISTRICT_FIELDS),
    4: Layout(f"{_DISTRICT_HEADER},Incidence_Rate,Case-Fatality_Ratio", ALL_FIELDS),
    5: Layout(f"{_DISTRICT_HEADER},Incident_Rate,Case_Fatality_Ratio", ALL_FIELDS),
}

NUMERIC_PARSERS = {
    "latitude": plain_float,
    "longitude": plain_float,
    "confirmed": plain_count,
    "deaths": plain_count,
    "recovered": plain_count,
    "active": plain_count,
    "incidence_rate": plain_float,
    "case_fatality_ratio": plain_float,
}

ISSUE_KEY = ["file_path", "issue_no"]
ORIGINAL_ISSUE_NO = 0
# What the cleaned table holds in place of an empty state, country or update time.
NULL_PLACEHOLDER = "null"

_BYTE_ORDER_MARK = "\ufeff"
_RFC_4180_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def audit_files(lines: DataFrame) -> DataFrame:
    """One row per file issue: ``report_date``, ``header``, ``layout``, ``data_lines`` and a ``verdict``.

    The verdict is the first that applies of 'undated', 'unknown_header', 'no_data' and 'ok'.
    """
    first_lines = F.collect_set(F.when(F.col("line_no") == 1, F.col("line_text")))
    issues = _ensure_issue_no(lines).groupBy(*ISSUE_KEY)
    later_lines = F.count_if(_is_data_line()).alias("later_lines")
    return _add_verdict(
        issues.agg(F.get(first_lines, 0).alias("first_line"), later_lines)
    )


@contextmanager
def audited_scan(
    scan: DataFrame, root: Folder
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """The data lines of a scan of report files, without numbers, and those files' audit.

    One pass finds the headers, and only that table of files is stored for the length of the block. The
    lines are read again where they are used. If a header recurs as a data line, line 1 stays as one more
    repeat of it.
    """
    known = [
        mark + layout.header
        for layout in LAYOUTS.values()
        for mark in ("", _BYTE_ORDER_MARK)
    ]
    with tune_for_many_partitions(scan.sparkSession), materialized(
        _ensure_issue_no(summarize_files(scan, root, known))
    ) as heads:
        segments = heads.select(
            F.explode("uris").alias("uri"),
            "file_path",
            "first_line",
            "first_line_recurs",
        )
        is_header = (F.col("line_text") == F.col("first_line")) & ~F.col(
            "first_line_recurs"
        )
        yield scan.join(segments, "uri").filter(~is_header).select(
            "file_path", "line_text"
        ), _add_verdict(heads)


def is_loadable() -> Column:
    """Whether an audited file is dated and has a known header."""
    return F.col("verdict").isin("ok", "no_data")


def get_latest_issues(files: DataFrame) -> DataFrame:
    """The newest loadable ``issue_no`` of each ``file_path`` among the audited ``files``."""
    return (
        files.filter(is_loadable())
        .groupBy("file_path")
        .agg(F.max("issue_no").alias("issue_no"))
    )


def parse_report_cells(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """The data lines of the loadable ones among the audited ``files``, split into ``ALL_FIELDS``.

    Fields stay text. They are null if empty, cut off, or not part of the file's layout. Pass
    ``files`` as a stored table: with its size known, the lines need not be shuffled to meet it.
    """
    if files is None:
        files = materialize(audit_files(lines))
    loadable = files.filter(is_loadable()).select(*ISSUE_KEY, "report_date", "layout")
    data_lines = lines.filter(
        _is_data_line() if "line_no" in lines.columns else F.col("line_text") != ""
    )
    return _parse_by_layout(_ensure_issue_no(data_lines).join(loadable, ISSUE_KEY))


def clean_reports(cells: DataFrame, country_list: CountryList) -> DataFrame:
    """Typed rows with country codes, each distinct line of a file once.

    Repeats are dropped after countries are resolved but before the district columns are: two
    spellings of one line count once, two districts with equal figures count twice.
    """
    coded = country_list.resolve(cells, "country").withColumn("country", F.col("code"))
    distinct = (
        coded.select(*ISSUE_KEY, "report_date", *ALL_FIELDS)
        .fillna(NULL_PLACEHOLDER, list(ALL_FIELDS))
        .distinct()
    )
    return with_month_and_day(distinct, F.col("report_date")).select(
        "state",
        "country",
        "last_update",
        *[read(F.col(field)).alias(field) for field, read in NUMERIC_PARSERS.items()],
        "month",
        "day",
        *ISSUE_KEY,
    )


def audit_country_names(cells: DataFrame, country_list: CountryList) -> DataFrame:
    """Each country name as written (``report_name``), its ``code``, ``method`` and ``line_count``."""
    counts = cells.groupBy(F.col("country").alias("report_name")).agg(
        F.count("country").alias("line_count")
    )
    counts = counts.filter(F.col("line_count") > 0)
    return country_list.resolve(counts, "report_name").select(
        "report_name", "code", "method", "line_count"
    )


def audit_values(cells: DataFrame) -> DataFrame:
    """Per ``day`` and numeric ``field``: how many cells there are, are empty and are unreadable."""

    def tally(field: str) -> Column:
        text = F.col(field)
        in_layout = F.col("layout").isin(
            [number for number, layout in LAYOUTS.items() if field in layout.fields]
        )
        return F.struct(
            F.lit(field).alias("field"),
            F.count_if(in_layout).alias("cells"),
            F.count_if(in_layout & text.isNull()).alias("empty_cells"),
            F.count_if(text.isNotNull() & NUMERIC_PARSERS[field](text).isNull()).alias(
                "unreadable_cells"
            ),
        )

    days = cells.groupBy(F.col("report_date").alias("day")).agg(
        F.array(*map(tally, NUMERIC_PARSERS)).alias("fields")
    )
    return days.select("day", F.inline("fields")).filter(F.col("cells") > 0)


def _add_verdict(issues: DataFrame) -> DataFrame:
    header = F.regexp_replace("first_line", f"^{_BYTE_ORDER_MARK}", "")
    numbers = F.create_map(
        *[
            F.lit(item)
            for number, known in LAYOUTS.items()
            for item in (known.header, number)
        ]
    )
    layout = numbers[header]
    verdict = (
        F.when(F.col("report_date").isNull(), "undated")
        .when(F.col("layout").isNull(), "unknown_header")
        .when(F.col("data_lines") == 0, "no_data")
        .otherwise("ok")
    )
    dated = issues.select(
        *ISSUE_KEY,
        parse_file_date(F.col("file_path")).alias("report_date"),
        header.alias("header"),
        layout.alias("layout"),
        F.col("later_lines").alias("data_lines"),
    )
    return dated.withColumn("verdict", verdict)


def _ensure_issue_no(lines: DataFrame) -> DataFrame:
    return (
        lines
        if "issue_no" in lines.columns
        else lines.withColumn("issue_no", F.lit(ORIGINAL_ISSUE_NO))
    )


def _is_data_line() -> Column:
    return (F.col("line_no") > 1) & (F.col("line_text") != "")


def _parse_by_layout(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` by ``ALL_FIELDS``. Each line is parsed once, by its own ``layout``."""
    shapes = {
        f"as_{len(layout.fields)}_fields": layout.fields for layout in LAYOUTS.values()
    }
    parsed = {}
    for shape, fields in shapes.items():
        has_shape = F.col("layout").isin(
            [number for number, layout in LAYOUTS.items() if layout.fields == fields]
        )
        schema = ", ".join(f"{field} string" for field in fields)
        parsed[shape] = F.when(
            has_shape, F.from_csv("line_text", schema, _RFC_4180_OPTIONS)
        )
    values = [
        F.coalesce(
            *[f"{shape}.{field}" for shape, fields in shapes.items() if field in fields]
        ).alias(field)
        for field in ALL_FIELDS
    ]
    return lines.withColumns(parsed).select(
        *ISSUE_KEY, "report_date", "layout", *values
    )
