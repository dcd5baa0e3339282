"""Output table specs for the batch jobs. Streaming jobs define their tables in their own modules."""

from casechatter.functions.dates import PARTITION_DATE_COLUMNS, REPORT_DATE_COLUMNS
from casechatter.storage.lake import TableSpec

TOTAL_FIELDS = "confirmed bigint, deaths bigint, recovered bigint"
TWEET_FIELDS = "tweet_time bigint, tweet string, country string, followers int, tweet_id bigint, hashtags string"
FOLDER_FIELDS = "year string, month string, day string"
REJECT_FIELDS = "file_path string, line_no bigint, reason string, line_text string"

REPORT_FILES = TableSpec(
    "report_files",
    "file_path string, issue_no int, report_date date, header string, layout int, data_lines bigint, "
    "verdict string, status string, month string, day string",
    partition_by=("month",),
    dated_by=REPORT_DATE_COLUMNS,
)
_REPORT_FIELDS = (
    "state string, country string, last_update string, latitude float, longitude float, confirmed int, deaths int, "
    "recovered int, active int, incidence_rate float, case_fatality_ratio float, month string, day string"
)
CLEANED_REPORTS = TableSpec(
    "cleaned_reports",
    f"{_REPORT_FIELDS}, file_path string, issue_no int",
    partition_by=REPORT_DATE_COLUMNS,
    dated_by=REPORT_DATE_COLUMNS,
    sort_by=("country",),
)
COUNTRY_TOTALS = TableSpec(
    "country_totals",
    f"country string, {TOTAL_FIELDS}, month string, day string, reissued_rows bigint",
    partition_by=REPORT_DATE_COLUMNS,
    dated_by=REPORT_DATE_COLUMNS,
)

# Partition folder names must be short, and invalid names must not create unbounded partitions. In tables
# partitioned by ``country``, that column is therefore a code or 'other', and ``country_name`` is the code or the full name.
# Partitioning by day under country and month lets a rerun overwrite only its own date.
_COUNTRY_PARTITIONING = {
    "partition_by": ("country", *REPORT_DATE_COLUMNS),
    "dated_by": REPORT_DATE_COLUMNS,
}
REPORTS_BY_COUNTRY = TableSpec(
    "reports_by_country",
    f"{_REPORT_FIELDS}, country_name string",
    **_COUNTRY_PARTITIONING,
)
STATE_TOTALS = TableSpec(
    "state_totals",
    f"state string, country string, {TOTAL_FIELDS}, month string, day string, country_name string",
    **_COUNTRY_PARTITIONING,
)
PUBLISHER_LOADS = TableSpec(
    "publisher_loads",
    "publisher string, day date, attempt int, status string, outcome string, month string",
    partition_by=("month",),
)
HEADER_ALERTS = TableSpec(
    "header_alerts",
    "header string, file_count bigint, first_file string, first_date date",
    dated_by=("first_date",),
)

PARSED_TWEETS = TableSpec(
    "parsed_tweets",
    f"file_path string, line_no bigint, {TWEET_FIELDS}, {FOLDER_FIELDS}",
    partition_by=PARTITION_DATE_COLUMNS,
    dated_by=PARTITION_DATE_COLUMNS,
)
QUARANTINED_LINES = TableSpec(
    "quarantined_lines",
    f"{REJECT_FIELDS}, day string",
    partition_by=("day",),
)
COMPACT_TWEETS = TableSpec(
    "compact_tweets",
    f"{TWEET_FIELDS}, {FOLDER_FIELDS}",
    partition_by=PARTITION_DATE_COLUMNS,
    dated_by=PARTITION_DATE_COLUMNS,
)
TWEET_SUMMARY = TableSpec(
    "tweet_summary",
    "country string, day string, tweets bigint, top_words array<string>, top_hashtags array<string>",
    partition_by=("day",),
)
WORD_SKETCHES = TableSpec(
    "word_sketches", "country string, day date, sketch binary", partition_by=("day",)
)

WEEKLY_JOIN = TableSpec(
    "weekly_join",
    f"run_date date, country string, day date, tweets bigint, {TOTAL_FIELDS}",
    partition_by=("day",),
)

_PLACE_FIELDS = "country string, state string, latitude float, longitude float"
_VERSION_FIELDS = (
    "day date, updated_at timestamp_ntz, confirmed int, deaths int, recovered int"
)
CURRENT_PLACES = TableSpec(
    "current_places",
    f"{_PLACE_FIELDS}, {_VERSION_FIELDS}, versions bigint",
    partition_by=("day",),
)
UNLOCATED_ROWS = TableSpec(
    "unlocated_rows",
    f"{_PLACE_FIELDS}, {_VERSION_FIELDS}, batch string",
    partition_by=("batch",),
)

# Model outputs are partitioned by ``fitted_until``, the last date in the training data.
_MODEL_PARTITIONING = {"partition_by": ("fitted_until",), "dated_by": ("fitted_until",)}
PLACE_FORECASTS = TableSpec(
    "place_forecasts",
    f"{_PLACE_FIELDS}, day date, last_count int, forecast double, fitted_until date",
    **_MODEL_PARTITIONING,
)
PLACE_CURVES = TableSpec(
    "place_curves",
    f"{_PLACE_FIELDS}, new_cases bigint, cluster int, distance double, fitted_until date",
    **_MODEL_PARTITIONING,
)
CURVE_SHAPES = TableSpec(
    "curve_shapes",
    "cluster int, places bigint, mean_shape array<double>, fitted_until date",
    **_MODEL_PARTITIONING,
)
COUNTRY_GUESSES = TableSpec(
    "country_guesses",
    "tweet_id bigint, predicted_country string, fitted_until date",
    **_MODEL_PARTITIONING,
)
TAG_SUGGESTIONS = TableSpec(
    "tag_suggestions",
    "tweet_id bigint, suggestions array<string>, fitted_until date",
    **_MODEL_PARTITIONING,
)
MODEL_SCORES = TableSpec(
    "model_scores",
    "model string, metric string, held_out_rows bigint, model_score double, baseline_score double, fitted_until date",
    partition_by=("model", "fitted_until"),
    dated_by=("fitted_until",),
)

_RUN_FIELDS = (
    "job_date date, etl int, run_status string, cluster_id string, step_id string, submit_time double, "
    "app_id string, run_queue string, app_starttime double, app_endtime double, app_runtime int"
)
RUN_UPDATES = TableSpec(
    "run_updates",
    f"update_seq bigint, {_RUN_FIELDS}, previous_submit double",
    dated_by=("job_date",),
)
RUN_LEDGER = TableSpec(
    "run_ledger",
    f"{_RUN_FIELDS}, previous_submits array<double>, submissions bigint, last_seq bigint",
    partition_by=("etl",),
    dated_by=("job_date",),
)
RUN_NOTICES = TableSpec(
    "run_notices",
    "update_seq bigint, job_date date, etl int, run_status string, message string",
    dated_by=("job_date",),
)
