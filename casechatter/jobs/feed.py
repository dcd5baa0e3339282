"""Tweet feed ingestion: register partitions, parse lines and quarantine malformed records."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casechatter.functions.dates import (
    PARTITION_DATE_COLUMNS,
    DateOrDates,
    normalize_dates,
)
from casechatter.plans.feed import (
    classify_scan,
    parse_lines,
    parse_records,
    get_rejected_lines,
)
from casechatter.sources.inbox import FEED_FOLDER, TweetInbox, day_folder, folder_day
from casechatter.sources.lines import (
    LINE_END,
    strip_segment_suffix,
    strip_carriage_return,
)
from casechatter.storage.lake import Lake, build_partition_clause, to_sql_literal
from casechatter.storage.tables import FOLDER_FIELDS, PARSED_TWEETS, QUARANTINED_LINES

# The ``day`` value for quarantined lines from files whose path has no partition date.
UNPARTITIONED_MARKER = "stray"

_PARTITIONS_PER_STATEMENT = 500


class FeedTable:
    """External table ``feed_lines`` over the raw text files, which are read in place.

    The table is partitioned by year, month and day. Spark only reads files directly under a partition's
    location, so each ``subfolder`` of a day is registered as a separate subpartition.
    """

    NAME = "feed_lines"

    def __init__(self, lake: Lake, input_folder: str):
        self._spark = lake.spark
        self._inbox = TweetInbox(lake.spark, input_folder)
        self.name = lake.name_of(self.NAME)
        feed_location = self._inbox.root / FEED_FOLDER
        if not lake.is_registered(self.NAME, feed_location):
            self._spark.sql(
                f"CREATE TABLE {self.name} (value string, {FOLDER_FIELDS}, subfolder string) USING text "
                f"OPTIONS (lineSep {to_sql_literal(LINE_END)}) PARTITIONED BY (year, month, day, subfolder) "
                f"LOCATION {to_sql_literal(feed_location)}"
            )

    def register(self, days: DateOrDates | None = None) -> None:
        """Register the partitions for ``days`` (default: all days), skipping any that already exist."""
        for folder_batch in batched(
            self._inbox.folders(days), _PARTITIONS_PER_STATEMENT
        ):
            partition_clauses = []
            for day, subfolder in folder_batch:
                partition_values = dict(
                    zip(PARTITION_DATE_COLUMNS, day.isoformat().split("-")),
                    subfolder=subfolder or ".",
                )
                location = self._inbox.root / f"{day_folder(day)}/{subfolder}"
                partition_clauses.append(
                    f"{build_partition_clause(partition_values)} LOCATION {to_sql_literal(location)}"
                )
            self._spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )

    def lines(self) -> DataFrame:
        """Read the registered partitions as ``file``, ``line_text`` and the partition date columns."""
        self._spark.catalog.refreshTable(self.name)
        return self._spark.table(self.name).select(
            F.col("_metadata.file_path").alias("file"),
            strip_carriage_return(F.col("value")).alias("line_text"),
            *PARTITION_DATE_COLUMNS,
        )

    def tweets(self) -> DataFrame:
        """Parse the lines into tweet records. Filtering on the partition date columns prunes partitions."""
        return parse_records(self.lines(), *PARTITION_DATE_COLUMNS)

    def inventory(self) -> DataFrame:
        """Return the ``location``, ``file_count`` and ``line_count`` for each registered day."""
        location = F.concat_ws(
            "/", F.lit(FEED_FOLDER), *PARTITION_DATE_COLUMNS, F.lit("")
        ).alias("location")
        line_counts_df = self.lines().groupBy(*PARTITION_DATE_COLUMNS, "file").count()
        return line_counts_df.groupBy(*PARTITION_DATE_COLUMNS, location).agg(
            F.count_distinct(strip_segment_suffix(F.col("file"))).alias("file_count"),
            F.sum("count").alias("line_count"),
        )


def parse_feed(lake: Lake, days: DateOrDates, input_folder: str) -> None:
    """Parse the tweet files for ``days`` into ``parsed_tweets`` and quarantine malformed lines.

    A rerun overwrites the rows for those days in both tables.
    """
    days = normalize_dates(days)
    inbox = TweetInbox(lake.spark, input_folder)
    with classify_scan(inbox.scan(days), inbox.root) as lines_df:
        lake.table(PARSED_TWEETS).replace_days(parse_lines(lines_df), days)
        quarantine_lines(lake, days, lines_df)


def quarantine_lines(lake: Lake, days: DateOrDates, lines_df: DataFrame) -> None:
    """Overwrite ``days`` in ``quarantined_lines`` with the rejected rows of ``lines_df``, the lines for those days.

    The input may include lines from unpartitioned files, which overwrite the existing unpartitioned rows.
    """
    day = F.coalesce(
        folder_day(F.col("file_path")).cast("string"), F.lit(UNPARTITIONED_MARKER)
    )
    lake.table(QUARANTINED_LINES).replace_days(
        get_rejected_lines(lines_df).withColumn("day", day), days
    )
