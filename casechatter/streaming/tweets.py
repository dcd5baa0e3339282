"""Streaming jobs that maintain live tables from typed tweets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casechatter.functions.dates import (
    PARTITION_DATE_COLUMNS,
    SECONDS_PER_DAY,
    partition_date,
)
from casechatter.functions.numbers import floor_div
from casechatter.functions.text import is_eligible_tweet
from casechatter.plans.cases import build_sum_aggregates
from casechatter.plans.hashtags import (
    count_daily_tags,
    rank_daily_top_tags,
    explode_hashtags,
)
from casechatter.storage.lake import Lake, TableSpec
from casechatter.storage.tables import TWEET_FIELDS
from casechatter.streaming.runner import merge_aggregates, run_stream

SECONDS_PER_HOUR = 3600
# An inactivity gap longer than this ends a hashtag's burst.
BURST_GAP_SECONDS = 6 * SECONDS_PER_HOUR
# Tweet ids increase over time, so a batch of recent tweets spans only a few ranges of this width.
IDS_PER_RANGE = 1 << 46
BATCHES_BETWEEN_COMPACTIONS = 100

# Time and id ranges are bucketed modulo this value, so outliers cannot create unbounded partitions.
_NUM_PARTITION_BUCKETS = 1024
_DELIVERY_TIEBREAK_COLUMNS = ("followers", "tweet_time", "tweet", "country", "hashtags")

HOURLY_COUNTS = TableSpec(
    "hourly_tweet_counts",
    "country string, hour_start bigint, tweets bigint, followers bigint, time_range int",
    partition_by=("time_range",),
    dated_by=("hour_start",),
)
LIVE_TAG_COUNTS = TableSpec(
    "live_tag_counts",
    "country string, day date, hashtag string, occurrences bigint",
    partition_by=("day",),
)
LIVE_TOP_TAGS = TableSpec(
    "live_top_tags",
    "country string, day date, rank_no int, hashtag string, occurrences bigint",
    partition_by=("day",),
)
TWEET_DELIVERIES = TableSpec(
    "tweet_deliveries",
    f"{TWEET_FIELDS}, day date, deliveries bigint, batch bigint, id_range int",
    partition_by=("id_range",),
)
TAG_ACTIVITY = TableSpec(
    "tag_activity",
    "hashtag string, slot bigint, first_time bigint, last_time bigint, tweets bigint, time_range int",
    partition_by=("time_range",),
    dated_by=("slot",),
)


def track_hourly_counts(
    lake: Lake, tweets: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain tweet and follower totals per country and event-time hour in ``hourly_tweet_counts``."""
    table = lake.table(HOURLY_COUNTS)
    event_time = F.col("tweet_time")
    stream_df = tweets.filter(
        is_eligible_tweet() & event_time.isNotNull() & F.col("country").isNotNull()
    ).select(
        "country",
        F.try_subtract(event_time, F.pmod(event_time, F.lit(SECONDS_PER_HOUR))).alias(
            "hour_start"
        ),
        F.lit(1).alias("tweets"),
        F.zeroifnull("followers").alias("followers"),
        _range_bucket(event_time, 7 * SECONDS_PER_DAY).alias("time_range"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_aggregates(
            table,
            batch_id,
            batch_df,
            ["country", "hour_start", "time_range"],
            build_sum_aggregates("tweets", "followers"),
        )

    return run_stream(lake, table.spec.name, stream_df, process_batch, every)


def track_top_tags(
    lake: Lake, tweets: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the top ten hashtags per country and day in ``live_top_tags``.

    Counts are retained for all tags, so a tag that drops out of the top ten can re-enter it. Only the
    days affected by a batch are re-ranked.
    """
    counts_table = lake.table(LIVE_TAG_COUNTS)
    top_tags_table = lake.table(LIVE_TOP_TAGS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        key_columns = ["country", "day", "hashtag"]
        affected_days = merge_aggregates(
            counts_table,
            batch_id,
            count_daily_tags(batch_df),
            key_columns,
            build_sum_aggregates("occurrences"),
        )
        top_tags_table.overwrite_partitions(
            rank_daily_top_tags(counts_table.read_days(affected_days))
        )

    return run_stream(
        lake,
        top_tags_table.spec.name,
        tweets.select("country", "hashtags", *PARTITION_DATE_COLUMNS),
        process_batch,
        every,
    )


def track_unique_tweets(
    lake: Lake,
    tweets: DataFrame,
    every: str | None = None,
    ids_per_range: int = IDS_PER_RANGE,
    compact_every: int = BATCHES_BETWEEN_COMPACTIONS,
) -> StreamingQuery:
    """Upsert tweets by id into ``tweet_deliveries``, a merge-on-read table queried through ``unique_tweets``.

    Each batch only appends one row per id. Every ``compact_every`` batches, an id range is compacted in
    place if it has doubled in size since its last compaction or holds rows from at least that many
    batches. ``ids_per_range`` must not change for the lifetime of the table.
    """
    table = lake.table(TWEET_DELIVERIES)
    stream_df = tweets.filter(F.col("tweet_id").isNotNull()).select(
        "tweet_id",
        partition_date().alias("day"),
        *_DELIVERY_TIEBREAK_COLUMNS,
        F.lit(1).alias("deliveries"),
        _range_bucket(F.col("tweet_id"), ids_per_range).alias("id_range"),
    )

    def deduplicate_with_batch_id(
        deliveries_df: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        return deduplicate_deliveries(deliveries_df).withColumn(
            "batch", F.lit(batch_id).cast("bigint")
        )

    def find_ranges_to_compact(stored_df: DataFrame) -> DataFrame:
        needs_compaction = (2 * F.count("batch") >= F.count("*")) | (
            F.count_distinct("batch") >= compact_every
        )
        return (
            stored_df.groupBy("id_range")
            .agg(needs_compaction.alias("has_grown"))
            .filter("has_grown")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append_once(
            batch_id,
            deduplicate_with_batch_id(batch_df, batch_id),
            key=("tweet_id", "batch"),
        )
        if (batch_id + 1) % compact_every == 0:
            table.compact(find_ranges_to_compact, deduplicate_with_batch_id)

    return run_stream(lake, table.spec.name, stream_df, process_batch, every)


def unique_tweets(lake: Lake) -> DataFrame:
    """Return one row per tweet id, however far apart its deliveries were. Id filters are pushed down to the scan."""
    return deduplicate_deliveries(lake.read(TWEET_DELIVERIES)).drop("id_range")


def deduplicate_deliveries(rows: DataFrame) -> DataFrame:
    """Return each id's earliest delivery by ``day`` and its delivery count. Ties go to the smallest values, nulls last."""
    nulls_last_keys = [
        sort_key
        for name in _DELIVERY_TIEBREAK_COLUMNS
        for sort_key in (F.col(name).isNull().alias(f"no_{name}"), name)
    ]
    first_delivery = F.min(F.struct("day", *nulls_last_keys)).alias("first")
    aggregated_df = rows.groupBy("tweet_id", "id_range").agg(
        first_delivery, *build_sum_aggregates("deliveries")
    )
    return aggregated_df.select(
        "tweet_id",
        *[f"first.{name}" for name in ("day", *_DELIVERY_TIEBREAK_COLUMNS)],
        "deliveries",
        "id_range",
    )


def track_tag_activity(
    lake: Lake, tweets: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each hashtag's first use, last use and count per time slot in ``tag_activity``.

    The slot width equals the burst gap, so a slot never spans two bursts. This lets even a hot tag be
    aggregated in parallel, whereas a session window would sort all of its rows in a single task.
    """
    table = lake.table(TAG_ACTIVITY)
    event_time = F.col("tweet_time")
    stream_df = explode_hashtags(
        tweets.filter(event_time.isNotNull()),
        floor_div(event_time, BURST_GAP_SECONDS).alias("slot"),
        event_time.alias("first_time"),
        event_time.alias("last_time"),
        F.lit(1).alias("tweets"),
        _range_bucket(event_time, SECONDS_PER_DAY).alias("time_range"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_aggregates(
            table,
            batch_id,
            batch_df,
            ["hashtag", "slot", "time_range"],
            _build_activity_aggregates(),
        )

    return run_stream(lake, table.spec.name, stream_df, process_batch, every)


def find_tag_bursts(activity_df: DataFrame, min_tweets: int = 3) -> DataFrame:
    """Sessionize ``tag_activity`` into bursts of at least ``min_tweets`` tweets, including bursts still open."""
    tag_window = Window.partitionBy("hashtag").orderBy("slot")
    continues_burst = (
        F.try_subtract("first_time", F.lag("last_time").over(tag_window))
        <= BURST_GAP_SECONDS
    )
    flagged_df = activity_df.withColumn(
        "starts", F.when(continues_burst, 0).otherwise(1)
    )
    sessionized_df = flagged_df.withColumn("burst", F.sum("starts").over(tag_window))
    bursts_df = sessionized_df.groupBy("hashtag", "burst").agg(
        *_build_activity_aggregates()
    )
    return bursts_df.filter(F.col("tweets") >= min_tweets).drop("burst")


def _build_activity_aggregates() -> list[Column]:
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *build_sum_aggregates("tweets"),
    ]


def _range_bucket(value: Column, width: int) -> Column:
    return F.pmod(floor_div(value, width), F.lit(_NUM_PARTITION_BUCKETS)).cast("int")
