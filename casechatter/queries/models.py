"""Queries that fit a model and return its results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casechatter.jobs import models as jobs
from casechatter.models.topics import compute_topic_shares
from casechatter.queries.inputs import LAST_DAY, LAST_TRAINING_DAY, place_stats, tweets
from casechatter.sources.dataset import read_table
from casechatter.storage.lake import Lake


def place_case_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_TRAINING_DAY
) -> DataFrame:
    """Forecast each place's confirmed cases for the seven days after ``cutoff``."""
    return jobs.forecast_places(
        Lake.temporary(spark), place_stats(spark, data_dir), cutoff
    )


def place_curve_clusters(
    spark: SparkSession, data_dir: str, end: date = LAST_DAY
) -> DataFrame:
    """Group places into four clusters by the shape of their outbreak curve."""
    return jobs.cluster_curves(Lake.temporary(spark), place_stats(spark, data_dir), end)


def tweet_country_model(
    spark: SparkSession, data_dir: str, until: date = LAST_TRAINING_DAY
) -> DataFrame:
    """Predict the country for unlabelled tweets and for tweets in the holdout week."""
    countries_df = read_table(spark, data_dir, "countries")
    return jobs.predict_countries(
        Lake.temporary(spark), tweets(spark, data_dir), countries_df, until
    )


def hashtag_suggestions(
    spark: SparkSession, data_dir: str, until: date = LAST_TRAINING_DAY
) -> DataFrame:
    """Suggest three hashtags for each tweet in the holdout week."""
    return jobs.suggest_hashtags(Lake.temporary(spark), tweets(spark, data_dir), until)


def tweet_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the tweets and return topic shares per country and week."""
    return compute_topic_shares(tweets(spark, data_dir))
