"""Jobs that fit a model up to a cutoff date, write its results and evaluate it on the following days.

Each job overwrites its previous output for the same date and returns the stored rows. Metrics are
written to ``model_scores`` and logged, always alongside those of a naive baseline.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casechatter.models import curves, forecast
from casechatter.models.country import CountryModel
from casechatter.models.suggestions import HashtagModel
from casechatter.sources.dataset import resolve_source
from casechatter.storage.lake import Lake, TableSpec
from casechatter.storage.tables import (
    COUNTRY_GUESSES,
    CURVE_SHAPES,
    MODEL_SCORES,
    PLACE_CURVES,
    PLACE_FORECASTS,
    TAG_SUGGESTIONS,
)

log = logging.getLogger(__name__)


def forecast_places(lake: Lake, source: str | DataFrame, cutoff: date) -> DataFrame:
    """Forecast the seven days after ``cutoff`` for each place and write the results to ``place_forecasts``."""
    stats_df = resolve_source(lake.spark, source)
    forecasts_df = _store(
        lake, PLACE_FORECASTS, forecast.forecast_cases(stats_df, cutoff), cutoff
    )
    _report_metrics(
        lake,
        PLACE_FORECASTS,
        "mean_absolute_error",
        forecast.evaluate_forecasts(forecasts_df, stats_df, cutoff),
        cutoff,
    )
    return forecasts_df


def cluster_curves(lake: Lake, source: str | DataFrame, cutoff: date) -> DataFrame:
    """Cluster places, writing assignments to ``place_curves`` and centroids and cluster sizes to ``curve_shapes``."""
    assignments_df = curves.assign_clusters(
        curves.compute_weekly_shapes(resolve_source(lake.spark, source), cutoff)
    )
    centroids_df = _store(
        lake, CURVE_SHAPES, curves.compute_centroids(assignments_df), cutoff
    )
    return _store(
        lake,
        PLACE_CURVES,
        curves.with_centroid_distances(assignments_df, centroids_df),
        cutoff,
    )


def predict_countries(
    lake: Lake, source: str | DataFrame, countries_df: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the country of tweets that lack one or are dated after ``cutoff`` and write to ``country_guesses``."""
    tweets_df = resolve_source(lake.spark, source)
    model = CountryModel(tweets_df, countries_df, cutoff)
    predictions_df = _store(lake, COUNTRY_GUESSES, model.predict(tweets_df), cutoff)
    _report_metrics(
        lake,
        COUNTRY_GUESSES,
        "accuracy",
        model.accuracy(predictions_df, tweets_df),
        cutoff,
    )
    return predictions_df


def suggest_hashtags(lake: Lake, source: str | DataFrame, cutoff: date) -> DataFrame:
    """Suggest three hashtags for each tweet after ``cutoff`` and write them to ``tag_suggestions``."""
    tweets_df = resolve_source(lake.spark, source)
    model = HashtagModel(tweets_df, cutoff)
    suggestions_df = _store(lake, TAG_SUGGESTIONS, model.predict(tweets_df), cutoff)
    _report_metrics(
        lake,
        TAG_SUGGESTIONS,
        "hit_rate",
        model.hit_rate(suggestions_df, tweets_df),
        cutoff,
    )
    return suggestions_df


def _store(lake: Lake, spec: TableSpec, df: DataFrame, cutoff: date) -> DataFrame:
    table = lake.table(spec)
    table.replace_days(df.withColumn("fitted_until", F.lit(cutoff)), cutoff)
    return table.read_days(cutoff).drop("fitted_until")


def _report_metrics(
    lake: Lake, results_spec: TableSpec, metric: str, score_df: DataFrame, cutoff: date
) -> None:
    scores_table = lake.table(MODEL_SCORES)
    metadata_columns = {
        "model": F.lit(results_spec.name),
        "metric": F.lit(metric),
        "fitted_until": F.lit(cutoff),
    }
    scores_table.overwrite_partitions(score_df.withColumns(metadata_columns))
    row = (
        scores_table.read_days(cutoff)
        .filter(F.col("model") == results_spec.name)
        .first()
    )
    log.info(
        "%(model)s: %(metric)s %(model_score)s against %(baseline_score)s for the baseline, on %(held_out_rows)d rows",
        row.asDict(),
    )
