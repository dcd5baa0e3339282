"""Test model accuracy on held-out days and behaviour on edge cases. All tweets are synthetic."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import batched
from math import isfinite
from random import Random
from statistics import fmean
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from casechatter.functions.dates import date_range, is_reported_on_or_before
from casechatter.jobs import models
from casechatter.models.country import CountryModel
from casechatter.models.evidence import predict_top_labels
from casechatter.models.forecast import forecast_cases
from casechatter.models.lda import fit_topics, predict_dominant_topic, with_hashed_terms
from casechatter.models.suggestions import HashtagModel
from casechatter.models.topics import compute_topic_shares
from casechatter.queries.inputs import LAST_DAY, place_stats
from casechatter.session import settings
from casechatter.sources.dataset import read_table
from casechatter.storage.tables import CURVE_SHAPES, MODEL_SCORES
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.rows import (
    make_dataset_df,
    make_df,
    collect_sorted_rows,
    make_place_stats_row,
    tweet,
)

CUTOFF = date(2021, 1, 12)
DAY_AFTER_CUTOFF = CUTOFF + timedelta(days=1)


def get_reported_scores(lake) -> tuple[float, float]:
    (scores,) = collect_sorted_rows(
        lake.read(MODEL_SCORES), "model_score", "baseline_score"
    )
    return scores


def test_forecast_beats_naive_baseline_on_held_out_week(spark, lake, small_dataset):
    actual_counts = {
        row[:5]: row[5]
        for row in fetch_sql_rows(small_dataset, "SELECT * FROM place_counts")
    }
    forecasts = models.forecast_places(
        lake, place_stats(spark, small_dataset), CUTOFF
    ).collect()
    assert len(forecasts) == 7 * sum(day == CUTOFF for *_, day in actual_counts)

    forecasts_with_actuals = [
        (row, actual_counts[row[:5]]) for row in forecasts if row[:5] in actual_counts
    ]
    model_mae = fmean(
        abs(row.forecast - count) for row, count in forecasts_with_actuals
    )
    baseline_mae = fmean(
        abs(row.last_count - count) for row, count in forecasts_with_actuals
    )
    assert model_mae <= 0.6 * baseline_mae
    assert get_reported_scores(lake) == pytest.approx((model_mae, baseline_mae))


def test_forecast_extrapolates_linear_trend_and_dampens_backlog_spike(spark):
    history = list(enumerate(date_range(CUTOFF - timedelta(days=14), CUTOFF)))
    rows = [
        make_place_stats_row(day, 10 * step, state="steady") for step, day in history
    ] + [make_place_stats_row(CUTOFF, 5, state="new")]
    rows += [
        make_place_stats_row(
            day, 10 * step + (9000 if step > 11 else 0), state="backlog"
        )
        for step, day in history
    ]
    last_day_df = forecast_cases(
        make_dataset_df(spark, "place_stats", rows), CUTOFF
    ).filter(f"day = '{LAST_DAY}'")
    increases = {
        row.state: row.forecast - row.last_count for row in last_day_df.collect()
    }
    assert increases["steady"] == pytest.approx(70)
    assert increases["new"] == 0
    assert 70 < increases["backlog"] < 200


def test_forecasts_are_non_decreasing_and_ignore_rows_after_cutoff(
    spark, awkward_dataset
):
    stats_df = place_stats(spark, awkward_dataset)
    forecasts = forecast_cases(stats_df, CUTOFF).orderBy("day").collect()
    assert_same_rows(
        forecasts,
        forecast_cases(
            stats_df.filter(is_reported_on_or_before(CUTOFF)), CUTOFF
        ).collect(),
    )
    previous_forecasts = {}
    for row in forecasts:
        place_key = repr(row[:4])
        assert isfinite(row.forecast) and row.forecast >= previous_forecasts.get(
            place_key, row.last_count
        )
        previous_forecasts[place_key] = row.forecast


def test_curve_clusters_are_compact_and_centroids_are_stored(
    spark, lake, small_dataset
):
    tuesday_counts_query = """
        SELECT country, state, latitude, longitude, list(confirmed ORDER BY day) FROM place_counts
        WHERE isodow(day) = 2 AND day BETWEEN DATE '2020-12-01' AND DATE '2021-01-19' GROUP BY ALL HAVING count(*) = 8
    """
    weekly_increases = {
        row[:4]: np.diff(row[4]).clip(0)
        for row in fetch_sql_rows(small_dataset, tuesday_counts_query)
    }
    assignments = models.cluster_curves(
        lake, place_stats(spark, small_dataset), LAST_DAY
    ).collect()
    assert {row[:4]: row.new_cases for row in assignments} == {
        key: increases.sum()
        for key, increases in weekly_increases.items()
        if increases.any()
    }

    shapes = np.array(
        [weekly_increases[row[:4]] / row.new_cases for row in assignments]
    )
    clusters = np.array([row.cluster for row in assignments])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [shapes[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(shapes - centroids[clusters], axis=1)
    assert [row.distance for row in assignments] == pytest.approx(centroid_distances)
    assert (
        np.mean(
            np.linalg.norm(shapes[:, None] - centroids, axis=2).argmin(axis=1)
            == clusters
        )
        >= 0.95
    )
    assert np.sum(centroid_distances**2) <= 0.5 * np.sum(
        (shapes - shapes.mean(axis=0)) ** 2
    )
    assert np.array(
        [shape for _, _, shape, _ in collect_sorted_rows(lake.read(CURVE_SHAPES))]
    ) == pytest.approx(centroids)


@pytest.mark.parametrize("shapes", [1, 3])
def test_assigns_one_cluster_per_shape_when_shapes_are_fewer_than_clusters(
    spark, lake, shapes
):
    rows = [
        make_place_stats_row(
            LAST_DAY - timedelta(weeks=7 - week),
            scale * week**power,
            state=f"{scale} {power}",
        )
        for week in range(8)
        for scale in (1, 2)
        for power in range(1, shapes + 1)
    ]
    assignments_df = models.cluster_curves(
        lake, make_dataset_df(spark, "place_stats", rows), LAST_DAY
    )
    assert_same_rows(
        collect_sorted_rows(assignments_df, "cluster", "distance"),
        [(cluster, 0.0) for cluster in range(shapes)] * 2,
    )


def test_country_model_doubles_majority_class_baseline_accuracy(
    spark, lake, small_dataset
):
    labels_query = f"""
        SELECT tweet_id, country, day > DATE '{CUTOFF}' FROM all_tweets
        WHERE tweet IS NOT NULL AND tweet_id IS NOT NULL AND country IN (SELECT alpha_2 FROM countries)
    """
    rows = fetch_sql_rows(small_dataset, labels_query)
    [(majority_country, _)] = Counter(
        country for _, country, is_held_out in rows if not is_held_out
    ).most_common(1)
    countries_df = read_table(spark, small_dataset, "countries")
    predictions = dict(
        models.predict_countries(
            lake, read_table(spark, small_dataset, "tweets"), countries_df, CUTOFF
        ).collect()
    )

    accuracy = fmean(
        predictions[tweet_id] == country
        for tweet_id, country, is_held_out in rows
        if is_held_out
    )
    baseline = fmean(
        country == majority_country for _, country, is_held_out in rows if is_held_out
    )
    assert accuracy >= 2 * baseline
    assert get_reported_scores(lake) == pytest.approx((accuracy, baseline))


def test_country_model_predicts_one_training_label_per_target_tweet(spark, countries):
    rows = [tweet(CUTOFF, tweet="good morning")] * 60 + [
        tweet(CUTOFF, tweet="moin moin", country="NA")
    ] * 20
    rows += [tweet(DAY_AFTER_CUTOFF, tweet_id=2, tweet="Moin!", country="QN")] * 100 + [
        tweet(DAY_AFTER_CUTOFF, tweet_id=3, tweet="", hashtags=None, country=None),
        tweet(CUTOFF, tweet_id=4, tweet="moin", country=""),
        tweet(DAY_AFTER_CUTOFF, tweet_id=5, tweet=None),
        tweet(DAY_AFTER_CUTOFF, tweet_id=None),
    ]
    tweets_df = make_dataset_df(spark, "tweets", rows)
    trained_model = CountryModel(tweets_df, countries.countries, CUTOFF)
    assert collect_sorted_rows(trained_model.predict(tweets_df)) == [
        (2, "NA"),
        (3, "RA"),
        (4, "NA"),
    ]
    untrained_model = CountryModel(tweets_df, countries.countries, date(2020, 1, 1))
    assert collect_sorted_rows(untrained_model.predict(tweets_df)) == [
        (tweet_id, None) for tweet_id in (1, 2, 3, 4)
    ]


def test_hashtag_suggestions_beat_popularity_baseline_hit_rate(
    spark, lake, large_dataset
):
    tags_query = f"SELECT tweet_id, list_distinct(tags), day > DATE '{CUTOFF}' FROM counted WHERE len(tags) > 0"
    rows = fetch_sql_rows(large_dataset, tags_query)
    top_tags = dict(
        Counter(
            tag for _, tags, is_held_out in rows if not is_held_out for tag in tags
        ).most_common(3)
    )
    suggestions = dict(
        models.suggest_hashtags(
            lake, read_table(spark, large_dataset, "tweets"), CUTOFF
        ).collect()
    )
    assert all(len(set(tags)) == 3 for tags in suggestions.values())

    held_out = [
        (tweet_id, set(tags))
        for tweet_id, tags, is_held_out in rows
        if is_held_out and tweet_id in suggestions
    ]
    hit_rate = fmean(
        not tags.isdisjoint(suggestions[tweet_id]) for tweet_id, tags in held_out
    )
    baseline = fmean(not tags.isdisjoint(top_tags) for _, tags in held_out)
    assert hit_rate >= 1.05 * baseline
    assert get_reported_scores(lake) == pytest.approx((hit_rate, baseline))


@pytest.mark.parametrize(
    ("examples", "for_dose"), [(30, ["soap", "vaccine"]), (90, ["vaccine", "soap"])]
)
def test_word_needs_enough_training_examples_to_outweigh_tag_prior(
    spark, examples, for_dose
):
    # The prior for "soap" is 0.75; the smoothed probability of "vaccine" is 0.70 with 30 tweets and 0.86 with 90.
    rows = [tweet(CUTOFF, tweet="wash hands", hashtags="'Soap'")] * 3 * examples
    rows += [tweet(CUTOFF, tweet="second dose", hashtags="'vaccine'")] * examples + [
        tweet(DAY_AFTER_CUTOFF, tweet_id=2, tweet="My dose.", hashtags="'unseen'"),
        tweet(DAY_AFTER_CUTOFF, tweet_id=3, tweet="", hashtags="None"),
    ]
    tweets_df = make_dataset_df(spark, "tweets", rows)
    assert collect_sorted_rows(HashtagModel(tweets_df, CUTOFF).predict(tweets_df)) == [
        (2, for_dose),
        (3, ["soap", "vaccine"]),
    ]
    assert collect_sorted_rows(
        HashtagModel(tweets_df, date(2020, 1, 1)).predict(tweets_df)
    ) == [(1, []), (2, []), (3, [])]


def test_topic_model_recovers_ground_truth_topics_rather_than_languages(spark):
    rng = Random(6)
    rows = [tweet(CUTOFF, tweet=None), tweet(CUTOFF, tweet="mask0", country=None)]
    true_counts = {
        ("RA", "mask"): 240,
        ("RA", "dose"): 160,
        ("NA", "mask"): 160,
        ("NA", "dose"): 240,
    }
    for (country, topic), count in true_counts.items():
        for _ in range(count):
            words = [f"{topic}{rng.randrange(40)}" for _ in range(5)] + [
                f"{country}{rng.randrange(9)}",
                "the",
            ]
            rows.append(tweet(CUTOFF, tweet=" ".join(words), country=country))

    result_df = compute_topic_shares(make_dataset_df(spark, "tweets", rows), topics=2)
    assert collect_sorted_rows(
        result_df.filter("topic IS NULL"), "country", "top_words", "tweets"
    ) == [("RA", None, 1)]
    shares = defaultdict(float)
    for row in result_df.filter("topic IS NOT NULL").collect():
        (topic,) = {word.rstrip("0123456789") for word in row.top_words.split()}
        shares[row.country, topic] += row.share
    assert shares == pytest.approx(
        {key: count / 400 for key, count in true_counts.items()}, abs=0.02
    )


def test_topic_model_learns_rare_topic_mostly_from_tweets_without_country(spark):
    """Each rare-topic word is less frequent than 2,400 others and too rare to learn from tweets with a country alone."""
    rng = Random(7)

    def make_topic_tweets(
        topic: str, vocab_size: int, word_frequency: int, country: str | None
    ) -> list[dict]:
        permutations = [
            rng.sample(range(vocab_size), vocab_size) for _ in range(word_frequency)
        ]
        texts = [
            " ".join(f"{topic}{n}" for n in batch)
            for permutation in permutations
            for batch in batched(permutation, 10)
        ]
        return [tweet(CUTOFF, tweet=text, country=country) for text in texts]

    rows = make_topic_tweets("common", 2_400, 20, "RA")
    rows += make_topic_tweets("rare", 300, 3, "RA") + make_topic_tweets(
        "rare", 300, 15, None
    )
    result = compute_topic_shares(
        make_dataset_df(spark, "tweets", rows), topics=2
    ).collect()
    counts_by_topic = {
        frozenset(
            word.rstrip("0123456789") for word in row.top_words.split()
        ): row.tweets
        for row in result
    }
    assert counts_by_topic == {frozenset({"common"}): 4_800, frozenset({"rare"}): 90}


def test_batched_topic_inference_matches_mllib(spark):
    """Cover empty documents, long ones with hash collisions, and enough of equal length to fill several batches."""
    rng = Random(8)
    lengths = rng.sample([*range(40), 300, 700] + [6] * 4_000, 4_042)
    rows = [
        ([f"w{n % 4}_{word}" for word in rng.sample(range(30 + size), size)],)
        for n, size in enumerate(lengths)
    ]
    documents_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), "words array<string>"
    ).localCheckpoint()
    features_df = HashingTF(
        inputCol="words", outputCol="features", numFeatures=512
    ).transform(documents_df)
    lda = LDA(
        k=5,
        maxIter=3,
        seed=2,
        subsamplingRate=1.0,
        learningOffset=1e-3,
        docConcentration=[0.05],
    )
    model = lda.setOptimizeDocConcentration(False).fit(
        features_df.filter("size(words) > 0")
    )
    expected = [
        np.argmax(row.topicDistribution) if row.words else None
        for row in model.transform(features_df).collect()
    ]

    hashed_df = with_hashed_terms(documents_df, 512)
    weights = fit_topics(
        hashed_df.filter("size(words) > 0"), topics=5, passes=3, features=512, seed=2
    )
    np.testing.assert_allclose(weights, model.topicsMatrix().toArray().T, rtol=1e-5)
    assert [
        topic
        for (topic,) in hashed_df.select(
            predict_dominant_topic(spark, weights)
        ).collect()
    ] == expected


def test_label_prediction_avoids_join_key_skew(spark):
    targets_df = make_df(
        spark,
        "tweet_id bigint, tweet string",
        [(n, f"the w{n}" if n else "") for n in range(50)],
    )
    model_df = make_df(
        spark, "term string, label string, weight double", [("w1", "known", 1.0)]
    )
    terms = F.array_remove(F.split("tweet", " "), "")
    fallback = [{"label": "common", "weight": 0.5}]
    join_patch = mock.patch.object(
        type(targets_df), "join", autospec=True, side_effect=type(targets_df).join
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), join_patch as join_spy:
        predictions_df = predict_top_labels(
            targets_df, terms, model_df, fallback, F.max("weight"), 1
        )
        assert Counter(row.label for row in predictions_df.collect()) == {
            "known": 1,
            "common": 49,
        }
    left_df, _, join_keys, _ = join_spy.call_args.args
    assert left_df.groupBy(*join_keys).count().agg(F.max("count")).first()[0] <= 2
