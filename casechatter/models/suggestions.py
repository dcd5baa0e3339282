"""Suggest hashtags from the text of a tweet.

Each token predicts the hashtags it often co-occurs with, and a hashtag's score is its maximum probability
over the tweet's tokens. The most frequent hashtags are the fallback when the tokens are uninformative.
Only a token's top-k hashtags can ever be suggested, so the rest are pruned from the model.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casechatter.functions.dates import partition_date
from casechatter.functions.text import (
    parse_distinct_hashtags,
    extract_distinct_tokens,
    is_eligible_tweet,
)
from casechatter.models.evidence import TermLabelCounts, predict_top_labels
from casechatter.operators.ranking import collect_in_rank_order, top_k
from casechatter.storage.scratch import materialize

# Pseudo-count, in tweets, used to smooth each token's estimate towards the hashtag's prior.
PRIOR_WEIGHT = 20


class HashtagModel:
    """Hashtag recommender trained on tagged tweets up to ``train_end`` that suggests the top ``k`` hashtags."""

    def __init__(self, tweets: DataFrame, train_end: date, k: int = 3):
        self._until, self._count = train_end, k
        train_df = _filter_tagged_tweets(tweets).filter(partition_date() <= train_end)
        counts = TermLabelCounts(
            train_df.select(
                extract_distinct_tokens().alias("terms"), F.col("tags").alias("labels")
            )
        )
        self._commonest = counts.commonest(k)

        probability = (F.col("together") + PRIOR_WEIGHT * F.col("prior")) / (
            F.col("term_count") + PRIOR_WEIGHT
        )
        min_fallback_prior = min((prior for _, prior in self._commonest), default=0)
        estimates = counts.associations(min_together=3).select(
            "term", "label", probability.alias("weight")
        )
        candidates = estimates.filter(F.col("weight") > min_fallback_prior)
        self.weights = materialize(
            top_k(candidates, ["term"], [F.col("weight").desc(), "label"], k).drop(
                "rank_no"
            )
        )

    def predict(self, tweets: DataFrame) -> DataFrame:
        """Return ranked ``suggestions`` for each ``tweet_id`` after the training period, tagged or not."""
        targets = (
            tweets.filter(partition_date() > self._until)
            .select("tweet_id", "tweet")
            .dropna()
        )
        fallback_rows = [
            {"label": label, "weight": prior} for label, prior in self._commonest
        ]
        top_labels = predict_top_labels(
            targets,
            extract_distinct_tokens(),
            self.weights,
            fallback_rows,
            F.max("weight"),
            self._count,
        )
        suggestions = collect_in_rank_order("label", keep=F.col("label").isNotNull())
        return top_labels.groupBy("tweet_id").agg(suggestions.alias("suggestions"))

    def hit_rate(self, predictions: DataFrame, tweets: DataFrame) -> DataFrame:
        """Compute the fraction of held-out tagged tweets using a suggested hashtag, against a popularity baseline."""

        def compute_hit_rate(suggested_tags: Column) -> Column:
            return F.avg(F.arrays_overlap("tags", suggested_tags).cast("int"))

        baseline_tags = F.lit([label for label, _ in self._commonest]).cast(
            "array<string>"
        )
        holdout_df = (
            _filter_tagged_tweets(tweets)
            .filter(partition_date() > self._until)
            .join(predictions, "tweet_id")
        )
        return holdout_df.agg(
            F.count("*").alias("held_out_rows"),
            compute_hit_rate(F.col("suggestions")).alias("model_score"),
            compute_hit_rate(baseline_tags).alias("baseline_score"),
        )


def _filter_tagged_tweets(tweets: DataFrame) -> DataFrame:
    return (
        tweets.filter(is_eligible_tweet())
        .withColumn("tags", parse_distinct_hashtags())
        .filter(F.size("tags") > 0)
    )
