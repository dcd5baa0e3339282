"""Predict a tweet's country from its tokens and hashtags.

The model is naive Bayes pruned to its significant positive associations: a term adds its log lift
to each country in which it is significantly overrepresented. Pruning makes the model about 30 times
smaller with nearly the same accuracy.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casechatter.functions.dates import partition_date
from casechatter.functions.text import parse_distinct_hashtags, extract_distinct_tokens
from casechatter.models.evidence import TermLabelCounts, predict_top_labels
from casechatter.storage.scratch import materialize

# Minimum log-likelihood ratio (G statistic) for an association, equivalent to a p-value of about 1/400.
MIN_SIGNIFICANCE = 9
# Additive smoothing for the observed and expected counts, so a rare term cannot dominate the score.
SMOOTHING = 0.3


class CountryModel:
    """Country classifier trained on tweets up to ``train_end`` whose country code is in ``countries``."""

    def __init__(self, tweets: DataFrame, countries: DataFrame, train_end: date):
        self._codes = countries.select(F.col("alpha_2").alias("country"))
        self._until = train_end
        train_df = self._labelled(tweets).filter(partition_date() <= train_end)
        counts = TermLabelCounts(
            train_df.select(
                _extract_terms().alias("terms"), F.array("country").alias("labels")
            )
        )

        observed = F.col("together")
        expected = F.col("expected")
        g_statistic = 2 * (observed * F.ln(observed / expected) - observed + expected)
        log_lift = F.ln((observed + SMOOTHING) / (expected + SMOOTHING))
        significant_df = counts.associations(min_together=2).filter(
            g_statistic >= MIN_SIGNIFICANCE
        )
        self.weights = materialize(
            significant_df.select("term", "label", "prior", log_lift.alias("weight"))
        )
        self._commonest = counts.commonest(1)

    def predict(self, tweets: DataFrame) -> DataFrame:
        """Return ``predicted_country`` for each ``tweet_id`` that has no country or is after the training period."""
        needs_prediction = (F.col("country") == "") | (partition_date() > self._until)
        targets = tweets.filter(
            needs_prediction
            & F.col("tweet_id").isNotNull()
            & F.col("tweet").isNotNull()
        )
        score = F.sum("weight") + F.ln(F.max("prior"))
        fallback_rows = [
            {"label": label, "prior": prior, "weight": 0.0}
            for label, prior in self._commonest
        ]
        top_labels = predict_top_labels(
            targets.select("tweet_id", "tweet", "hashtags"),
            _extract_terms(),
            self.weights,
            fallback_rows,
            score,
            1,
        )
        return top_labels.select("tweet_id", F.col("label").alias("predicted_country"))

    def accuracy(self, predictions: DataFrame, tweets: DataFrame) -> DataFrame:
        """Compute accuracy on held-out labelled tweets for the model and a majority-class baseline."""
        baseline_labels = [label for label, _ in self._commonest]
        holdout_df = (
            self._labelled(tweets)
            .filter(partition_date() > self._until)
            .join(predictions, "tweet_id")
        )
        return holdout_df.agg(
            F.count("*").alias("held_out_rows"),
            F.avg(
                F.col("country").eqNullSafe(F.col("predicted_country")).cast("int")
            ).alias("model_score"),
            F.avg(F.col("country").isin(baseline_labels).cast("int")).alias(
                "baseline_score"
            ),
        )

    def _labelled(self, tweets: DataFrame) -> DataFrame:
        return tweets.filter(F.col("tweet").isNotNull()).join(
            self._codes, "country", "semi"
        )


def _extract_terms() -> Column:
    return F.array_union(
        extract_distinct_tokens(), F.coalesce(parse_distinct_hashtags(), F.array())
    )
