"""Term-label co-occurrence counting and scoring shared by the two text classifiers.

A model is a table with one row per associated term and label. Training is a single aggregation and
prediction is a join, so neither the vocabulary nor the label set has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casechatter.operators.joins import salted_join
from casechatter.operators.ranking import top_k
from casechatter.storage.scratch import materialize

# Sentinel term added to every example, for counting only. Real terms are never empty.
BIAS_TERM = ""
# Minimum ratio of observed to expected co-occurrences for a term to be associated with a label.
MIN_LIFT = 2


class TermLabelCounts:
    """Co-occurrence counts over ``examples``, whose rows hold arrays of distinct ``terms`` and ``labels``."""

    def __init__(self, examples: DataFrame):
        # Appending the bias term and a null label lets the same aggregation compute the marginal counts.
        labelled_df = examples.select(
            F.array_append("terms", BIAS_TERM).alias("terms"), "labels"
        ).select("terms", F.explode(F.array_append("labels", None)).alias("label"))
        # A plain explode would add a non-empty array filter, which tokenizes every text a second time.
        pairs = labelled_df.select(F.explode_outer("terms").alias("term"), "label")
        self._counts = materialize(
            pairs.groupBy("term", "label").agg(F.count("*").alias("together"))
        )
        total_row = self._counts.filter(
            (F.col("term") == BIAS_TERM) & F.col("label").isNull()
        ).first()
        self.examples = total_row.together if total_row else 0

    def priors(self) -> DataFrame:
        """Return each ``label`` with its ``prior``, the fraction of examples that have it."""
        label_counts = self._counts.filter(
            (F.col("term") == BIAS_TERM) & F.col("label").isNotNull()
        )
        return label_counts.select(
            "label", (F.col("together") / self.examples).alias("prior")
        )

    def commonest(self, k: int) -> list[tuple[str, float]]:
        """Return the ``k`` most frequent labels with their priors, in descending order of frequency."""
        return [
            tuple(row)
            for row in self.priors().orderBy(F.col("prior").desc(), "label").take(k)
        ]

    def associations(self, min_together: int) -> DataFrame:
        """Return associated ``term``-``label`` pairs with their observed (``together``) and ``expected`` counts."""
        frequent_df = self._counts.filter(
            (F.col("term") != BIAS_TERM) & (F.col("together") >= min_together)
        )
        term_counts = frequent_df.filter(F.col("label").isNull())
        return (
            frequent_df.join(self.priors(), "label")
            .join(
                term_counts.select("term", F.col("together").alias("term_count")),
                "term",
            )
            .withColumn("expected", F.col("term_count") * F.col("prior"))
            .filter(F.col("together") >= MIN_LIFT * F.col("expected"))
        )


def predict_top_labels(
    targets: DataFrame,
    terms: Column,
    model: DataFrame,
    fallback_rows: list[dict],
    score: Column,
    k: int,
) -> DataFrame:
    """Return the top ``k`` labels for each ``tweet_id`` in ``targets``, one per row with ``rank_no``.

    ``score`` aggregates, per label, the ``model`` rows that match the tweet's ``terms``. The few ``fallback_rows``
    have no term and are added to every tweet after that join, so each tweet gets a prediction; if there are
    none, a null label is used. Duplicate ids are deduplicated by keeping the text that sorts first.
    """
    text_columns = [name for name in targets.columns if name != "tweet_id"]
    deduped_df = (
        targets.groupBy("tweet_id")
        .agg(F.min(F.struct(*text_columns)).alias("text"))
        .select("tweet_id", "text.*")
    )
    tweet_terms = deduped_df.select("tweet_id", F.explode_outer(terms).alias("term"))
    matched_df = salted_join(tweet_terms, model, ["term"], spread_by="tweet_id").drop(
        "term"
    )
    schema = model.drop("term").schema
    fallback_structs = [
        F.struct(
            *(
                F.lit(row.get(field.name)).cast(field.dataType).alias(field.name)
                for field in schema
            )
        )
        for row in fallback_rows or [{}]
    ]
    candidates = matched_df.unionByName(
        deduped_df.select("tweet_id", F.inline(F.array(*fallback_structs)))
    )
    scored_df = candidates.groupBy("tweet_id", "label").agg(score.alias("score"))
    return top_k(
        scored_df, ["tweet_id"], [F.col("score").desc_nulls_last(), "label"], k
    )
