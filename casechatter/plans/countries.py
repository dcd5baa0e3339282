"""Resolve country names in reports to country codes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casechatter.functions.text import normalize_name
from casechatter.storage.scratch import materialize

CODE_FIELDS = ("alpha_2", "alpha_3")
NAME_FIELDS = ("country_name", "official_name", "common_name")
MAX_EDIT_DISTANCE = 2


@dataclass(frozen=True)
class CountryList:
    """Lookup over the standard ``countries`` table and manual ``overrides`` (``report_name``, ``country_code``).

    Both tables are small, so Spark broadcasts them automatically based on their size on disk.
    """

    countries: DataFrame
    overrides: DataFrame

    def resolve(self, df: DataFrame, name_col: str) -> DataFrame:
        """Add the country ``code`` for ``name_col`` and the ``method`` that matched it.

        An 'override' requires an exact name match. A 'standard' match is on any country code or name,
        ignoring case, accents and surrounding spaces; ties go to the smallest code. Otherwise the
        method is 'unresolved' and the code falls back to the original name.
        """
        overrides = self.overrides.select(
            F.col("report_name").alias(name_col),
            F.col("country_code").alias("override"),
        )
        spellings = self._spellings(*CODE_FIELDS, *NAME_FIELDS)
        standard_codes = spellings.groupBy("spelling").agg(
            F.min("alpha_2").alias("standard")
        )
        method = (
            F.when(F.col("override").isNotNull(), "override")
            .when(F.col("standard").isNotNull(), "standard")
            .otherwise("unresolved")
        )
        return (
            df.withColumn("spelling", normalize_name(F.col(name_col)))
            .join(overrides, name_col, "left")
            .join(standard_codes, "spelling", "left")
            .select(
                *df.columns,
                F.coalesce("override", "standard", name_col).alias("code"),
                method.alias("method"),
            )
        )

    def unresolved(self, df: DataFrame, name_col: str) -> DataFrame:
        """Return the distinct non-null values of ``name_col`` that match no code, as ``report_name``."""
        counts = df.groupBy(F.col(name_col).alias("report_name")).agg(
            F.count(name_col).alias("uses")
        )
        resolved = self.resolve(counts.filter(F.col("uses") > 0), "report_name")
        return materialize(
            resolved.filter(F.col("method") == "unresolved").select("report_name")
        )

    def with_proposals(self, df: DataFrame, name_col: str) -> CountryList:
        """Return a new lookup with an added override for each unresolved name in ``df`` that ``search`` matches."""
        matches = self.search(self.unresolved(df, name_col)).filter(
            F.col("code").isNotNull()
        )
        new_overrides = matches.select(
            "report_name", F.col("code").alias("country_code")
        )
        return CountryList(
            self.countries, materialize(self.overrides.unionByName(new_overrides))
        )

    def search(self, names: DataFrame) -> DataFrame:
        """Fuzzy-match each distinct ``report_name`` to a country, returning ``code``, ``method`` and ``score``.

        A substring match ('contains') is scored by its offset in the country name. Otherwise, a match
        within two edits ('edit') is scored by its Levenshtein distance. The lowest score is selected,
        with ties going to the smallest code. If there is no candidate, the method is 'none'.

        Both searches are equi-joins on keys derived from the country table, so the cost scales with
        the number of names rather than names times countries.
        """
        spellings = self._spellings(*NAME_FIELDS)
        normalized_names = names.select(
            "report_name", normalize_name(F.col("report_name")).alias("folded")
        )
        candidates = _join_on_substring(normalized_names, spellings).unionByName(
            _join_on_edit_distance(normalized_names, spellings)
        )
        best_matches = candidates.groupBy("report_name").agg(
            F.min(F.struct("method", "score", "alpha_2")).alias("best")
        )
        return names.join(best_matches, "report_name", "left").select(
            "report_name",
            F.col("best.alpha_2").alias("code"),
            F.coalesce("best.method", F.lit("none")).alias("method"),
            "best.score",
        )

    def _spellings(self, *fields: str) -> DataFrame:
        raw_spellings = self.countries.select(
            "alpha_2", F.explode(F.array_compact(F.array(*fields))).alias("spelling")
        )
        return raw_spellings.withColumn("spelling", normalize_name(F.col("spelling")))


def _join_on_substring(normalized_names: DataFrame, spellings: DataFrame) -> DataFrame:
    """Join the normalized names to every substring of every spelling."""
    length = F.length("spelling")
    substrings = (
        spellings.filter(length > 0)
        .withColumn("score", F.explode(F.sequence(F.lit(0), length - 1)))
        .withColumn("size", F.explode(F.sequence(F.lit(1), length - F.col("score"))))
        .select(
            F.substr("spelling", F.col("score") + 1, "size").alias("folded"),
            "score",
            "alpha_2",
        )
    )
    matches = normalized_names.join(substrings, "folded")
    return matches.select(
        "report_name", F.lit("contains").alias("method"), "score", "alpha_2"
    )


def _join_on_edit_distance(
    normalized_names: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Generate candidates with a symmetric-delete join, then filter by Levenshtein distance.

    Two strings within k edits of each other share a variant with at most k characters deleted from
    each. Names too long to match any spelling are filtered out before their variants are generated.
    """
    max_length = spellings.agg(F.max(F.length("spelling"))).scalar()
    eligible_names = normalized_names.filter(
        F.length("folded") <= max_length + MAX_EDIT_DISTANCE
    )
    distance = F.levenshtein("folded", "spelling", MAX_EDIT_DISTANCE)
    return (
        _explode_deletion_variants(eligible_names, "folded")
        .join(_explode_deletion_variants(spellings, "spelling"), "variant")
        .select(
            "report_name",
            F.lit("edit").alias("method"),
            distance.alias("score"),
            "alpha_2",
        )
        .filter(F.col("score") >= 0)
    )


def _explode_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per deletion ``variant`` of ``text_col``. Deleting past the end of the string is a no-op."""
    variants = df.withColumns({"variant": F.col(text_col), "position": F.lit(1)})
    for _ in range(MAX_EDIT_DISTANCE):
        variants = variants.withColumn(
            "position", F.explode(F.sequence("position", F.length("variant") + 1))
        )
        variants = variants.withColumn(
            "variant", F.overlay("variant", F.lit(""), "position", 1)
        )
    return variants.drop("position")
