"""Column expressions for tweet tokenization, hashtag parsing and name normalization."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel value the feed uses instead of a list when a tweet has no hashtags.
NO_HASHTAGS = "None"

_TOKEN_PATTERN = r"https?://\S+|&\w+;|([\p{L}\p{M}\p{N}_@#][\p{L}\p{M}\p{N}_']*)"

# No character beyond the first three Unicode planes has a decomposition.
_DECOMPOSABLE_CODE_POINT_LIMIT = 0x30000
_HANGUL_SYLLABLE_PATTERN = "[\uac00-\ud7a3]"


def is_eligible_tweet() -> Column:
    """Check that a tweet qualifies for statistics: ``hashtags`` is non-null and does not contain ``NO_HASHTAGS``."""
    return F.col("hashtags").isNotNull() & ~F.col("hashtags").contains(NO_HASHTAGS)


def has_country() -> Column:
    """Check that ``country`` is neither null nor empty."""
    return F.col("country") != ""


def has_country_code() -> Column:
    """Check that ``country`` has the length of a two-letter code."""
    return F.length("country") == 2


def words() -> Column:
    """Split ``tweet`` into lowercase words on space characters only, preserving punctuation."""
    return F.array_remove(F.split(F.lower("tweet"), " "), "")


def extract_distinct_tokens() -> Column:
    """Extract the distinct tokens of ``tweet`` as model features, excluding punctuation, URLs and HTML entities."""
    text = F.lower(F.coalesce("tweet", F.lit("")))
    return F.array_remove(
        F.array_distinct(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 1)), ""
    )


def parse_hashtags() -> Column:
    """Parse ``hashtags``, a string such as ``['One', 'two']``, into an array of lowercase hashtags."""
    stripped = F.regexp_replace(F.lower("hashtags"), r"^\[|\]\z|'", "")
    return F.array_remove(F.split(stripped, ", "), "")


def parse_distinct_hashtags() -> Column:
    """Return the result of ``parse_hashtags`` with duplicates removed."""
    return F.array_distinct(parse_hashtags())


def normalize_name(name: Column) -> Column:
    """Normalize a name for matching: trim, decompose (NFD), strip accents and lowercase."""
    trimmed = F.trim(name)
    is_ascii = F.octet_length(name) == F.length(name)
    unaccented = F.regexp_replace(
        F.translate(trimmed, *_build_accent_translation_table()), r"\p{M}", ""
    )
    normalized = F.when(is_ascii, trimmed).when(
        name.rlike(_HANGUL_SYLLABLE_PATTERN), _decompose_hangul(unaccented)
    )
    return F.lower(normalized.otherwise(unaccented))


def _decompose_hangul(text: Column) -> Column:
    """Decompose Hangul syllables into leading, vowel and optional trailing jamo using the Unicode algorithm."""

    def get_jamo(base_code_point: int, count: int, index: Column) -> Column:
        return F.substr(
            F.lit("".join(map(chr, range(base_code_point, base_code_point + count)))),
            index.cast("int") + 1,
            F.lit(1),
        )

    def decompose_syllable(character: Column) -> Column:
        syllable_index = F.ascii(character) - 0xAC00
        trailing_jamo = F.when(
            syllable_index % 28 > 0, get_jamo(0x11A7, 28, syllable_index % 28)
        )
        decomposed = F.concat_ws(
            "",
            get_jamo(0x1100, 19, syllable_index / 588),
            get_jamo(0x1161, 21, syllable_index % 588 / 28),
            trailing_jamo,
        )
        return F.when(character.rlike(_HANGUL_SYLLABLE_PATTERN), decomposed).otherwise(
            character
        )

    return F.array_join(F.transform(F.split(text, ""), decompose_syllable), "")


@cache
def _build_accent_translation_table() -> tuple[str, str]:
    """Build ``F.translate`` arguments mapping each character that decomposes into one base plus marks to that base.

    Spark has no Unicode normalization function. This table allows accent folding without a Python UDF.
    """
    base_by_character = {}
    for character in filter(
        unicodedata.decomposition, map(chr, range(_DECOMPOSABLE_CODE_POINT_LIMIT))
    ):
        decomposed = unicodedata.normalize("NFD", character)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != character:
            base_by_character[character] = base
    return "".join(base_by_character), "".join(base_by_character.values())
