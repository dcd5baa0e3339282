"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import cache
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from casechatter.llm.encoding import resolve_tokenizer_path

WORDS = [
    consonant + vowel + suffix
    for consonant in "bdfgklmnprst"
    for vowel in "aeiou"
    for suffix in ("n", "lo", "ra", "ster")
]
# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    "id key row salt score label line lines host position dropped fingerprint component_id group seed context "
    "item_id start length ids offset partition window statistics findings tree digest payload shard size count"
).split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate seeded random text with ten words per sentence and four sentences per line."""
    words = Random(seed).choices(WORDS, k=num_words)
    separators = (
        ".\n" if position % 40 == 0 else ". " if position % 10 == 0 else " "
        for position in range(1, num_words + 1)
    )
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).rstrip()


def make_edge_case_rows(
    long_text_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank, non-ASCII and very long texts, a duplicate row, a duplicate id and null ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c \n"),
        (9004, "One"),
        (
            9005,
            "ÄÖ İstanbul e\u0301 \u0301 ΟΔΟΣ 東京都。 🙂🙂\u00a0 \u2003 x\x00y <|endoftext|>  it's\r\n\r\n 12,50",
        ),
        (9006, generate_text(9006, long_text_words)),
        (9007, "x" * 5_000),
        (9008, generate_text(9008)),
        (9008, generate_text(9008)),
        (9009, generate_text(9009)),
        (9009, generate_text(9010)),
        (None, generate_text(9011)),
        (None, generate_text(9012)),
    ]


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def add_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMN_NAMES}
        | {"a.b": F.create_map(F.lit(1), F.lit(2))}
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(name).removeprefix("file://")
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token ids from encoding the full text directly with the tokenizer."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
