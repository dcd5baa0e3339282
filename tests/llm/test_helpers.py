from bisect import bisect_left
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from casechatter.llm.batches import MAX_SLICE_BYTES, make_text_udf
from casechatter.llm.encoding import CachingEncoder, resolve_tokenizer_path
from casechatter.llm.expressions import find_range_index
from casechatter.llm.joins import BROADCAST_THRESHOLD_KEY, lookup
from casechatter.llm.words import tokenize_normalized
from casechatter.session import settings as session_settings
from tests.llm.corpus import collect_multiset, table, reference_token_ids

EDGE_CASE_TEXTS = st.lists(
    st.text(" \n\t\r\x1c\x85\u00a0\u1680\u2003\u3000’aAsΣé\u0301'1.,東🙂", max_size=30),
    max_size=4,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_segment_encoding_matches_full_text_encoding_with_cache_overflow(
    name, monkeypatch
):
    monkeypatch.setattr("casechatter.llm.encoding._CACHE_BYTES", 500)
    encoder = CachingEncoder(
        Path(resolve_tokenizer_path(name).removeprefix("file://")).read_text()
    )

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(EDGE_CASE_TEXTS)
    def check(texts):
        segments = encoder.encode(pa.array(["skipped", *texts])[1:])
        for text, start, end in zip(texts, segments.offsets, segments.offsets[1:]):
            assert "".join(segments.strings[start:end].to_pylist()) == text
            assert segments.ids[start:end].flatten().to_pylist() == reference_token_ids(
                name, text
            )

    check()


def test_rejects_tokenizer_that_does_not_split_on_whitespace():
    with pytest.raises(ValueError, match="across white space"):
        CachingEncoder(Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).to_str())


def test_tokenize_normalized_lowercases_and_strips_punctuation():
    words = tokenize_normalized(pa.array([" “Don't,” ÉL said… ", "", "?!", "東京 x-1"]))
    assert words.vocabulary.take(words.codes).to_pylist() == [
        "don",
        "t",
        "él",
        "said",
        "東",
        "京",
        "x",
        "1",
    ]
    assert words.counts.tolist() == [4, 0, 0, 4]


def test_text_udf_receives_bounded_slices_of_untruncated_valid_utf8(spark):
    texts_df = spark.range(9, numPartitions=1).select(
        F.repeat(F.lit("a"), MAX_SLICE_BYTES // 3).alias("text")
    )
    texts_df = texts_df.union(
        spark.range(1).select(F.unhex(F.lit("61FF")).cast("string"))
    )
    sizes_udf = make_text_udf(
        spark,
        lambda text_slice: pa.array(
            [[len(text_slice), len(t)] for t in text_slice.to_pylist()]
        ),
        "array<long>",
    )
    sizes = [row[0] for row in texts_df.select(sizes_udf("text")).collect()]
    assert max(num_rows for num_rows, _ in sizes) <= 3
    assert [length for _, length in sizes] == [MAX_SLICE_BYTES // 3] * 9 + [2]


@pytest.mark.parametrize(
    "bounds", [[], [5], [-(2**63), 0, 3, 4, 2**62], list(range(0, 16, 2))]
)
def test_find_range_index_matches_bisect_left(spark, bounds):
    actual = (
        spark.range(-1, 18)
        .select("id", find_range_index(F.col("id"), bounds))
        .collect()
    )
    assert actual == [(key, bisect_left(bounds, key)) for key in range(-1, 18)]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_native_join(spark, either_join, how):
    left_df = table(spark, [(n, None if n % 7 == 0 else str(n % 3)) for n in range(60)])
    right_df = table(
        spark, [("0", 1), ("0", 2), ("1", 3), (None, 4)], "text string, value int"
    )
    assert collect_multiset(
        lookup(left_df, right_df, ["text"], how, spread_by="doc_id")
    ) == collect_multiset(left_df.join(right_df, "text", how))


def test_lookup_spreads_hot_key_across_partitions_without_aqe(spark):
    shuffle_join_conf = {
        BROADCAST_THRESHOLD_KEY: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with session_settings(spark, shuffle_join_conf):
        skewed_df = spark.range(8_000).withColumn("hot", F.lit(1) + F.col("id") * 0)
        joined_df = lookup(
            skewed_df, spark.range(3).toDF("hot"), ["hot"], spread_by="id"
        )
        rows_per_partition = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
    assert (
        sum(rows_per_partition.values()) == 8_000
        and max(rows_per_partition.values()) < 1_500
    )
