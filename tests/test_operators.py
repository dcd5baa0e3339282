"""Test the generic operators against brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, pairwise, permutations
from pathlib import Path
from random import Random

from pyspark.sql import functions as F

from casechatter.operators import itemsets
from casechatter.operators.graph import connected_components, page_rank
from casechatter.operators.joins import salted_join
from casechatter.operators.ranking import collect_in_rank_order, top_k
from casechatter.plans.network import (
    find_frequent_tag_sets,
    compute_tag_pagerank,
    compute_tag_cooccurrence,
)
from casechatter.session import settings
from casechatter.storage.scratch import create_scratch_folder
from tests.support.compare import assert_same_rows
from tests.support.rows import make_dataset_df, make_df, collect_sorted_rows, tweet


def test_top_k_returns_each_group_in_rank_order(spark):
    df = make_df(
        spark,
        "team string, score int",
        [("a", 1), ("a", 3), ("a", 2), ("a", None), (None, 9)],
    )
    ranked_df = top_k(df, ["team"], [F.col("score").desc()], 2)
    assert collect_sorted_rows(
        ranked_df.groupBy("team").agg(collect_in_rank_order("score"))
    ) == [(None, [9]), ("a", [3, 2])]


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = Random(1).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(400, 450)),
        (900, 901),
        (901, 900),
        (950, 950),
    ]
    components = [chain, [*range(400, 450), 500], [900, 901], [950]]
    expected = [
        (vertex, min(component), len(component))
        for component in components
        for vertex in component
    ]
    assert collect_sorted_rows(
        connected_components(make_df(spark, "src int, dst int", edges))
    ) == sorted(expected)


def test_salted_join_spreads_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(8_000).selectExpr("id", "least(id, 1) AS hot")
    lookup_df = spark.range(1, 3).toDF("hot")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        joined_df = salted_join(skewed_df, lookup_df, ["hot"], spread_by="id")
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 7_999 and max(partition_sizes.values()) < 1_500


def test_page_rank_is_exact_with_sharded_hub_and_cleans_up_intermediate_files(spark):
    baskets = [([0, leaf], leaf % 3 + 1) for leaf in range(1, 30)]
    baskets += [([0, 1, 2, 3, 50, 51], 5), ([40, 41], 2), ([60], 9)]
    weights = defaultdict(Counter)
    for items, weight in baskets:
        for src, dst in permutations(items, 2):
            weights[src][dst] += weight
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(9):
        contributions = {
            vertex: score / sum(weights[vertex].values())
            for vertex, score in scores.items()
        }
        scores = {
            vertex: 0.15 / len(weights)
            + 0.85
            * sum(
                contributions[neighbour] * weight
                for neighbour, weight in neighbours.items()
            )
            for vertex, neighbours in weights.items()
        }

    scratch_root = Path(create_scratch_folder(spark, "marker").bare_path).parent
    existing_paths = set(scratch_root.iterdir())
    ranks_df = page_rank(
        make_df(spark, "items array<int>, weight bigint", baskets),
        iterations=9,
        baskets_per_shard=4,
    )
    assert_same_rows(
        ranks_df.collect(),
        [(vertex, len(weights[vertex]), score) for vertex, score in scores.items()],
    )
    assert len(set(scratch_root.iterdir()) - existing_paths) == 1


def test_pair_counts_and_frequent_itemsets_are_exact_when_long_baskets_are_distributed(
    spark, monkeypatch
):
    monkeypatch.setattr(itemsets, "LONG_BASKET", 3)
    rng = Random(2)
    tag_lists = [
        rng.choices("abcdefghijkl", k=rng.choice([0, 1, 3, 5, 14])) for _ in range(80)
    ] + [["y", "z"]] * 6
    deduplicated_lists = [sorted(set(items)) for items in tag_lists]
    counts = Counter(
        subset
        for items in deduplicated_lists
        for size in (2, 3, 4)
        for subset in combinations(items, size)
    )

    tags_df = make_df(
        spark, "tags array<string>", [(None,), *((items,) for items in tag_lists)]
    )
    baskets_df = itemsets.build_baskets(tags_df, F.col("tags"))
    expected_pairs = [
        (*subset, count) for subset, count in counts.items() if len(subset) == 2
    ]
    expected_itemsets = [
        (list(subset), count) for subset, count in counts.items() if count >= 6
    ]
    assert collect_sorted_rows(itemsets.count_pairs(baskets_df)) == sorted(
        expected_pairs
    )
    assert collect_sorted_rows(
        itemsets.find_frequent_itemsets(baskets_df, min_weight=6, max_size=4)
    ) == sorted(expected_itemsets)


def test_tweet_with_many_singleton_tags_does_not_cause_pair_explosion(spark):
    day = date(2021, 1, 7)
    singleton_tags = ", ".join(f"'x{i}'" for i in range(100_000))
    rows = [tweet(day, hashtags="'a', 'z'")] * 2 + [
        tweet(day, hashtags=f"'a', 'z', {singleton_tags}")
    ]
    tweets_df = make_dataset_df(spark, "tweets", rows)
    assert collect_sorted_rows(compute_tag_cooccurrence(tweets_df)) == [
        ("a", "z", 3, 3, 3, 1.0)
    ]
    assert collect_sorted_rows(find_frequent_tag_sets(tweets_df)) == [
        ("a, z", 2, 3, 1.0)
    ]
    assert collect_sorted_rows(
        compute_tag_pagerank(tweets_df, iterations=2).groupBy("neighbours").count()
    ) == [(100_001, 100_002)]
