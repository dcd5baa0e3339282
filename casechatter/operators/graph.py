"""Algorithms on undirected graphs, represented as edge lists or as baskets whose items form a clique."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casechatter.operators.itemsets import count_pairs
from casechatter.operators.joins import salted_join
from casechatter.storage.scratch import RollingCheckpoint, materialize, materialized

# An item that appears in more baskets than this is sharded across several join keys to limit skew.
BASKETS_PER_SHARD = 100_000
_CHECKPOINT_INTERVAL = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` of the ``src``, ``dst`` edges with its ``component`` and ``component_size``.

    A component is identified by its smallest vertex, and vertices may have any orderable type. The
    graph is contracted until no edges remain: in each iteration, every vertex merges into the neighbour
    with the smallest hash (randomised contraction, after Boegeholz, Brand and Todor, 2020). An iteration
    removes a constant fraction of the vertices on average, so even a long chain needs only a logarithmic
    number of iterations, each smaller than the last.
    """
    with ExitStack() as stack, RollingCheckpoint() as checkpoint:
        leader_mappings: list[DataFrame] = []
        remaining_edges = checkpoint.store(edges.select("src", "dst"))
        while True:
            leader_mappings.append(
                stack.enter_context(
                    materialized(
                        _select_leaders(remaining_edges, seed=len(leader_mappings))
                    )
                )
            )
            remaining_edges = checkpoint.store(
                _contract_edges(remaining_edges, leader_mappings[-1])
            )
            if remaining_edges.isEmpty():
                break

        labels = leader_mappings.pop()
        while leader_mappings:
            joined_df = salted_join(
                leader_mappings.pop(),
                labels.toDF("leader", "final_leader"),
                ["leader"],
                "vertex",
                "left",
            )
            labels = checkpoint.store(
                joined_df.select(
                    "vertex", F.coalesce("final_leader", "leader").alias("leader")
                )
            )
        component_aggs = [
            F.min("vertex").alias("component"),
            F.count("*").alias("component_size"),
        ]
        components = stack.enter_context(
            materialized(labels.groupBy("leader").agg(*component_aggs))
        )
        return materialize(
            salted_join(labels, components, ["leader"], "vertex").drop("leader")
        )


def page_rank(
    baskets: DataFrame,
    iterations: int,
    damping: float = 0.85,
    baskets_per_shard: int = BASKETS_PER_SHARD,
) -> DataFrame:
    """Return the ``neighbours`` count and PageRank ``score`` of each ``item`` that shares a basket (see ``itemsets``).

    The edge weight between two items is the total weight of their common baskets. Scores start uniform and sum to 1.
    Iterations do not generate item pairs: from each of its baskets, an item receives the sum of all contributions
    minus its own. The rows of a high-degree item are sharded, and its score is replicated to each shard.
    """
    multi_item_baskets = baskets.filter(F.size("items") > 1).withColumn(
        "basket", F.monotonically_increasing_id()
    )
    exploded_df = multi_item_baskets.select(
        "basket",
        "weight",
        (F.size("items") - 1).alias("others"),
        F.explode("items").alias("item"),
    )
    degree_aggs = [
        F.count("*").alias("baskets"),
        F.sum(F.col("weight") * F.col("others")).alias("total_weight"),
    ]
    shard_count = F.ceil(F.col("baskets") / baskets_per_shard).cast("int")
    with RollingCheckpoint() as basket_checkpoint, RollingCheckpoint() as item_checkpoint:
        basket_items = basket_checkpoint.store(exploded_df)
        items = item_checkpoint.store(basket_items.groupBy("item").agg(*degree_aggs))
        item_count = max(items.count(), 1)
        shard_columns = {
            "shard": F.pmod(F.hash("basket"), shard_count),
            "is_one_off": F.col("baskets") == 1,
        }
        sharded_df = salted_join(
            basket_items, items, ["item"], spread_by="basket"
        ).withColumns(shard_columns)
        basket_items = basket_checkpoint.store(
            sharded_df.drop("baskets", "total_weight")
        )

        exploded_shard = F.explode(F.sequence(F.lit(0), shard_count - 1)).alias("shard")
        incoming_score = F.col("weight") * (
            F.sum("part").over(Window.partitionBy("basket")) - F.col("part")
        )
        score = ((1 - damping) / item_count + damping * F.sum("received")).alias(
            "score"
        )
        scores = items.withColumn("score", F.lit(1 / item_count))
        for iteration in range(iterations):
            if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
                scores = item_checkpoint.store(scores)
            contributions = scores.select(
                "item",
                (F.col("score") / F.col("total_weight")).alias("part"),
                exploded_shard,
            )
            incoming_df = basket_items.join(
                contributions, ["item", "shard"]
            ).withColumn("received", incoming_score)
            scores = incoming_df.groupBy("item").agg(*degree_aggs, score)
        return materialize(
            _count_neighbours(basket_items).join(scores.select("item", "score"), "item")
        )


def _count_neighbours(basket_items: DataFrame) -> DataFrame:
    """Count the distinct neighbours of each item.

    A pair can only repeat if both items appear in several baskets, so only those pairs are generated and deduplicated.
    """
    is_one_off = F.col("is_one_off")
    one_off_count = F.count_if(is_one_off).over(Window.partitionBy("basket"))
    direct_counts = basket_items.select(
        "item",
        F.when(is_one_off, F.col("others"))
        .otherwise(one_off_count)
        .alias("neighbours"),
    )
    items = F.sort_array(F.collect_list("item")).alias("items")
    recurring_item_baskets = (
        basket_items.filter(~is_one_off)
        .groupBy("basket", "weight")
        .agg(items)
        .drop("basket")
    )
    pair_endpoints = count_pairs(recurring_item_baskets).select(
        F.explode(F.array("item_1", "item_2")), F.lit(1)
    )
    return (
        direct_counts.union(pair_endpoints)
        .groupBy("item")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``vertex`` to its ``leader``, the vertex with the smallest hash among itself and its neighbours."""

    def build_sort_key(vertex_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), vertex_col).alias("hash"),
            F.col(vertex_col).alias("vertex"),
        )

    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    symmetric_edges = edges.select(
        F.inline(F.array(F.struct("src", "dst"), reversed_edge))
    )
    min_hash_vertex = F.min(
        F.least(build_sort_key("src"), build_sort_key("dst"))
    ).getField("vertex")
    return symmetric_edges.groupBy(F.col("src").alias("vertex")).agg(
        min_hash_vertex.alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    mapped_edges = salted_join(
        edges, leaders.toDF("src", "a"), ["src"], spread_by="dst"
    )
    mapped_edges = salted_join(
        mapped_edges, leaders.toDF("dst", "b"), ["dst"], spread_by="src"
    )
    cross_edges = mapped_edges.filter(F.col("a") != F.col("b"))
    return cross_edges.select(
        F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")
    ).distinct()
