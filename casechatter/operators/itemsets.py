"""Co-occurrence counting and frequent itemset mining over baskets.

A basket table has ``items``, a sorted array of distinct values, and ``weight``, the number of input
rows with exactly those items. Combinations are generated within each basket, never by a self-join on
the item, so the cost of a popular item is linear in its row count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casechatter.storage.scratch import materialize

# Baskets with more items than this are split across tasks before combinations are generated.
LONG_BASKET = 256


def build_baskets(rows: DataFrame, items: Column) -> DataFrame:
    """Build the non-empty baskets of ``rows``, merging duplicates and materializing the result for reuse."""
    baskets = rows.groupBy(F.sort_array(F.array_distinct(items)).alias("items")).agg(
        F.count("*").alias("weight")
    )
    # Filter after materializing; otherwise predicate pushdown would evaluate the items expression twice.
    return materialize(baskets).filter(F.size("items") > 0)


def count_items(baskets: DataFrame) -> DataFrame:
    """Return each ``item`` with the total ``weight`` of the baskets that contain it."""
    return (
        baskets.select(F.explode("items").alias("item"), "weight")
        .groupBy("item")
        .agg(_total_weight())
    )


def prune_long_baskets(baskets: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Restrict each long basket to the ``item`` values in ``frequent_items``.

    Frequent itemsets never contain an infrequent item, so none are lost, and a basket with thousands of
    one-off items generates no pairs. Short baskets are left as is because they are not worth the shuffle.
    """
    is_long = F.size("items") > LONG_BASKET
    long_baskets = baskets.filter(is_long).withColumn(
        "basket", F.sha2(F.to_json("items"), 256)
    )
    retained_items = long_baskets.select(
        "basket", "weight", F.explode("items").alias("item")
    ).join(frequent_items, "item", "semi")
    pruned_df = retained_items.groupBy("basket", "weight").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return baskets.filter(~is_long).unionByName(pruned_df.drop("basket"))


def count_pairs(baskets: DataFrame) -> DataFrame:
    """Return each pair ``item_1`` < ``item_2`` with the total ``weight`` of the baskets that contain both."""
    pairs = _explode_first_item(baskets).select(
        "item_1", F.explode("items").alias("item_2"), "weight"
    )
    return pairs.groupBy("item_1", "item_2").agg(_total_weight())


def find_frequent_itemsets(
    baskets: DataFrame, min_weight: int, max_size: int
) -> DataFrame:
    """Return a basket table of all itemsets of 2 to ``max_size`` items with support of at least ``min_weight``.

    Uses level-wise Apriori search: an itemset is extended only if it is frequent, and only by an item
    that forms a frequent pair with its last item. Spark's FP-growth has no itemset size limit and
    would enumerate all 2^n subsets of a long basket that is repeated a few times.
    """
    frequent_df = materialize(
        count_items(baskets).filter(F.col("weight") >= min_weight)
    )
    initial_prefixes = _explode_first_item(prune_long_baskets(baskets, frequent_df))
    prefixes = initial_prefixes.join(
        frequent_df.select(F.col("item").alias("item_1")), "item_1", "semi"
    )
    frequent_suffixes = frequent_df.select("item")
    itemset_dfs = []
    for size in range(2, max_size + 1):
        item_columns = [f"item_{position}" for position in range(1, size + 1)]
        suffix_columns = item_columns[-len(frequent_suffixes.columns) :]
        candidates = _extend_prefixes(prefixes, item_columns[-1]).join(
            frequent_suffixes.toDF(*suffix_columns), suffix_columns, "semi"
        )
        frequent_df = materialize(
            candidates.groupBy(*item_columns)
            .agg(_total_weight())
            .filter(F.col("weight") >= min_weight)
        )
        itemset_dfs.append(
            frequent_df.select(F.array(*item_columns).alias("items"), "weight")
        )
        prefixes = candidates.join(frequent_df, item_columns, "semi")
        if size == 2:
            frequent_suffixes = frequent_df.select(*item_columns)
    return reduce(DataFrame.unionByName, itemset_dfs)


def _explode_first_item(baskets: DataFrame) -> DataFrame:
    """Return one row per basket and item (``item_1``), with the items that follow it in ``items``."""
    is_long = F.size("items") > LONG_BASKET
    num_partitions = baskets.sparkSession.sparkContext.defaultParallelism
    long_basket_slices = (
        baskets.filter(is_long)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.size("items"), F.lit(LONG_BASKET))),
        )
        .select(F.slice("items", "start", F.size("items")).alias("items"), "weight")
        .repartition(num_partitions, "items")
    )
    rows = baskets.filter(~is_long).unionByName(long_basket_slices)
    return _extend_prefixes(rows, "item_1", among=F.slice("items", 1, LONG_BASKET))


def _extend_prefixes(
    prefixes: DataFrame, name: str, among: Column | str = "items"
) -> DataFrame:
    exploded_df = prefixes.select("*", F.posexplode(among).alias("position", name))
    return exploded_df.withColumn(
        "items", F.slice("items", F.col("position") + 2, F.size("items"))
    ).drop("position")


def _total_weight() -> Column:
    return F.sum("weight").alias("weight")
