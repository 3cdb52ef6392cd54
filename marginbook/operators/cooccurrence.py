"""Exact frequent pair and itemset counts that scale to very large baskets.

Generating all pairs in a basket takes quadratic time. However, a pair that shares at least n
baskets still shares one when each item's n - 1 largest are excluded. Large baskets are therefore
deferred: they skip pair generation and are only probed for the candidates that the other baskets
produce. This is the prefix filter of Chaudhuri, Ganti and Kaushik, "A primitive operator for
similarity joins in data cleaning", ICDE 2006.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    explode_outer,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from marginbook.operators.lookup import lookup
from marginbook.storage.scratch import materialize

# Baskets with more items than this count as large and are self-joined in tiles of about this size.
TILE_SIZE = 32

# Maximum number of deferred baskets per item. A lower limit is slower but still exact.
MAX_BASKETS_PER_ITEM = 32


def frequent_pairs(
    basket_items: DataFrame, min_count: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_count`` baskets.

    Args:
        basket_items: Distinct rows of ``basket`` and ``item``; scanned several times.
        min_count: Minimum number of shared baskets.
        tile_size: The size above which a basket counts as large. Does not affect the result.

    Returns:
        ``item_a``, ``item_b`` (the greater) and ``pair_count``.
    """
    basket_sizes = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    with_sizes = materialize(
        lookup(basket_items, basket_sizes, ["basket"], "inner"), "members"
    )
    large_basket_items = with_sizes.filter(col("size") > tile_size)
    deferred = materialize(
        _largest_baskets(large_basket_items, min(min_count - 1, MAX_BASKETS_PER_ITEM)),
        "held",
    )
    is_deferred = coalesce(array_contains("held", col("basket")), lit(False))
    candidates = _count_shared_baskets(
        lookup(with_sizes, deferred, ["item"]).filter(~is_deferred), tile_size
    )

    for side in ("a", "b"):
        renamed = deferred.toDF(*(f"{name}_{side}" for name in deferred.columns))
        candidates = lookup(candidates, renamed, [f"item_{side}"])
    # Any shared basket not yet counted is among those deferred for the item with the lower floor.
    use_a = "held_a IS NULL OR (held_b IS NOT NULL AND (floor_a IS NULL OR floor_a <= floor_b))"
    pair_columns = ["item_a", "item_b", "paired"]
    probes = (
        candidates.selectExpr(
            *pair_columns,
            f"IF({use_a}, held_a, held_b) AS held",
            f"IF({use_a}, item_b, item_a) AS item",
        )
        .filter(f"paired + coalesce(array_size(held), 0) >= {min_count:d}")
        .withColumn("basket", explode_outer("held"))
    )
    return (
        probes.join(large_basket_items, ["basket", "item"], "left")
        .groupBy(*pair_columns)
        .agg((col("paired") + F.count("size")).alias("pair_count"))
        .filter(col("pair_count") >= min_count)
        .drop("paired")
    )


def frequent_itemsets(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return all sets of two or more ``items`` in at least ``min_count`` baskets, with ``count``.

    Itemsets grow one item at a time, in ascending item frequency and only along frequent pairs.
    The baskets containing an itemset are probed for each extension, so a basket is never collected
    or expanded, and the most frequent items' baskets are probed the least. Spark's FP-growth is
    unsuitable: its trees overflow the stack on a basket with a few hundred frequent items.
    """
    basket_items = materialize(basket_items, "members")
    item_counts = basket_items.groupBy("item").count()
    pairs = frequent_pairs(basket_items, min_count)
    for side in ("a", "b"):
        pairs = lookup(
            pairs, item_counts.toDF(f"item_{side}", f"count_{side}"), [f"item_{side}"]
        )
    ordered_pairs = pairs.selectExpr(
        "IF(count_a <= count_b, item_a, item_b) AS rarer",
        "IF(count_a <= count_b, item_b, item_a) AS item",
    )
    ordered_pairs = materialize(ordered_pairs, "links")

    levels = []
    occurrences = basket_items.selectExpr("basket", "array(item) AS items")
    extensions = ordered_pairs.selectExpr("array(rarer) AS items", "item")
    while not levels or not extensions.isEmpty():
        probes = lookup(occurrences, extensions, ["items"], "inner")
        matched = probes.join(basket_items, ["basket", "item"], "left_semi")
        extended = matched.selectExpr("basket", "items || array(item) AS items")
        occurrences = materialize(extended, "holders")
        frequent = (
            occurrences.groupBy("items").count().filter(col("count") >= min_count)
        )
        levels.append(materialize(frequent, "sets"))
        extensions = materialize(
            _candidate_extensions(levels[-1], ordered_pairs), "extensions"
        )
    return reduce(DataFrame.union, levels).withColumn("items", sort_array("items"))


def _candidate_extensions(itemsets: DataFrame, ordered_pairs: DataFrame) -> DataFrame:
    """Return candidate next items; an itemset must stay frequent if one replaces its last item."""
    sibling = expr("slice(items, 1, size(items) - 1) || array(item)")
    return (
        itemsets.select("items", element_at("items", -1).alias("rarer"))
        .join(ordered_pairs, "rarer")
        .withColumn("sibling", sibling)
        .join(itemsets.selectExpr("items AS sibling"), "sibling", "left_semi")
        .select("items", "item")
    )


def _largest_baskets(large_basket_items: DataFrame, count: int) -> DataFrame:
    """Return each item's ``count`` largest baskets to defer, with the inclusive cutoff ``floor``.

    The floor is null if the item has fewer large baskets, in which case all of them are deferred.
    """
    rank_window = Window.partitionBy("item").orderBy(desc("size"), desc("basket"))
    cutoff = when(F.count("*") == count, F.min(struct("size", "basket")))
    return (
        large_basket_items.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
        .groupBy("item")
        .agg(collect_list("basket").alias("held"), cutoff.alias("floor"))
    )


def _count_shared_baskets(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Count shared baskets per item pair, self-joining large baskets' remaining items in tiles."""
    large_baskets = basket_items.filter(col("size") > tile_size).groupBy("basket")
    tile_counts = large_baskets.agg(ceil(F.count("*") / tile_size).alias("tiles"))
    tiled = lookup(basket_items, tile_counts, ["basket"]).fillna({"tiles": 1})
    replicated = tiled.selectExpr(
        "basket", "item AS item_a", "explode(sequence(0L, tiles - 1)) AS tile"
    )
    salted = tiled.selectExpr(
        "basket", "item AS item_b", "pmod(xxhash64(item), tiles) AS tile"
    )
    return (
        replicated.join(salted.hint("merge"), ["basket", "tile"])
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("paired"))
    )
