"""Market basket analysis. A basket is the set of products sold on one invoice."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from marginbook.books import Books
from marginbook.functions import measures
from marginbook.functions.cells import all_not_null
from marginbook.operators.cooccurrence import frequent_pairs, frequent_itemsets
from marginbook.operators.lookup import lookup
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.storage.scratch import materialize

# Minimum support: a frequent itemset appears in at least one in BASKETS_PER_OCCURRENCE baskets,
# and in at least MIN_OCCURRENCES baskets overall.
BASKETS_PER_OCCURRENCE = 2_000
MIN_OCCURRENCES = 5


class Baskets:
    """Market baskets built from sales lines.

    Attributes:
        members: Distinct (``basket``, ``item``) rows.
        item_counts: The number of ``baskets`` containing each ``item``.
        count: The number of baskets.
    """

    def __init__(self, lines: DataFrame, rules: Rules) -> None:
        invoice_lines = lines.filter(measures.is_invoice(rules)).filter("quantity > 0")
        members = invoice_lines.selectExpr(
            "txn_no AS basket", "product_id AS item"
        ).filter(all_not_null("item"))
        self.members = materialize(members.distinct(), "baskets")
        self.item_counts = self.members.groupBy("item").agg(count("*").alias("baskets"))
        self.count = self.members.select("basket").distinct().count()

    def common_members(self, min_count: int) -> DataFrame:
        """Filter ``members`` to items that appear in at least ``min_count`` baskets.

        Rarer items cannot belong to a frequent itemset, so they are safe to prune.
        """
        frequent_items = self.item_counts.filter(col("baskets") >= min_count).select(
            "item"
        )
        return lookup(self.members, frequent_items, ["item"], "left_semi")


def find_frequent_pairs(baskets: Baskets, min_count: int) -> DataFrame:
    """Return product pairs that appear on at least ``min_count`` invoices, with their lift."""
    pairs = frequent_pairs(baskets.common_members(min_count), min_count)
    for side in ("a", "b"):
        counts = baskets.item_counts.toDF(f"item_{side}", f"count_{side}")
        pairs = lookup(pairs, counts, [f"item_{side}"])
    lift = expr(f"double(pair_count) * {baskets.count} / (double(count_a) * count_b)")
    product_pairs = pairs.withColumnsRenamed(
        {"item_a": "product_a", "item_b": "product_b"}
    )
    return product_pairs.withColumn("lift", lift)


def find_frequent_itemsets(baskets: Baskets) -> DataFrame:
    """Return all frequent itemsets of two or more products."""
    min_count = max(MIN_OCCURRENCES, math.ceil(baskets.count / BASKETS_PER_OCCURRENCE))
    itemsets = frequent_itemsets(baskets.common_members(min_count), min_count)
    return itemsets.selectExpr(
        "items AS products", "size(items) AS set_size", "count AS basket_count"
    )


def products_bought_together(
    spark: SparkSession, source: Source, rules: Rules = STANDARD, min_count: int = 3
) -> DataFrame:
    """Find the pairs of products that appear on the same invoices, for cross-selling."""
    return find_frequent_pairs(
        Baskets(Books(spark, source, rules).flat_lines, rules), min_count
    )


def frequent_product_sets(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Find sets of two or more products that sell together often enough to bundle."""
    return find_frequent_itemsets(
        Baskets(Books(spark, source, rules).flat_lines, rules)
    )
