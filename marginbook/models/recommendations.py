"""Product recommendations per customer, based on association rules mined from invoices."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, row_number, sequence

from marginbook.books import Books
from marginbook.functions.cells import all_not_null
from marginbook.operators.lookup import lookup
from marginbook.operators.ordered import number_rows
from marginbook.operators.repeats import repeat_rows
from marginbook.reports.customers import customer_invoice_lines
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.storage.scratch import materialize

# Smoothing term added to each product's invoice count to dampen confidence for rare products.
PRIOR_INVOICES = 10

# Weight of a product's share of all purchases in its score, relative to rule confidence.
POPULARITY_WEIGHT = 5


@dataclass(frozen=True)
class AssociationRuleConfig:
    """Thresholds for mining association rules between products.

    Attributes:
        reach: Maximum distance between two products on a sorted invoice to count as co-occurring.
        min_invoices: Minimum number of invoices on which the pair must co-occur.
        min_confidence: Minimum share of the antecedent's invoices on which the pair must co-occur.
    """

    reach: int = 8
    min_invoices: int = 2
    min_confidence: float = 0.02


DEFAULT_RULE_CONFIG = AssociationRuleConfig()


def mine_association_rules(
    purchases: DataFrame, config: AssociationRuleConfig = DEFAULT_RULE_CONFIG
) -> DataFrame:
    """Return association rules from ``product_id`` to ``companion`` with their ``confidence``.

    All purchases are used, but co-occurrence is limited to a sliding window, because a wholesale
    order says little about any two of its products. The cost is therefore linear in the number of
    purchases, and a product has at most ``2 * reach / min_confidence`` rules.
    """
    invoice_items = materialize(
        purchases.select("txn_no", "product_id").distinct(), "members"
    )
    invoice_counts = invoice_items.groupBy("product_id").count()
    numbered = number_rows(invoice_items, invoice_items.columns, "place")
    position = col("place")
    probes = numbered.withColumn(
        "place", explode(sequence(position + 1, position + config.reach))
    )
    directed_pairs = (
        probes.join(
            numbered.withColumnRenamed("product_id", "other"), ["txn_no", "place"]
        )
        .groupBy(col("product_id").alias("one"), "other")
        .agg(F.count("*").alias("pair_count"))
        .filter(col("pair_count") >= config.min_invoices)
        .selectExpr(
            "stack(2, one, other, other, one) AS (product_id, companion)", "pair_count"
        )
    )
    confidence = col("pair_count") / (col("count") + PRIOR_INVOICES)
    return (
        lookup(directed_pairs, invoice_counts, ["product_id"])
        .select("product_id", "companion", confidence.alias("confidence"))
        .filter(col("confidence") >= config.min_confidence)
    )


def recommend(
    purchases: DataFrame,
    count: int,
    config: AssociationRuleConfig = DEFAULT_RULE_CONFIG,
) -> DataFrame:
    """Return the top ``count`` products that each account has not bought, with ``rank_no``.

    A product's score is its popularity plus the confidence of every rule that leads to it from the
    account's purchases. No cross join with the catalogue is needed: products without a rule rank
    by popularity alone, so for an account that has bought n products, adding the top ``count`` + n
    best sellers as candidates gives the exact result.
    """
    keys = ["account_no", "product_id"]
    account_products = materialize(purchases.select(*keys).distinct(), "owned")
    buyer_counts = account_products.groupBy("product_id").agg(
        F.count("*").alias("buyers")
    )
    product_ranks = number_rows(buyer_counts, [desc("buyers"), "product_id"], "place")

    rule_candidates = lookup(
        account_products,
        mine_association_rules(purchases, config),
        ["product_id"],
        "inner",
    ).selectExpr("account_no", "companion AS product_id", "confidence")
    candidate_ranks = repeat_rows(
        account_products.groupBy("account_no").count(), col("count") + count, "place"
    )
    popular_candidates = lookup(
        candidate_ranks, product_ranks, ["place"], "inner"
    ).select(*keys, lit(0.0))
    candidates = (
        rule_candidates.union(popular_candidates)
        .groupBy(*keys)
        .agg(F.sum("confidence").alias("evidence"))
        .join(account_products, keys, "left_anti")
    )
    popularity = (
        POPULARITY_WEIGHT * col("buyers") / product_ranks.agg(F.sum("buyers")).scalar()
    )
    rank_window = Window.partitionBy("account_no").orderBy(desc("score"), "place")
    return (
        lookup(candidates, product_ranks, ["product_id"])
        .withColumn("score", F.round("evidence", 9) + popularity)
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= count)
        .select("account_no", "rank_no", "product_id")
    )


def product_recommendations(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    since: date | None = None,
    count: int = 10,
    reach: int = DEFAULT_RULE_CONFIG.reach,
    min_invoices: int = DEFAULT_RULE_CONFIG.min_invoices,
    min_confidence: float = DEFAULT_RULE_CONFIG.min_confidence,
) -> DataFrame:
    """Recommend new products to each customer, and flag those that they later bought.

    Only purchases before ``since``, by default the first of July, are used for training.
    """
    is_holdout = col("sale_date") >= (since or date(rules.year, 7, 1))
    sales = customer_invoice_lines(
        Books(spark, source, rules).flat_lines, rules
    ).filter("quantity > 0")
    keys = ["account_no", "product_id"]
    purchases = sales.filter(all_not_null("product_id")).select(
        "txn_no", *keys, is_holdout.alias("later")
    )
    purchases = materialize(purchases.distinct(), "bought")
    outcomes = (
        purchases.filter("later")
        .select(*keys, col("later").alias("bought_later"))
        .distinct()
    )
    config = AssociationRuleConfig(reach, min_invoices, min_confidence)
    recommendations = recommend(purchases.filter("NOT later"), count, config)
    return lookup(recommendations, outcomes, keys).fillna(False)
