"""Duplicate customer account detection, based on the names in report headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct

from marginbook.books import Books
from marginbook.functions import bands, cells
from marginbook.functions.cells import all_not_null
from marginbook.operators.components import connected_components
from marginbook.operators.lookup import lookup
from marginbook.operators.near_matches import one_edit_pairs
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.storage.scratch import materialize


def extract_account_names(report_rows: DataFrame, rules: Rules) -> DataFrame:
    """Extract distinct pairs of ``account_no`` and normalised ``name`` from customer headers."""
    headers = report_rows.filter(bands.is_customer_header(rules)).select(
        col("period_text").alias("account_no"),
        cells.normalise_name("date_text").alias("name"),
    )
    return headers.filter(all_not_null("account_no")).distinct()


def find_similar_names(names: DataFrame) -> DataFrame:
    """Return name pairs at edit distance 1, with the number of accounts for each name."""
    name_counts = (
        names.filter(all_not_null("name")).groupBy(col("name").alias("text")).count()
    )
    name_counts = materialize(name_counts, "names")
    pairs = one_edit_pairs(name_counts.select("text")).toDF("name_a", "name_b")
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            name_counts.toDF(f"name_{side}", f"accounts_{side}"),
            [f"name_{side}"],
        )
    return pairs


def group_linked_accounts(names: DataFrame) -> DataFrame:
    """Group accounts into connected components, linked transitively by shared names.

    Each account is linked only to the lowest account number for each of its names, so a very
    common name produces a star graph rather than a quadratic number of edges.
    """
    names = materialize(names, "names")
    min_accounts = (
        names.filter(all_not_null("name"))
        .groupBy("name")
        .agg(F.min("account_no").alias("b"))
    )
    edges = lookup(names, min_accounts, ["name"], "inner").selectExpr(
        "account_no AS a", "b"
    )
    components = connected_components(edges).withColumnRenamed("node", "account_no")
    labelled_names = lookup(names, components, ["account_no"])
    members = materialize(
        labelled_names.withColumn("component", coalesce("component", "account_no")),
        "members",
    )
    group_stats = members.groupBy("component").agg(
        F.min("account_no").alias("group_account"),
        count_distinct("account_no").alias("group_size"),
        count_distinct("name").alias("name_count"),
    )
    accounts = members.select("account_no", "component").distinct()
    return lookup(accounts, group_stats, ["component"]).drop("component")


def similar_customer_names(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Find customer names at edit distance 1, which may indicate duplicate accounts."""
    return find_similar_names(
        extract_account_names(Books(spark, source, rules).report_rows, rules)
    )


def linked_customer_accounts(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Group accounts that belong to the same customer, using shared names and name changes."""
    return group_linked_accounts(
        extract_account_names(Books(spark, source, rules).report_rows, rules)
    )
