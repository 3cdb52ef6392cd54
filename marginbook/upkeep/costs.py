"""Apply procurement's confirmed costs to the cost master, cost history and stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    row_number,
    when,
)

from marginbook.books import Books
from marginbook.functions import measures, periods
from marginbook.functions.aggregates import total
from marginbook.functions.cells import DECIMAL_TYPE, all_not_null
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.operators.lookup import lookup
from marginbook.operators.repeats import last_row_aggs
from marginbook.operators.slices import split_by_range
from marginbook.plans import schemas
from marginbook.plans.ledger import with_profit
from marginbook.plans.lookups import confirmed_costs, latest_costs, typed_cost_updates
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.storage.outputs import OutputFolder
from marginbook.storage.table import StoredTable, hash_partition
from marginbook.upkeep.documents import merge_documents

COST_MASTER = f"product_id string, entry_no bigint, old_cost {DECIMAL_TYPE}, cost {DECIMAL_TYPE}, update_id bigint"

# Ledger schema plus each line's original cost and profit at period close.
RESTATED_LEDGER = f"{schemas.LEDGER}, closed_cost double, closed_profit double"


def merge_costs(master: StoredTable, costs: DataFrame) -> None:
    """Upsert listed costs (``entry_no``, ``old_cost``) or confirmed costs (``update_id``, ``cost``).

    Each product keeps the values from its highest ``entry_no`` and highest ``update_id``, so the
    merge is idempotent and independent of ordering and batching.
    """

    def get_latest_per_product(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("product_id")
            .agg(
                *last_row_aggs("entry_no", ["old_cost"]),
                *last_row_aggs("update_id", ["cost"]),
            )
            .withColumn("cost", coalesce("cost", "old_cost"))
        )

    master.accumulate(costs, get_latest_per_product)


def cost_periods(product_costs: DataFrame, cost_updates: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 cost history over ``[valid_from, valid_to)`` intervals.

    The master cost is the initial version and has no start date. Updates are first deduplicated to
    one per product and day, which bounds each window partition by the number of calendar days.
    """
    initial_costs = latest_costs(product_costs).select("product_id", "cost").dropna()
    daily_updates = (
        typed_cost_updates(cost_updates)
        .filter("problem IS NULL AND valid_from IS NOT NULL")
        .groupBy("product_id", "valid_from")
        .agg(max_by("cost", "update_id").alias("cost"))
    )
    product_window = Window.partitionBy("product_id").orderBy(
        asc_nulls_first("valid_from")
    )
    return (
        daily_updates.unionByName(initial_costs, allowMissingColumns=True)
        .withColumn("cost_before", lag("cost").over(product_window))
        .filter("cost IS DISTINCT FROM cost_before")
        .select(
            "product_id",
            row_number().over(product_window).alias("version_no"),
            "cost",
            "valid_from",
            lead("valid_from").over(product_window).alias("valid_to"),
        )
    )


def restate_costs(ledger: StoredTable, costs: DataFrame, rules: Rules) -> None:
    """Update stored ledger lines with their product's ``cost`` and recalculate profit.

    Labour and products missing from ``costs`` use the cost at period close. Only month partitions
    with a changed cost are rewritten, so a rerun is a no-op.
    """
    goods_costs = cast_decimals_to_double(costs).filter(~measures.is_labour(rules))
    new_costs = goods_costs.selectExpr("product_id", "cost AS new_cost")
    target_cost = coalesce("new_cost", "closed_cost")
    joined = lookup(ledger.read(), new_costs, ["product_id"])
    if changed_months := ledger.partitions_of(
        joined.filter(~target_cost.eqNullSafe(col("cost")))
    ):
        restated = lookup(
            ledger.read(changed_months), new_costs, ["product_id"]
        ).withColumn("cost", target_cost)
        ledger.replace(with_profit(restated, rules), changed_months)


def cost_master_upsert(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
    loads: int = 2,
) -> DataFrame:
    """Upsert confirmed costs into the stored cost master and return each product's outcome.

    Updates with no product ID or no parseable cost are quarantined.
    """
    books = Books(spark, source, rules)
    folder = OutputFolder(spark, output)
    rejected = typed_cost_updates(books.cost_updates).filter("problem IS NOT NULL")
    folder.parquet(
        "quarantine/rejected_updates", rejected.drop("cost", "valid_from").distinct()
    )

    master = folder.table("cost_master", COST_MASTER, hash_partition("product_id"))
    listed_costs = latest_costs(books.product_costs).filter(all_not_null("product_id"))
    merge_costs(
        master, listed_costs.selectExpr("product_id", "entry_no", "cost AS old_cost")
    )
    for updates in split_by_range(books.cost_updates, "update_id", loads):
        merge_costs(master, confirmed_costs(updates))

    outcome = (
        when(col("entry_no").isNull(), "inserted")
        .when(col("cost").eqNullSafe(col("old_cost")), "unchanged")
        .otherwise("updated")
    )
    return cast_decimals_to_double(
        master.read().withColumn("outcome", outcome).drop("entry_no")
    )


def cost_history(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
) -> DataFrame:
    """Write each product's cost history as contiguous periods, including backdated updates."""
    books = Books(spark, source, rules)
    history = cast_decimals_to_double(
        cost_periods(books.product_costs, books.cost_updates)
    )
    return OutputFolder(spark, output).parquet("cost_history", history)


def ledger_cost_restatement(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
) -> DataFrame:
    """Restate the stored ledger at confirmed costs and return the profit impact per product.

    Documents are first stored at master costs. Later runs against the same folder upsert only
    documents that are new or whose values have changed with the inputs.
    """
    books = Books(spark, source, rules)
    folder = OutputFolder(spark, output)
    ledger = folder.table("restated_ledger", RESTATED_LEDGER, periods.partition_month())
    closed_exprs = ["cost AS closed_cost", "real_gross_profit AS closed_profit"]
    closed_ledger = books.ledger.selectExpr("*", *closed_exprs)
    restated_cols = ["cost", "real_gross_profit"]
    merge_documents(ledger, closed_ledger, books.named_lines, ignoring=restated_cols)
    restate_costs(ledger, confirmed_costs(books.cost_updates), rules)
    return (
        ledger.read()
        .filter("cost IS DISTINCT FROM closed_cost")
        .withColumnsRenamed({"closed_cost": "old_cost", "cost": "new_cost"})
        .groupBy("product_id", "old_cost", "new_cost")
        .agg(
            count("*").alias("line_count"),
            total("closed_profit").alias("old_profit"),
            total("real_gross_profit").alias("new_profit"),
        )
    )
