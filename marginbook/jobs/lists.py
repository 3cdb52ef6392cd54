"""Jobs that prepare the manually maintained lookup tables used by the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from marginbook.books import Books
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.plans import lookups
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.storage.outputs import OutputFolder


def keep_first_per_invoice(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return the first USD register entry for each invoice, with the invoice's entry count."""
    return cast_decimals_to_double(
        Books(spark, source, rules).register.drop("received_at")
    )


def keep_last_per_product(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return the last cost master entry for each product, with counts of its entries and costs."""
    return cast_decimals_to_double(
        lookups.latest_costs(Books(spark, source, rules).product_costs)
    )


def scan_exchange_rates(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
) -> DataFrame:
    """Return each day's distinct rates, flag the usable one, and quarantine malformed entries."""
    books = Books(spark, source, rules)
    malformed = lookups.malformed_rates(books.exchange_rates)
    OutputFolder(spark, output).parquet("quarantine/malformed_rates", malformed)
    rates = lookups.listed_rates(books.exchange_rates).join(
        books.usable_rates, "rate_date", "left"
    )
    is_usable = coalesce(col("rate") == col("usable_rate"), lit(False))
    return cast_decimals_to_double(
        rates.select("rate_date", "rate", is_usable.alias("usable"))
    )
