"""Manually maintained lookup tables for valuing sale lines: USD invoices, rates and costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    when,
)

from marginbook.functions import cells
from marginbook.functions.periods import MAX_DATE
from marginbook.operators.repeats import first_row_aggs, last_row_aggs
from marginbook.rules import USD, Rules


def register_entries(usd_register: DataFrame, rules: Rules) -> DataFrame:
    """Parse all USD register entries; unparseable values become null."""
    return usd_register.select(
        "entry_no",
        cells.parse_long("invoice_text").alias("invoice_no"),
        cells.parse_decimal("usd_text").alias("usd_amount"),
        cells.parse_loose_date("date_text").alias("usd_date"),
        cells.recode("location_code", rules.register_branch_aliases).alias(
            "usd_location"
        ),
        col("account_no").alias("usd_account_no"),
        lit(USD).alias("currency"),
        "usd_text",
        "received_at",
    )


def first_register_entries(usd_register: DataFrame, rules: Rules) -> DataFrame:
    """Return the first entry for each invoice, even if only a later entry has an amount."""
    value_columns = [
        "usd_amount",
        "usd_date",
        "usd_location",
        "usd_account_no",
        "received_at",
    ]
    return (
        register_entries(usd_register, rules)
        .groupBy("invoice_no")
        .agg(
            *first_row_aggs("entry_no", value_columns),
            lit(USD).alias("currency"),
            count("*").alias("entry_count"),
        )
    )


def cost_entries(product_costs: DataFrame) -> DataFrame:
    """Parse all cost master entries; unparseable costs become null."""
    cost = cells.parse_decimal("cost_text")
    return product_costs.select("entry_no", "product_id", cost.alias("cost"))


def latest_costs(product_costs: DataFrame) -> DataFrame:
    """Return each product's last entry, since corrections are appended. The cost may be null."""
    return (
        cost_entries(product_costs)
        .groupBy("product_id")
        .agg(
            *last_row_aggs("entry_no", ["cost"]),
            count("*").alias("entry_count"),
            count_distinct("cost").alias("distinct_costs"),
        )
    )


def typed_cost_updates(cost_updates: DataFrame) -> DataFrame:
    """Parse ``cost`` and ``valid_from`` from procurement updates; set ``problem`` if invalid."""
    parsed = cost_updates.withColumns(
        {
            "cost": cells.parse_decimal("cost_text"),
            "valid_from": cells.parse_strict_date("date_text"),
        }
    )
    reason = when(col("product_id").isNull(), "missing_product").when(
        col("cost").isNull(), "unreadable_cost"
    )
    return parsed.withColumn("problem", reason)


def confirmed_costs(cost_updates: DataFrame) -> DataFrame:
    """Return the latest valid cost update for each product, by ``update_id``."""
    valid_updates = typed_cost_updates(cost_updates).filter(col("problem").isNull())
    return valid_updates.groupBy("product_id").agg(
        *last_row_aggs("update_id", ["cost"])
    )


def _rate_entries(exchange_rates: DataFrame) -> DataFrame:
    parsed = exchange_rates.withColumns(
        {
            "rate_date": cells.parse_strict_date("date_text"),
            "rate": cells.parse_decimal("rate_text"),
        }
    )
    return parsed.withColumns(
        {
            "malformed_date": col("date_text").isNotNull() & col("rate_date").isNull(),
            "malformed_rate": col("rate_text").isNotNull() & col("rate").isNull(),
        }
    )


def malformed_rates(exchange_rates: DataFrame) -> DataFrame:
    """Return exchange rate entries whose date or rate is present but cannot be parsed."""
    entries = _rate_entries(exchange_rates).drop("rate_date", "rate")
    return entries.filter(col("malformed_date") | col("malformed_rate"))


def first_rate_entries(exchange_rates: DataFrame) -> DataFrame:
    """Deduplicate entries by date and rate, keeping the lowest ``entry_no``."""
    entries = _rate_entries(exchange_rates).filter(~col("malformed_date"))
    return entries.groupBy("rate_date", "rate").agg(F.min("entry_no").alias("entry_no"))


def listed_rates(exchange_rates: DataFrame) -> DataFrame:
    """Return distinct rates per date. A date may have several, and either column may be null."""
    return first_rate_entries(exchange_rates).drop("entry_no")


def usable_rates(exchange_rates: DataFrame) -> DataFrame:
    """Return the last positive rate entered for each date, as ``usable_rate``."""
    entries = _rate_entries(exchange_rates)
    valid_rates = entries.filter(col("rate_date").isNotNull() & (col("rate") > 0))
    return valid_rates.groupBy("rate_date").agg(
        max_by("rate", "entry_no").alias("usable_rate")
    )


def with_usable_rate(rows: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Join ``usable_rate`` on ``sale_date``; one rate per date keeps the broadcast small."""
    broadcast_rates = broadcast(daily_rates.withColumnRenamed("rate_date", "sale_date"))
    return rows.join(broadcast_rates, "sale_date", "left")


def rate_calendar(daily_rates: DataFrame) -> DataFrame:
    """Forward-fill the latest usable rate and its date to every ``day`` from the first rate on.

    Both the input and the output have at most one row per calendar day.
    """
    next_rate_date = lead("rate_date").over(Window.orderBy("rate_date"))
    valid_to = coalesce(date_sub(next_rate_date, 1), lit(MAX_DATE))
    return daily_rates.withColumn("until", valid_to).select(
        explode(sequence("rate_date", "until")).alias("day"),
        "rate_date",
        col("usable_rate").alias("carried_rate"),
    )
