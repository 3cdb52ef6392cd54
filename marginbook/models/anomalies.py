"""Invoice anomaly detection.

Each invoice has six signals, which are zero for typical values and grow with the deviation. A
signal's surprisal is the negative log of its empirical tail probability: the fraction of invoices
with a value at least as large. The anomaly score is the sum of the surprisals, so the signals need
no common scale or assumed distribution. See Li et al., "ECOD: unsupervised outlier detection using
empirical cumulative distribution functions", IEEE TKDE 2022.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from marginbook.audits.documents import match_returns_to_invoices
from marginbook.books import Books
from marginbook.functions import measures
from marginbook.functions.aggregates import total
from marginbook.functions.cells import all_not_null
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.operators.lookup import lookup
from marginbook.operators.ordered import number_rows
from marginbook.plans.lookups import with_usable_rate
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.storage.scratch import materialize

# Each signal is a SQL aggregate over an invoice's lines, and is null if it cannot be computed.
SIGNALS = {
    # Largest deviation of a line from its product's median USD price, in either direction.
    "price": "max(abs(ln(unit_price / usual_price)))",
    # Deviation of product income from the expected income at each category's median markup.
    "margin": """abs(ln(try_divide(
        sum(line_income) FILTER (WHERE cost > 0 AND unit_price > 0),
        sum(cost * quantity * usual_markup) FILTER (WHERE cost > 0 AND unit_price > 0))))""",
    # Largest deviation of a line above its product's median quantity.
    "quantity": "greatest(max(ln(abs(quantity) / usual_quantity)), 0)",
    # Deviation of a USD invoice's implied exchange rate from that day's listed rate.
    "implied_rate": "max(abs(ln(implied_rate / usable_rate)))",
    # How rarely the salesperson sells at this branch relative to their primary branch.
    "salesperson": "max(ln(home_lines / branch_lines))",
    # Fraction of the sales amount returned, on the invoice itself or on later credit notes.
    "returns": """abs(try_divide(
        coalesce(sum(sales_returns), 0) + coalesce(max(credited), 0), sum(sales_amount)))""",
}

_INVOICE_COLUMNS = ("txn_no", "invoice_date", "account_no", "currency", "income")


def compute_invoice_signals(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute ``SIGNALS`` for each invoice from costed invoice lines and matched returns."""
    product_medians = lines.groupBy("product_id").agg(
        percentile_approx("unit_price", 0.5, 1000).alias("usual_price"),
        percentile_approx(F.abs("quantity"), 0.5, 1000).alias("usual_quantity"),
    )
    markup = when(col("cost") > 0, try_divide("unit_price", "cost"))
    category_markups = lines.groupBy("category").agg(
        percentile_approx(markup, 0.5, 1000).alias("usual_markup")
    )
    branch_counts = lines.groupBy("salesperson", "location").agg(
        count("*").alias("branch_lines")
    )
    max_counts = branch_counts.groupBy("salesperson").agg(
        F.max("branch_lines").alias("home_lines")
    )
    credits = returns.groupBy(col("invoice_no").alias("txn_no")).agg(
        F.sum("returned_amount").alias("credited")
    )
    for lookup_table, join_keys in (
        (product_medians.filter(all_not_null("product_id")), ["product_id"]),
        (category_markups, ["category"]),
        (
            lookup(branch_counts, max_counts, ["salesperson"]).dropna(),
            ["salesperson", "location"],
        ),
        (credits, ["txn_no"]),
    ):
        lines = lookup(lines, lookup_table, join_keys)
    return lines.groupBy("txn_no", "currency").agg(
        F.min("sale_date").alias("invoice_date"),
        F.min("account_no").alias("account_no"),
        total("line_income").alias("income"),
        *(expr(sql).alias(name) for name, sql in SIGNALS.items()),
    )


def rank_by_anomaly_score(invoices: DataFrame) -> DataFrame:
    """Rank invoices by total surprisal and report the top contributing signal for each."""
    # Log-scale buckets of 2% cover the whole double range in tens of thousands of values.
    bucket = floor(log1p(col("size") * 100) * 50)
    signals = invoices.unpivot(list(_INVOICE_COLUMNS), list(SIGNALS), "signal", "size")
    bucketed = signals.withColumn("grade", coalesce(bucket, lit(0)))
    signal_window = Window.partitionBy("signal")
    tail_count = F.sum("count").over(signal_window.orderBy(desc("grade")))
    surprisal = log(F.sum("count").over(signal_window) / tail_count)
    surprisals = (
        bucketed.groupBy("signal", "grade").count().withColumn("surprise", surprisal)
    )

    top_signal = F.max(when(col("surprise") > 0, struct("surprise", "signal")))
    scored = (
        bucketed.join(broadcast(surprisals), ["signal", "grade"])
        .groupBy(*_INVOICE_COLUMNS)
        .agg(
            F.round(F.sum("surprise"), 6).alias("score"),
            top_signal["signal"].alias("main_reason"),
            *(
                expr(
                    f"max(surprise) FILTER (WHERE signal = '{name}') AS {name}_surprise"
                )
                for name in SIGNALS
            ),
        )
    )
    ranked = number_rows(scored, [desc("score"), "txn_no"], "rank_no")
    return ranked.select("rank_no", *scored.columns)


def unusual_invoice_ranking(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Rank all invoices for review by their price, margin, quantity, rate, seller and returns."""
    books = Books(spark, source, rules)
    invoice_ledger = books.profit_ledger.filter(measures.is_invoice(rules))
    is_priced = expr("line_income > 0 AND quantity > 0")
    lines = cast_decimals_to_double(
        with_usable_rate(invoice_ledger, books.usable_rates)
    ).withColumns(
        {
            "category": measures.product_category(),
            "unit_price": when(is_priced, expr("line_income / quantity")),
            "implied_rate": measures.implied_rate(rules),
        }
    )
    lines = materialize(lines, "invoice-lines")
    invoices = compute_invoice_signals(
        lines, match_returns_to_invoices(books.stored_lines, rules)
    )
    return rank_by_anomaly_score(materialize(invoices, "signals"))
