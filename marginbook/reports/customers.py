"""Customer reports: ABC classification, profiles, cohort retention and statements.

The cash account covers all walk-in sales and can heavily skew the data, so no step here sorts or
collects an entire account in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
)

from marginbook.books import Books
from marginbook.functions import measures, periods
from marginbook.functions.aggregates import (
    most_frequent,
    order_by_amount_desc,
    total,
    sum_where,
)
from marginbook.functions.cells import all_not_null
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.operators.lookup import lookup
from marginbook.operators.ordered import running_totals
from marginbook.rules import HALF_CENT, STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.storage.outputs import OutputFolder
from marginbook.storage.scratch import materialize

# A customer is in class A or B if higher-ranked customers hold less than this share of all income.
CLASS_A_SHARE = 0.8
CLASS_B_SHARE = 0.95


def customer_invoice_lines(lines: DataFrame, rules: Rules) -> DataFrame:
    """Filter to invoice lines with a non-null account number and sale date."""
    return lines.filter(measures.is_invoice(rules)).filter(
        all_not_null("account_no", "sale_date")
    )


def abc_classes(ledger: DataFrame) -> DataFrame:
    """Rank accounts with positive income and add their cumulative share and ABC class."""
    income = col("income")
    accounts = (
        ledger.filter(all_not_null("account_no"))
        .groupBy("account_no")
        .agg(total("line_income").alias("income"))
        .filter(income > HALF_CENT)
    )
    ranked = running_totals(
        accounts,
        keys=[],
        order=order_by_amount_desc("income", "account_no"),
        running={"rank_no": lit(1), "income_so_far": income},
        overall={"all_income": income},
    )
    prior_share = (col("income_so_far") - income) / col("all_income")
    abc_class = when(prior_share < CLASS_A_SHARE, "A").when(
        prior_share < CLASS_B_SHARE, "B"
    )
    return ranked.select(
        "account_no",
        "income",
        "rank_no",
        (col("income_so_far") / col("all_income")).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def profiles(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Compute recency, invoice and product counts, income, USD share and main branch per account.

    Grouping sets count an account's lines by invoice, by product and by branch in a single pass.
    In each grouping set, the columns of the other two dimensions are null.
    """
    dimensions = [["txn_no", "currency"], ["product_id"], ["location"]]
    columns = [name for dim in dimensions for name in dim]
    subtotals = (
        customer_invoice_lines(ledger, rules)
        .groupingSets(
            [["account_no", *dim] for dim in dimensions], "account_no", *columns
        )
        .agg(
            count("*").alias("lines"),
            F.sum("line_income").alias("income"),
            F.max("sale_date").alias("last_date"),
        )
    )
    accounts = subtotals.groupBy("account_no").agg(
        F.max("last_date").alias("last_date"),
        count("txn_no").alias("invoice_count"),
        sum_where(col("txn_no").isNotNull(), "income").alias("income"),
        (count_if(measures.is_usd()) / count("txn_no")).alias("usd_share"),
        count("product_id").alias("product_count"),
        most_frequent("location", "lines").alias("home_location"),
    )
    accounts = materialize(accounts, "accounts")
    latest_date = accounts.agg(F.max("last_date")).scalar()
    with_recency = accounts.withColumn("last_date", datediff(latest_date, "last_date"))
    return with_recency.withColumnRenamed("last_date", "recency_days")


def cohorts(lines: DataFrame, rules: Rules) -> DataFrame:
    """Count active accounts and invoices by cohort (first invoice month) and months elapsed."""
    month = periods.month_start().alias("month")
    invoices = materialize(
        customer_invoice_lines(lines, rules)
        .select("account_no", "txn_no", month)
        .distinct(),
        "visits",
    )
    first_months = invoices.groupBy("account_no").agg(F.min("month").alias("start"))
    activity = (
        lookup(invoices, first_months, ["account_no"])
        .groupBy(
            periods.month_label("start").alias("cohort_month"),
            (periods.month_index("month") - periods.month_index("start")).alias(
                "months_since"
            ),
        )
        .agg(
            count_distinct("account_no").alias("active_customers"),
            count_distinct("txn_no").alias("invoice_count"),
        )
    )
    # All customers are active in their first month, so the maximum is the cohort size.
    # Each window partition has only one row per month.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    with_size = activity.withColumn("cohort_size", cohort_size)
    return with_size.withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )


def statements(lines: DataFrame) -> DataFrame:
    """Number each account's documents by date, with an exact running total in local currency."""
    entries = (
        lines.filter(all_not_null("account_no", "sale_date"))
        .groupBy("account_no", "sale_date", "txn_no")
        .agg(
            total("sales_amount").alias("billed"),
            total("sales_returns").alias("credited"),
        )
    )
    balances = running_totals(
        entries,
        keys=["account_no"],
        order=["sale_date", "txn_no"],
        running={"entry_no": lit(1), "running_total": col("billed") - col("credited")},
        previous={"previous_date": col("sale_date")},
    )
    value_columns = ["entry_no", "billed", "credited", "running_total"]
    gap_days = datediff("sale_date", "previous_date").alias("days_since_previous")
    return cast_decimals_to_double(
        balances.select("account_no", "sale_date", "txn_no", *value_columns, gap_days)
    )


def customer_abc_classes(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Classify customers as A, B or C by the cumulative income share of higher-ranked customers."""
    return abc_classes(Books(spark, source, rules).income_ledger)


def customer_profiles(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Report each customer's recency, frequency, monetary value, main branch and currency mix."""
    return profiles(Books(spark, source, rules).income_ledger, rules)


def customer_cohorts(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Report customer retention by monthly cohort."""
    return cohorts(Books(spark, source, rules).flat_lines, rules)


def customer_statements(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
) -> DataFrame:
    """Write all customer statements to Parquet, sorted by account and entry number."""
    entries = statements(Books(spark, source, rules).lines).orderBy(
        "account_no", "entry_no"
    )
    return OutputFolder(spark, output).parquet("customer_statements", entries)
