"""Test the query plan properties that determine scalability on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from marginbook import Books, audits, jobs, steps
from marginbook.models.recommendations import mine_association_rules
from marginbook.operators.lookup import lookup
from marginbook.operators.ordered import fill_forward, running_totals
from marginbook.plans.ledger import post_income, post_profit
from marginbook.reports.products import most_profitable
from marginbook.storage.scratch import materialize
from tests import samples
from tests.samples import customer, export, product, sale
from tests.support import assert_rows_equal


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def _largest_task_share(df: DataFrame, required_col: str) -> float:
    sizes = [
        row[1]
        for row in df.groupBy(spark_partition_id()).agg(count(required_col)).collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("no_broadcasts")
def test_ledger_plans_avoid_forced_broadcasts_and_python_udfs(
    spark, awkward_source, plan_of
):
    books = Books(spark, awkward_source)
    income_df = post_income(books.lines, books.payments, books.rules)
    banded_df = post_profit(income_df, books.costs, books.rules)
    for ledger_df in (banded_df, books.post_leniently(books.flat_lines)):
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition|Python|Pandas", plan_of(ledger_df)
        )


def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, awkward_source, plan_of
):
    plan = plan_of(audits.document_number_collisions(spark, awkward_source))
    assert "ReadSchema: struct<year_text:string,txn_text:string>" in plan
    assert "EqualTo(year_text,2020)" in plan


def test_top_products_apply_partial_limit_before_shuffle(spark, plan_of):
    ledger_df = spark.range(1_000).selectExpr(
        "string(id) AS product_id",
        "string(id % 2) AS location",
        "date_from_unix_date(int(id)) AS sale_date",
        "double(id) AS real_gross_profit",
    )
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(most_profitable(ledger_df, 10))
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_lookup_of_totals_uses_skew_join_for_hot_key(spark, configure, plan_of):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    ids_df = spark.range(0, 100_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "IF(id % 10 = 0, id, NULL) AS key", "rand(1) AS value"
    )
    totals_df = skewed_df.groupBy("key").agg(F.sum("value").alias("total"))
    shares_df = (
        lookup(skewed_df, totals_df, ["key"])
        .groupBy("key")
        .agg(expr("sum(value / total) AS share"))
    )
    assert all(row.share == pytest.approx(1) for row in shares_df.collect())
    assert "skew=true" in plan_of(shares_df)


@pytest.mark.usefixtures("many_tasks")
def test_large_group_is_distributed_across_tasks(spark):
    df = spark.range(400_000).selectExpr(
        "1 AS key", "id", "IF(id = 0, 'x', NULL) AS header"
    )
    assert (
        _largest_task_share(fill_forward(df, ["key"], "id", ["header"]), "header")
        < 0.35
    )
    totals_df = running_totals(df, ["key"], ["id"], {"so_far": col("id")})
    assert _largest_task_share(totals_df, "so_far") < 0.35


@pytest.mark.parametrize(
    "job", [steps.line_count_by_location, steps.missing_cost_by_product]
)
def test_counts_skip_register_scan_and_document_join(
    spark, awkward_source, plan_of, job
):
    plan = plan_of(job(spark, awkward_source))
    assert "usd_register" not in plan
    assert not re.search("(Left|Right) keys.*txn_no", plan)


def test_forward_fill_builds_block_summaries_only_for_long_groups(spark, plan_of):
    short_df = spark.range(20).selectExpr(
        "id % 2 AS key", "id + key * 999999 AS place", "id AS value"
    )
    assert "Join" not in plan_of(fill_forward(short_df, ["key"], "place", ["value"]))
    long_df = spark.range(20).selectExpr(
        "7L AS key", "id * 99999 AS place", "id AS value"
    )
    materialized_df = materialize(short_df.union(long_df), "groups")
    assert "EqualTo(key,7)" in plan_of(
        fill_forward(materialized_df, ["key"], "place", ["value"])
    )


def test_ledger_forward_fills_headers_across_long_export(spark, tmp_path):
    sales = [sale(txn_no) for txn_no in range(10_000, 80_000)]
    rows = [
        *export(
            1,
            customer("C1", None),
            product("HWR/1"),
            *sales,
            product("HWR/2"),
            sale(80_000),
        ),
        *export(2, sale(90_000), customer("C2", "Acme"), sale(90_001), first=16_383),
    ]
    ledger_df = jobs.sales_ledger(
        spark, samples.write_inputs(tmp_path, report_rows=rows)
    )
    expected = [
        ("C1", "HWR/1", 70_000),
        ("C1", "HWR/2", 1),
        (None, None, 1),
        ("C2", None, 1),
    ]
    assert_rows_equal(ledger_df.groupBy("account_no", "product_id").count(), expected)


def test_association_rules_scale_linearly_with_invoice_size_and_cover_all_products(
    spark,
):
    purchases_df = spark.range(10_000).selectExpr(
        "id % 2 AS txn_no", "string(id DIV 2) AS product_id"
    )
    rule_counts_df = mine_association_rules(purchases_df).groupBy("product_id").count()
    assert_rows_equal(
        rule_counts_df.agg(count("*"), F.min("count"), F.max("count")), [(5_000, 8, 16)]
    )
