"""Test sketches against exact results and evaluate models on held-out data."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, date_format

from marginbook import STANDARD, Books, models
from marginbook.cli import JOBS
from marginbook.definitions import build_query
from marginbook.models.costs import estimated_costs
from marginbook.models.customers import predict_lapse_risk, cluster_customers
from marginbook.models.forecast import forecast_month
from marginbook.models.payments import PaymentModel, extract_invoice_parties
from marginbook.models.recommendations import recommend
from marginbook.reports import estimates
from tests import samples
from tests.samples import (
    cost,
    credit,
    customer,
    register_entry,
    export,
    product,
    rate,
    sale,
)
from tests.support import (
    assert_rows_equal,
    run_sql_definition,
    make_df,
    run_sql,
    sample_data,
)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def result(spark, pool, output):
    """Run all model jobs concurrently on the sample data and return a result getter."""

    def run_job(name: str) -> pd.DataFrame:
        writes_output = name in ("missing_cost_estimates", "usd_payment_scores")
        options = {"output": str(output)} if writes_output else {}
        return JOBS[name](spark, sample_data("sf0.01"), **options).toArrow().to_pandas()

    futures = {name: pool.submit(run_job, name) for name in models.__all__}
    return lambda name: futures[name].result()


def _exact_result(name: str) -> pd.DataFrame:
    return run_sql_definition(sample_data("sf0.01"), name).to_pandas()


def _area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / positives / (~labels).sum()


def test_cost_estimates_beat_constant_markup_baseline(spark, result, output):
    products = result("missing_cost_estimates")
    assert (products.estimated_cost > 0).all() and np.isfinite(
        products.estimated_cost
    ).all()
    known = products[products.known_cost > 0]
    markup = np.log(known.known_cost / known.unit_price)
    error = np.log(known.estimated_cost / known.known_cost).abs().median()
    assert error <= 0.6 * (markup - markup.median()).abs().median()

    sales = _exact_result("sales_ledger").query(
        "txn_no >= 10000 and quantity > 0 and line_income > 0"
    )
    prices = (sales.line_income / sales.quantity).groupby(sales.product_id).median()
    expected = prices[~prices.index.str.startswith("LAB")].to_dict()
    assert dict(
        zip(products.product_id, products.unit_price, strict=True)
    ) == pytest.approx(expected)
    written_df = spark.read.csv(str(output / "estimated_costs"), header=True)
    missing = products.product_id[products.known_cost.isna()]
    assert_rows_equal(
        written_df.select("product_id", "is_estimate"),
        [(name, "true") for name in missing],
    )


def test_forecast_beats_zero_and_seasonal_naive_baselines(result):
    forecast = result("income_forecast")
    assert (forecast.groupby("location").size() == 31).all() and (
        forecast.forecast_income >= 0
    ).all()
    actuals = (
        _exact_result("sales_ledger")
        .groupby(["location", "sale_date"])
        .line_income.sum()
    )
    keys = list(zip(forecast.location, forecast.sale_date, strict=True))
    assert forecast.actual_income.tolist() == pytest.approx(
        [actuals.get(key, 0) for key in keys]
    )
    last_week = [
        actuals.get((name, date(2020, 11, 24 + (d.day - 1) % 7)), 0) for name, d in keys
    ]

    def squared_error(predicted) -> float:
        return ((forecast.actual_income - predicted) ** 2).sum()

    assert squared_error(forecast.forecast_income) < min(
        squared_error(0), squared_error(last_week)
    )


def test_payment_scores_meet_auc_and_brier_thresholds(spark, result, output):
    scored = result("usd_payment_scores")
    assert scored.usd_probability.between(0, 1).all()
    assert _area_under_roc(scored.in_register, scored.usd_probability) >= 0.66
    squared_error = (scored.usd_probability - scored.in_register) ** 2
    assert squared_error.mean() < scored.in_register.var(ddof=0)

    invoices_df = extract_invoice_parties(
        Books(spark, sample_data("sf0.01")).lines, STANDARD
    )
    loaded_model = PaymentModel.load(spark, str(output / "payment_model"))
    rescored_df = loaded_model.score(invoices_df.where("invoice_date >= '2020-10-01'"))
    expected = zip(scored.txn_no.tolist(), scored.usd_probability.tolist(), strict=True)
    assert_rows_equal(rescored_df.select("txn_no", "usd_probability"), list(expected))


def test_customer_clusters_are_compact_and_converged(result):
    customers = result("customer_segments").merge(
        _exact_result("customer_profiles"), how="outer"
    )
    log_features = np.log1p(
        customers[["recency_days", "invoice_count", "income"]].clip(lower=0)
    )
    features = log_features.assign(usd_share=customers.usd_share)
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(customers)), customers.segment - 1]
    assert (
        centroids.index.tolist() == [1, 2, 3, 4, 5] and centroids.income.idxmax() == 1
    )
    assert customers.distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.97
    assert (assigned_distances**2).sum() <= 0.5 * (features**2).to_numpy().sum()


def test_lapse_risk_ranks_lapsed_customers_higher(result):
    accounts = result("customer_lapse_risk").set_index("account_no")
    lines = (
        _exact_result("clean_flat_lines")
        .query("txn_no >= 10000")
        .dropna(subset="sale_date")
    )
    active = lines[lines.sale_date.between(date(2020, 1, 1), date(2020, 9, 30))]
    retained = lines[lines.sale_date.between(date(2020, 10, 1), date(2020, 12, 31))]
    last_purchases = active.groupby("account_no").sale_date.max()
    assert accounts.last_purchase.to_dict() == last_purchases.to_dict()
    assert (accounts.lapsed != accounts.index.isin(retained.account_no)).all()
    assert _area_under_roc(accounts.lapsed, accounts.lapse_probability) >= 0.65


def test_recommendations_beat_popularity_baseline(result):
    recommendations = result("product_recommendations")
    key_cols = ["account_no", "product_id"]
    lines = _exact_result("clean_flat_lines").query("txn_no >= 10000 and quantity > 0")
    lines = lines.dropna(subset=[*key_cols, "sale_date"])
    is_train = lines.sale_date < date(2020, 7, 1)
    train, holdout = (
        set(map(tuple, lines[mask][key_cols].to_numpy()))
        for mask in (is_train, ~is_train)
    )
    recommended = list(map(tuple, recommendations[key_cols].to_numpy()))
    accounts = {account for account, _ in train}
    assert len(set(recommended) - train) == len(recommended) == 10 * len(accounts)
    assert recommendations.bought_later.tolist() == [
        pair in holdout for pair in recommended
    ]

    buyer_counts = lines[is_train].groupby("product_id").account_no.nunique()
    ranking = buyer_counts.sort_values(ascending=False, kind="stable").index
    baseline = [
        [(a, name) for name in ranking if (a, name) not in train][:10] for a in accounts
    ]
    assert recommendations.bought_later.sum() > sum(
        pair in holdout for top_k in baseline for pair in top_k
    )


def test_every_invoice_is_ranked_once(result):
    ranking = result("unusual_invoice_ranking").sort_values("rank_no")
    invoices = _exact_result("sales_ledger").query("txn_no >= 10000").txn_no.unique()
    assert sorted(ranking.txn_no) == sorted(invoices)
    assert ranking.rank_no.tolist() == list(range(1, len(invoices) + 1))
    assert ranking.score.is_monotonic_decreasing


def test_injected_anomalies_rank_highest(spark, tmp_path):
    anomalies = {
        20_001: (sale(20_001, "10000"), "price"),
        20_002: (sale(20_002, "5000", quantity_text="50"), "quantity"),
        20_003: (sale(20_003, location_code="FAR"), "salesperson"),
        20_004: (sale(20_004, date_text="03/11/2020"), "returns"),
    }
    rows = [
        customer("C1", "Acme"),
        product("HWR/1"),
        *(sale(txn_no) for txn_no in range(10_001, 10_061)),
        *(row for row, _ in anomalies.values()),
        sale(20_005, "1000"),
        credit(1, "100", date_text="03/11/2020"),
        product("HWR/2"),
        sale(20_006),
    ]
    source = samples.write_inputs(
        tmp_path,
        report_rows=export(1, *rows),
        usd_register=[register_entry(10_001, "11.45"), register_entry(20_005, "11.45")],
        exchange_rates=[rate("02/11/2020", "10"), rate("03/11/2020", "10")],
        product_costs=[cost("HWR/1", "6"), cost("HWR/2", "60")],
    )
    reasons = [(txn_no, reason) for txn_no, (_, reason) in anomalies.items()]
    flagged_df = models.unusual_invoice_ranking(spark, source).where(
        "rank_no <= 6 OR score > 0"
    )
    expected = [*reasons, (20_005, "implied_rate"), (20_006, "margin")]
    assert_rows_equal(flagged_df.select("txn_no", "main_reason"), expected)


def test_known_cost_does_not_leak_into_its_own_estimate(spark):
    def estimate_cost(known_cost: float | None) -> float:
        products = [("HWR/0", 10.0, known_cost, -0.7), ("HWR/1", 10.0, 6.0, -0.6)]
        products += [("HWR/2", 20.0, 13.0, None), ("INK/1", 5.0, 1.0, -1.9)]
        schema = "product_id string, unit_price double, known_cost double, booked_share double"
        return (
            estimated_costs(make_df(spark, products, schema))
            .orderBy("product_id")
            .first()[-1]
        )

    assert estimate_cost(900.0) == pytest.approx(estimate_cost(None))


def test_target_month_does_not_leak_into_forecast(spark):
    def run_forecast(*december_rows: tuple):
        history = [("HQ", date(2020, 11, day), day - 9.0) for day in range(1, 31)]
        schema = "location string, sale_date date, line_income double"
        forecast_df = forecast_month(
            make_df(spark, [*history, *december_rows], schema), 2020, 12
        )
        return forecast_df.drop("actual_income")

    holdout_rows = [("HQ", date(2020, 12, 1), 1e6), ("NEW", date(2020, 12, 2), 5.0)]
    assert_rows_equal(run_forecast(*holdout_rows), run_forecast())


def test_target_quarter_does_not_leak_into_lapse_risk(spark):
    def predict_risk(*holdout_rows: tuple):
        history = [
            (10_001, f"C{n}", date(2020, m, 5)) for n in range(9) for m in (1, n + 1)
        ]
        schema = "txn_no long, account_no string, sale_date date"
        lines_df = make_df(spark, [*history, *holdout_rows], schema)
        scores_df = predict_lapse_risk(lines_df, STANDARD, date(2020, 10, 1))
        return scores_df.select("account_no", F.round("lapse_probability", 6))

    assert_rows_equal(predict_risk((10_002, "C1", date(2020, 10, 1))), predict_risk())


def test_identical_customers_share_a_segment(spark):
    feature_schema = (
        "recency_days int, invoice_count long, income double, usd_share double"
    )
    rows = [(name, 3, 1, -5.0, 0.1) for name in "abc"]
    customers_df = make_df(spark, rows, f"account_no string, {feature_schema}")
    assert_rows_equal(
        cluster_customers(customers_df, 5), [(name, 1, 0.0) for name in "abc"]
    )


def test_recommends_all_unpurchased_products_in_small_catalogue(spark):
    purchases = [
        (1, "all", "x"),
        (1, "all", "y"),
        (1, "all", "z"),
        (2, "one", "x"),
        (3, "two", "z"),
    ]
    schema = "txn_no long, account_no string, product_id string"
    result_df = recommend(make_df(spark, purchases, schema), 10)
    assert_rows_equal(
        result_df, [("one", 1, "z"), ("one", 2, "y"), ("two", 1, "x"), ("two", 2, "y")]
    )


def test_distinct_estimates_stay_accurate_beyond_sketch_capacity(spark):
    lines_df = spark.range(120_000).selectExpr(
        "id AS txn_no",
        "IF(id % 7 = 0, NULL, string(id % 50001)) AS account_no",
        "IF(id < 5, 'TINY', 'HQ') AS location",
        "make_date(2020, int(id % 2) + 1, 1) AS sale_date",
    )
    with_month_df = lines_df.withColumn("month", date_format("sale_date", "yyyy-MM"))
    exact_df = with_month_df.cube("location", "month").agg(
        count("txn_no"), count_distinct("account_no")
    )
    approx_df = estimates.distinct_estimates(
        estimates.branch_month_sketches(lines_df.union(lines_df))
    )
    assert {row[:2]: row[2:] for row in approx_df.collect()} == {
        row[:2]: pytest.approx(row[2:], rel=0.05) for row in exact_df.collect()
    }


def test_quantile_rank_error_is_within_half_a_percent(spark):
    ledger_df = spark.range(100_000).selectExpr(
        "10000 + id DIV 2 AS txn_no",
        "'HQ' AS location",
        "'USD' AS currency",
        "(id DIV 2 * 7919 % 50000 + 1) / 2 AS line_income",
    )
    [row] = estimates.invoice_quantiles(ledger_df, STANDARD).collect()
    assert row.invoice_count == 50_000
    assert (row.p50, row.p90, row.p99) == pytest.approx(
        (25_000, 45_000, 49_500), abs=250
    )


def test_best_sellers_are_found_when_catalogue_exceeds_sketch_capacity(spark):
    df = spark.range(200_000).selectExpr(
        """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id < 3001 THEN 'early' WHEN id > 198600 THEN 'rare'
           ELSE string(id) END AS product_id""",
        "timestamp_ntz'2020-01-31 23:59' AS received_at",
    )
    heavy_hitters = {
        row.product_id: row for row in estimates.best_sellers(df).collect()
    }
    assert heavy_hitters.keys() == {"hot", "early"}
    assert heavy_hitters["hot"][::2] == ("2020-01", 200_000)
    assert math.isclose(heavy_hitters["hot"].line_estimate, 66_667, abs_tol=500)
    assert math.isclose(heavy_hitters["early"].line_estimate, 2_000, abs_tol=500)


def test_sketches_are_persisted_and_exact_on_small_edge_case_data(
    spark, awkward_source, tmp_path
):
    exact_sql = f"""
        SELECT location, month, count(DISTINCT txn_no), count(DISTINCT account_no)
        FROM (SELECT *, strftime(sale_date, '%Y-%m') AS month
              FROM ({build_query("clean_flat_lines")}))
        WHERE location IS NOT NULL AND month IS NOT NULL
        GROUP BY CUBE (location, month)"""
    approx_df = estimates.approx_distinct_customers(
        spark, awkward_source, output=str(tmp_path)
    )
    assert_rows_equal(approx_df, run_sql(awkward_source, exact_sql))
    assert all("/sketches/" in file for file in approx_df.inputFiles())


def test_price_index_ignores_product_mix_changes(spark, tmp_path):
    prices = {
        1: {"A": 10},
        2: {"A": 20, "B": 500, "C": 7},
        3: {"B": 750, "D": 1e6},
        5: {"E": 3},
    }
    rows = [
        sale(
            10_001,
            str(2 * price),
            quantity_text="2",
            product_id=name,
            date_text=f"9-{month}-20",
        )
        for month, month_prices in prices.items()
        for name, price in month_prices.items()
    ]
    unpriced = [
        sale(10_002, "-5"),
        sale(10_003, quantity_text="0"),
        sale(10_004, product_id=None),
    ]
    source = samples.write_inputs(tmp_path, flat_sales=[*rows, *rows, *unpriced])
    assert_rows_equal(
        JOBS["local_price_index"](spark, source),
        [
            ("2020-01", 1, 50.0),
            ("2020-02", 3, 100.0),
            ("2020-03", 2, 150.0),
            ("2020-05", 1, None),
        ],
    )
