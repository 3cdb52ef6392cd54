"""Customer segmentation and lapse (churn) prediction."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    avg,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from marginbook.books import Books
from marginbook.functions.cells import all_not_null
from marginbook.models.odds import fit_logistic_regression, with_probability
from marginbook.reports.customers import profiles, customer_invoice_lines
from marginbook.rules import STANDARD, Rules
from marginbook.session import run_concurrently
from marginbook.sources.inputs import Source
from marginbook.storage.scratch import materialize

# Clustering features. Log transforms keep the largest accounts from dominating.
SEGMENT_FEATURES = {
    "income": "log1p(greatest(income, 0))",
    "invoice_count": "log1p(invoice_count)",
    "recency_days": "log1p(recency_days)",
    "usd_share": "usd_share",
}

# K-means converges to a local optimum, so keep the best of several initialisations.
KMEANS_STARTS = 2

# Features use a lookback window before each quarter, and the model trains on earlier quarters.
LOOKBACK_MONTHS = 9
QUARTER_MONTHS = 3
TRAINING_QUARTERS = 4
LAPSE_FEATURES = ("silence", "tenure", "visits", "recent_visits")


def _standardise_features(customers: DataFrame) -> DataFrame:
    """Scale account features to zero mean and unit variance. Constant features become 0."""
    features = customers.selectExpr(
        "account_no", *(f"{sql} AS {n}" for n, sql in SEGMENT_FEATURES.items())
    )
    moments = [
        f"struct(avg({n}) AS mean, IF(min({n}) < max({n}), stddev_pop({n}), NULL) AS spread) AS {n}"
        for n in SEGMENT_FEATURES
    ]
    stats = features.selectExpr(f"struct({', '.join(moments)})").scalar()
    scaled = (
        f"coalesce(({n} - scale.{n}.mean) / scale.{n}.spread, 0) AS {n}"
        for n in SEGMENT_FEATURES
    )
    return features.withColumn("scale", stats).selectExpr("account_no", *scaled)


def cluster_customers(customers: DataFrame, num_segments: int) -> DataFrame:
    """Cluster customer profiles with k-means. Segment 1 has the highest centroid income."""
    features = materialize(_standardise_features(customers), "traits")
    all_constant = features.filter(
        " OR ".join(f"{name} != 0" for name in SEGMENT_FEATURES)
    ).isEmpty()
    if all_constant:
        return features.selectExpr("account_no", "1 AS segment", "0D AS distance")
    vectors = features.withColumn("features", array_to_vector(array(*SEGMENT_FEATURES)))
    estimators = (
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005)
        for seed in range(KMEANS_STARTS)
    )
    models = run_concurrently(
        features.sparkSession, *(partial(kmeans.fit, vectors) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    clusters_by_income = sorted(
        range(len(centroids)), key=centroids.__getitem__, reverse=True
    )
    segment = array_position(lit(clusters_by_income), col("prediction")).cast("int")
    clustered = best_model.transform(vectors).withColumn("segment", segment)
    means = clustered.groupBy("segment").agg(
        *(avg(n).alias(f"mean_{n}") for n in SEGMENT_FEATURES)
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in SEGMENT_FEATURES
    )
    return clustered.join(broadcast(means), "segment").selectExpr(
        "account_no", "segment", f"sqrt({squared_distance}) AS distance"
    )


def _build_quarter_snapshots(
    lines: DataFrame, rules: Rules, quarter_start: date
) -> DataFrame:
    """Snapshot each active account at the start of the target quarter and each training quarter.

    Features use only dates before ``start``. The ``lapsed`` label uses only the quarter that
    begins on ``start``.
    """
    quarter_starts = [
        add_months(lit(quarter_start), -QUARTER_MONTHS * quarters_back)
        for quarters_back in range(TRAINING_QUARTERS + 1)
    ]
    sale_date = col("sale_date")
    start = col("start")
    prior_sale_date = when(sale_date < start, sale_date)
    return (
        customer_invoice_lines(lines, rules)
        .select("account_no", "sale_date")
        .distinct()
        .withColumn("start", explode(array(*quarter_starts)))
        .filter(sale_date >= add_months(start, -LOOKBACK_MONTHS))
        .filter(sale_date < add_months(start, QUARTER_MONTHS))
        .groupBy("account_no", "start")
        .agg(
            F.max(prior_sale_date).alias("last_purchase"),
            (F.max(sale_date) < start).alias("lapsed"),
            log(datediff(start, F.max(prior_sale_date))).alias("silence"),
            log(datediff(start, F.min(prior_sale_date))).alias("tenure"),
            log1p(count(prior_sale_date)).alias("visits"),
            log1p(
                count_if(prior_sale_date >= add_months(start, -QUARTER_MONTHS))
            ).alias("recent_visits"),
        )
        .filter(all_not_null("last_purchase"))
    )


def predict_lapse_risk(
    lines: DataFrame, rules: Rules, quarter_start: date
) -> DataFrame:
    """Predict each recently active account's probability of making no purchase in the quarter."""
    snapshots = materialize(
        _build_quarter_snapshots(lines, rules, quarter_start), "snapshots"
    )
    model = fit_logistic_regression(
        snapshots.filter(col("start") < quarter_start), LAPSE_FEATURES, "lapsed"
    )
    current_snapshot = snapshots.filter(col("start") == quarter_start)
    scored = with_probability(
        current_snapshot, model, LAPSE_FEATURES, "lapse_probability"
    )
    return scored.drop("start", *LAPSE_FEATURES)


def customer_segments(
    spark: SparkSession, source: Source, rules: Rules = STANDARD, num_segments: int = 5
) -> DataFrame:
    """Segment customers by recency, frequency, monetary value (RFM) and currency mix."""
    return cluster_customers(
        profiles(Books(spark, source, rules).income_ledger, rules), num_segments
    )


def customer_lapse_risk(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    since: date | None = None,
) -> DataFrame:
    """Predict customer lapse risk for the quarter starting on ``since`` (Q4 by default)."""
    lines = Books(spark, source, rules).flat_lines
    return predict_lapse_risk(lines, rules, since or date(rules.year, 10, 1))
