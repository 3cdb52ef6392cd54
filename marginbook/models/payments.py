"""USD payment prediction for invoices, based on customer, branch and salesperson."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, log

from marginbook.books import Books
from marginbook.functions import measures
from marginbook.functions.cells import all_not_null
from marginbook.models.odds import fit_logistic_regression, with_probability
from marginbook.operators.lookup import lookup
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.storage.outputs import OutputFolder
from marginbook.storage.scratch import materialize

PARTIES = ("account_no", "location", "salesperson")
FEATURES = tuple(f"{party}_odds" for party in PARTIES)

# Prior weight, in invoices, for shrinking a party's USD share towards the global share.
PRIOR_INVOICES = 3


def extract_invoice_parties(lines: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per dated invoice, with its earliest date and its ``PARTIES`` columns."""
    return (
        lines.filter(measures.is_invoice(rules))
        .groupBy("txn_no")
        .agg(
            F.min("sale_date").alias("invoice_date"),
            *(F.min(p).alias(p) for p in PARTIES),
        )
        .filter(all_not_null("invoice_date"))
    )


def _with_target_encoding(
    invoices: DataFrame, party_counts: DataFrame, label: Column | None
) -> DataFrame:
    """Add each party's smoothed log odds of USD payment, relative to the global odds.

    For training data, pass ``label`` to exclude each invoice from its own party counts
    (leave-one-out encoding).
    """
    global_share = party_counts.agg(
        (F.sum("in_usd") + 1) / (F.sum("invoices") + 2)
    ).scalar()
    df = invoices.withColumn("overall", coalesce(global_share, lit(0.5)))
    usd_count = coalesce("in_usd", lit(0))
    invoice_count = coalesce("invoices", lit(0))
    if label is not None:
        usd_count = usd_count - label.cast("int")
        invoice_count = invoice_count - 1
    usd_weight = usd_count / col("overall") + PRIOR_INVOICES
    non_usd_weight = (invoice_count - usd_count) / (1 - col("overall")) + PRIOR_INVOICES
    for party, feature in zip(PARTIES, FEATURES, strict=True):
        counts = party_counts.filter(col("party") == party).drop("party")
        df = lookup(df, counts.withColumnRenamed("name", party), [party])
        df = df.withColumn(feature, log(usd_weight / non_usd_weight)).drop(
            "invoices", "in_usd"
        )
    return df.drop("overall")


@dataclass(frozen=True)
class PaymentModel:
    """A trained USD payment classifier.

    The per-party counts grow with the number of customers, so they are kept in a DataFrame.

    Attributes:
        habits: Total (``invoices``) and USD (``in_usd``) invoice counts per ``party`` and ``name``.
        weights: The logistic regression model fitted on the target-encoded party features.
    """

    habits: DataFrame
    weights: LogisticRegressionModel

    @classmethod
    def train(cls, invoices: DataFrame) -> PaymentModel:
        """Train on invoices with the ``PARTIES`` columns and an ``in_register`` label."""
        party_counts = (
            invoices.unpivot("in_register", list(PARTIES), "party", "name")
            .groupBy("party", "name")
            .agg(count("*").alias("invoices"), count_if("in_register").alias("in_usd"))
        )
        party_counts = materialize(party_counts, "habits")
        examples = _with_target_encoding(invoices, party_counts, col("in_register"))
        return cls(
            party_counts, fit_logistic_regression(examples, FEATURES, "in_register")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PaymentModel:
        """Load a model written by ``save``."""
        classifier = (
            LogisticRegressionModel.read().session(spark).load(f"{path}/weights")
        )
        return cls(spark.read.parquet(f"{path}/habits"), classifier)

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.habits.write.parquet(f"{path}/habits")
        self.weights.write().session(self.habits.sparkSession).save(f"{path}/weights")

    def score(self, invoices: DataFrame) -> DataFrame:
        """Add ``usd_probability`` to invoices. Parties unseen in training are encoded as zero."""
        encoded = _with_target_encoding(invoices, self.habits, None)
        scored = with_probability(encoded, self.weights, FEATURES, "usd_probability")
        return scored.drop(*FEATURES)


def usd_payment_scores(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Score each new invoice's probability of USD payment to find gaps in the payment register.

    The model is trained on invoices before ``since`` (1 October by default) and saved as
    ``payment_model``. Invoices on or after that date are scored.
    """
    books = Books(spark, source, rules)
    since = since or date(rules.year, 10, 1)
    registered = books.payments.invoices.select(
        "txn_no", lit(True).alias("in_register")
    )
    invoices = (
        extract_invoice_parties(books.lines, rules)
        .join(registered, "txn_no", "left")
        .fillna(False)
    )
    invoices = materialize(invoices, "invoices")
    model = PaymentModel.train(invoices.filter(col("invoice_date") < since))
    OutputFolder(spark, output).publish("payment_model", model.save)
    return model.score(invoices.filter(col("invoice_date") >= since)).drop(*PARTIES)
