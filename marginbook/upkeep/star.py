"""Ledger star schema: a fact table and five dimensions with surrogate keys stable across loads."""

from __future__ import annotations

import math
from collections.abc import Collection
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)

from marginbook.books import Books
from marginbook.functions.aggregates import total
from marginbook.operators.lookup import lookup
from marginbook.operators.ordered import number_rows
from marginbook.rules import STANDARD, Rules
from marginbook.session import run_concurrently
from marginbook.sources.inputs import Source
from marginbook.storage.outputs import OutputFolder
from marginbook.storage.scratch import materialize, scratch_scope
from marginbook.storage.table import range_partition
from marginbook.upkeep.staging import StagedLedger

# SQL expressions that derive each dimension's member code and name from a ledger row.
DIMENSIONS = {
    "customer": ("account_no", "account_name"),
    "product": ("product_id", "product_name"),
    "location": ("location", "string(NULL)"),
    "salesperson": ("salesperson", "string(NULL)"),
    "day": ("string(sale_date)", "string(NULL)"),
}

MEMBER = "member_key bigint, member_code string, member_name string, named_on date"
_MEASURES = ("quantity", "sales_amount", "sales_returns", "cost", "line_income")
FACT = ", ".join(
    [
        "txn_no bigint, currency string, sale_month string",
        *(f"{dimension}_key bigint" for dimension in DIMENSIONS),
        *(f"{measure} double" for measure in (*_MEASURES, "real_gross_profit", "vat")),
    ]
)

_NATURAL_KEY = ["dimension", "member_code"]


def _extract_members(ledger: DataFrame) -> DataFrame:
    """Explode each ledger row into one row per dimension with member code, name and sale date."""

    def build_member_struct(dimension: str, code_expr: str, name_expr: str) -> Column:
        return expr(
            f"struct('{dimension}' AS dimension, {code_expr} AS member_code,"
            f" IF({code_expr} IS NULL, NULL, {name_expr}) AS member_name, sale_date AS named_on)"
        )

    return ledger.select(
        inline(
            array(
                *(build_member_struct(dim, *exprs) for dim, exprs in DIMENSIONS.items())
            )
        )
    )


def _changed_members(
    incoming: DataFrame, existing: DataFrame, refresh_names: bool
) -> DataFrame:
    """Return new members (with a null surrogate key) and those whose name or its date changed.

    With ``refresh_names``, the latest name is chosen from ``incoming`` only, ignoring stored names.
    """
    recency = coalesce(-unix_date("named_on"), lit(2**31 - 1))
    name_candidate = when(
        isnotnull("member_name"), struct(recency, "member_name", "named_on")
    )
    return (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(_NATURAL_KEY)
        .agg(
            F.max("member_key").alias("member_key"),
            F.min(
                when(isnull("member_key") | lit(not refresh_names), name_candidate)
            ).alias("best"),
            F.min(when(isnotnull("member_key"), name_candidate)).alias("stored"),
        )
        .filter("member_key IS NULL OR best IS DISTINCT FROM stored")
        .select(*_NATURAL_KEY, "member_key", "best.member_name", "best.named_on")
    )


class StarSchema:
    """The ``star/facts`` and ``star/<dimension>`` tables in an output folder.

    Each load writes the dimensions first. The fact table commit then records the matching version
    of each dimension, which makes the load atomic for readers.
    """

    def __init__(self, folder: OutputFolder) -> None:
        self._spark = folder.spark
        self.facts = folder.table("star/facts", FACT, col("sale_month"))
        key_partition = range_partition("member_key")
        self._tables = {
            name: folder.table(f"star/{name}", MEMBER, key_partition)
            for name in DIMENSIONS
        }

    def dimension(self, name: str) -> DataFrame:
        """Read a dimension table as of the last completed load."""
        return self._tables[name].read_version(
            int(self.facts.last_commit().notes.get(name, 0))
        )

    def load(self, ledger: StagedLedger, months: Collection[str]) -> None:
        """Upsert dimension members and overwrite the fact partitions for the given months.

        Raises:
            RuntimeError: A fact row does not match exactly one member in each dimension. Nothing
                is published in that case.
        """
        ledger_rows = ledger.rows.filter(col("sale_month").isin(list(months)))
        with scratch_scope():
            self._admit_members(ledger, set(months))
            facts = ledger_rows
            for name, (code_expr, _) in DIMENSIONS.items():
                keys = (
                    self._tables[name]
                    .read()
                    .selectExpr("member_code", f"member_key {name}_key")
                )
                facts = lookup(
                    facts.withColumn("member_code", expr(code_expr)),
                    keys,
                    ["member_code"],
                )
            facts = materialize(facts.select(self.facts.read([]).columns), "facts")
            counts = facts.agg(
                *(count(f"{name}_key") for name in DIMENSIONS), count("*")
            )
            if set(counts.first()) != {ledger_rows.count()}:
                raise RuntimeError(
                    "some facts do not have exactly one member in each dimension"
                )
            versions = {
                dim: str(table.last_commit().version)
                for dim, table in self._tables.items()
            }
            self.facts.replace(facts, months, {**versions, **ledger.notes_on(months)})

    def totals(self) -> DataFrame:
        """Return line count, income and gross profit for each dimension member with facts."""
        stack_args = ", ".join(f"'{name}', {name}_key" for name in DIMENSIONS)
        member_totals = (
            self.facts.read()
            .selectExpr(
                "*",
                f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, member_key)",
            )
            .groupBy("dimension", "member_key")
            .agg(
                count("*").alias("line_count"),
                total("line_income").alias("income"),
                total("real_gross_profit").alias("gross_profit"),
            )
        )
        members = _union_dimensions({name: self.dimension(name) for name in DIMENSIONS})
        return members.join(member_totals, ["dimension", "member_key"]).select(
            *_NATURAL_KEY,
            "member_key",
            "member_name",
            "line_count",
            "income",
            "gross_profit",
        )

    def _admit_members(self, ledger: StagedLedger, months: set[str]) -> None:
        # A reloaded month may no longer contain the row a name came from, so recompute all names.
        if refresh_names := not months.isdisjoint(self.facts.partitions()):
            months = months.union(self.facts.partitions())
        incoming = _extract_members(ledger.rows.filter(col("sale_month").isin(months)))
        existing = _union_dimensions(
            {name: table.read() for name, table in self._tables.items()}
        )
        max_key = existing.agg(F.max("member_key")).first()[0] or 0
        changed = materialize(
            _changed_members(incoming, existing, refresh_names), "members"
        )
        numbered = number_rows(changed, ["member_key", *_NATURAL_KEY], "n")
        keyed_members = numbered.withColumn(
            "member_key", coalesce("member_key", col("n") + max_key)
        )

        def upsert_dimension(name: str) -> None:
            members = keyed_members.filter(col("dimension") == name)
            self._tables[name].amend(members, members.select("member_key"))

        run_concurrently(
            self._spark, *(partial(upsert_dimension, name) for name in DIMENSIONS)
        )


def _union_dimensions(dimensions: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        members.withColumn("dimension", lit(name))
        for name, members in dimensions.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def sales_star_schema(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
    loads: int = 2,
) -> DataFrame:
    """Publish the ledger as a star schema and return the totals for each dimension member.

    Months that are new or changed since the last run are split into at most ``loads`` batches.
    """
    folder = OutputFolder(spark, output)
    star = StarSchema(folder)
    ledger = StagedLedger(Books(spark, source, rules), folder)
    if pending_months := ledger.months_unlike(star.facts.last_commit().notes):
        for months in batched(pending_months, math.ceil(len(pending_months) / loads)):
            star.load(ledger, months)
    return star.totals()
