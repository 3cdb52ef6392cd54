"""Connected components by random contraction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from marginbook.operators.lookup import lookup
from marginbook.storage.scratch import materialize


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    node_labels = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined = lookup(df, node_labels, [column])
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(ordered.distinct(), "edges")


def connected_components(
    edges: DataFrame,
    try_label_remaining: Callable[[DataFrame], DataFrame | None] | None = None,
) -> DataFrame:
    """Label each ``node`` on an edge from ``a`` to ``b`` with a representative of its ``component``.

    In every iteration, each node merges into the neighbour (or itself) with the lowest hash, and
    the graph shrinks by a constant factor on average. Even a long chain therefore takes a
    logarithmic number of iterations, and a high-degree node costs only a partial aggregate. See
    Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.

    After each iteration, ``try_label_remaining`` is called with any remaining edges. It may return
    their labels to stop early, or None to continue.
    """
    edges = _normalize_edges(edges)
    contractions = []
    while not edges.isEmpty():
        if (
            contractions
            and try_label_remaining
            and (remaining_labels := try_label_remaining(edges)) is not None
        ):
            contractions.append(materialize(remaining_labels, "merges"))
            break
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        priority = struct(xxhash64(lit(len(contractions)), "other"), "other")
        contraction = neighbours.groupBy("node").agg(
            F.min(priority)["other"].alias("component")
        )
        contractions.append(materialize(contraction, "merges"))
        edges = _normalize_edges(
            _relabel(_relabel(edges, "a", contractions[-1]), "b", contractions[-1])
        )

    labels = edges.selectExpr("a AS node", "b AS component").limit(0)
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "component", labels)
    return labels
