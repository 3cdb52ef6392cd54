"""Connected components for graphs that become small after one contraction pass."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list

from marginbook.llm.tasks import map_rows
from marginbook.operators.components import connected_components

# At or below this edge count, a single task is faster than further contraction passes.
MAX_SINGLE_TASK_EDGES = 100_000


def _union_find(edges: list[list[int]]) -> Iterator[tuple[int, int]]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for src, dst in edges:
        parents[find_root(src)] = find_root(dst)
    return ((node, find_root(node)) for node in parents)


def _union_find_if_small(edges: DataFrame) -> DataFrame | None:
    if edges.count() > MAX_SINGLE_TASK_EDGES:
        return None
    edge_list_df = edges.agg(collect_list(array("a", "b")).alias("edges"))
    return map_rows(edge_list_df, _union_find, "node long, component long")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on an edge from ``a`` to ``b`` with its ``component`` representative."""
    return connected_components(edges, _union_find_if_small)
