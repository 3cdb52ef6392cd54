"""Reference SQL implementations of the jobs, used to cross-check their results.

Each package stores its statements in ``sql/<name>.sql``. They run on DuckDB against views named
after the inputs, and favour simplicity over scalability. A statement can select from other
statements by name and parse cells with the macros in ``CELL_MACROS``.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from itertools import accumulate
from pathlib import Path

_MONTHS = "january february march april may june july august september october november december"
_LOOSE_DATE_PATTERN = (
    r"'^ *([0-9]{1,2})[-/. ]+([0-9]{1,2}|[A-Za-z]+)[-/. ]+([0-9]{2}|[0-9]{4}) *$'"
)

# SQL templates with "@" as the argument placeholder. A macro can only call those listed after it.
CELL_MACROS = {
    "loose_date": (
        "CASE WHEN regexp_full_match(@, ' *[0-9]{8} *')"
        r" THEN strict_date(regexp_replace(@, '([0-9]{2})([0-9]{2})', '\1/\2/'))"
        f" ELSE strict_date(regexp_extract(@, {_LOOSE_DATE_PATTERN}, 1)"
        f" || '/' || month_digits(lower(regexp_extract(@, {_LOOSE_DATE_PATTERN}, 2)))"
        f" || '/' || full_year(regexp_extract(@, {_LOOSE_DATE_PATTERN}, 3))) END"
    ),
    "month_digits": (
        f"coalesce(list_position({_MONTHS.split()}, @)::VARCHAR,"
        f" list_position({[name[:3] for name in _MONTHS.split()]}, @)::VARCHAR, @)"
    ),
    "full_year": "CASE WHEN length(@) != 2 THEN '' WHEN @ >= '69' THEN '19' ELSE '20' END || @",
    "strict_date": (
        "try_strptime(regexp_extract(@, '^ *([0-9]{1,2}/[0-9]{1,2}/(19|20)[0-9]{2}) *$', 1),"
        " '%d/%m/%Y')::DATE"
    ),
    "document_number": "whole_number(substr(@, CASE WHEN @ LIKE 'IN%' THEN 8 ELSE 10 END))",
    "whole_number": "try_cast(regexp_extract(@, '^ *([0-9]{1,18}) *$', 1) AS BIGINT)",
    "printed_number": "plain_number(replace(@, ',', ''))",
    "plain_number": (
        r"try_cast(regexp_extract(@, '^ *([+-]?[0-9]{1,12}(\.[0-9]{1,6})?) *$', 1)"
        " AS DECIMAL(18, 6))"
    ),
    "present": "nullif(nullif(@, ''), 'NA')",
}


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> frozenset[str]:
    """Return all statement names, including intermediate ones used only by other statements."""
    return frozenset(_files())


def build_query(name: str) -> str:
    """Build a single query for the named statement, with its dependencies as CTEs."""
    statements, dependencies, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        statements[current] = _expand_cell_macros(
            _files()[current].read_text(encoding="utf-8").strip()
        )
        table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[current])
        dependencies[current] = sorted(list_statement_names().intersection(table_refs))
        pending += [dep for dep in dependencies[current] if dep not in statements]
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{statements[cte]}\n)" for cte in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _expand_cell_macros(sql: str) -> str:
    """Expand every cell macro call, reading its argument up to the matching parenthesis."""
    for macro, template in CELL_MACROS.items():
        while call := re.search(rf"\b{macro}\(", sql):
            rest = sql[call.end() :]
            depths = accumulate((char == "(") - (char == ")") for char in rest)
            end = next(index for index, depth in enumerate(depths) if depth < 0)
            sql = f"{sql[: call.start()]}({template.replace('@', rest[:end])}){rest[end + 1 :]}"
    return sql
