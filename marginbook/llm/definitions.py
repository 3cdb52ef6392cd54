"""Reference implementations of selected queries in DuckDB SQL over the ``documents`` table."""

from importlib import resources


def _load_sql(name: str) -> str:
    return (
        resources.files(__package__)
        .joinpath(f"sql/{name}.sql")
        .read_text(encoding="utf-8")
    )


EXACT_DUPLICATES_SQL = _load_sql("exact_copies")
NEAR_DUPLICATES_SQL = _load_sql("near_duplicates")
