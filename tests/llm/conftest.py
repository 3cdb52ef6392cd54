"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import sample_data


@pytest.fixture
def odd_docs(spark):
    """Edge-case documents with column names that conflict with those the operators use."""
    return with_conflicting_columns(make_documents_df(spark, edge_case_rows()))


@pytest.fixture
def no_docs(spark):
    """An empty DataFrame with the same schema as ``odd_docs``."""
    return with_conflicting_columns(make_documents_df(spark, []))


@pytest.fixture
def corpus_folder() -> str:
    """Path to the sample dataset with 1,000 documents."""
    return sample_data("sf0.01")
