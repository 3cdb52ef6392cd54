"""Tests that every job matches its SQL definition on edge-case and empty inputs."""

from __future__ import annotations

import pytest

from marginbook import models, steps
from marginbook.cli import JOBS
from marginbook.definitions import list_statement_names
from tests.support import assert_matches_definition, collect_rows

DEFINED_JOBS = sorted(JOBS.keys() & list_statement_names())

# On empty inputs the step views duplicate the ledger checks, and SQL cannot list profiled columns.
EMPTY_INPUT_JOBS = sorted(set(DEFINED_JOBS) - {*steps.__all__, "input_column_profile"})
ESTIMATE_JOBS = [
    *models.__all__,
    "local_price_index",
    *(n for n in JOBS if n.startswith("approx_")),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, pool, awkward_source, empty_source):
    """Run the selected tests' checks concurrently and return their futures, keyed by node ID."""

    def make_definition_check(source):
        return lambda name: assert_matches_definition(
            JOBS[name](spark, source), source, name
        )

    checks = {
        "test_job_matches_its_definition": make_definition_check(awkward_source),
        "test_job_copes_with_empty_inputs": make_definition_check(empty_source),
        "test_estimate_of_nothing_is_empty": lambda name: collect_rows(
            JOBS[name](spark, empty_source)
        ),
    }
    return {
        item.nodeid: pool.submit(
            checks[item.originalname], item.callspec.params["name"]
        )
        for item in request.session.items
        if item.originalname in checks
    }


@pytest.mark.parametrize("name", EMPTY_INPUT_JOBS)
def test_job_copes_with_empty_inputs(name, outcomes, request):
    outcomes[request.node.nodeid].result()


@pytest.mark.parametrize("name", ESTIMATE_JOBS)
def test_estimate_of_nothing_is_empty(name, outcomes, request):
    assert outcomes[request.node.nodeid].result() == []


def test_profile_lists_columns_for_empty_inputs(spark, empty_source):
    rows = collect_rows(JOBS["input_column_profile"](spark, empty_source))
    assert len(rows) == 31
    assert {row[2:] for row in rows} == {(0, 0, 0, 0, None, None, 0)}
