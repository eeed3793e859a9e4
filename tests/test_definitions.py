"""Test that query results match their reference SQL definitions."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from millgain.definitions import has_sql_definition
from millgain.queries import available_queries
from tests.compare import assert_same_rows, run_reference_query

QUERIES = available_queries()
DEFINED_QUERIES = [name for name in QUERIES if has_sql_definition(name)]

# Together, these queries cover every code path that depends on input size.
SIZE_DEPENDENT_QUERIES = [
    "mill_gain",
    "valid_readings",
    "every_run_gain",
    "action_log_audit",
    "merge_late_readings",
    "limit_history",
    "limit_excursions",
    "mill_stoppages",
    "carried_limits",
    "shift_tonnage",
    "throughput_spikes",
    "cleaned_gain",
    "unscored_reasons",
    "advice_follow_through",
    "aligned_limits",
    "capacity_losses",
    "ingest_to_report",
]


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir) -> dict[str, Future]:
    """Return a result future per selected query. They run concurrently, as they mostly idle on small inputs."""
    selected = [
        item for item in request.session.items if "awkward_results" in item.fixturenames
    ]
    names = [item.callspec.params["name"] for item in selected]

    def run_query(name: str):
        return QUERIES[name](spark, awkward_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.mark.parametrize("name", ["aligned_limits", "every_run_gain"])
def test_query_matches_sql_definition_on_sample_data(spark, samples, name):
    data_dir = str(samples / "sf0.01")
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_reference_query(name, data_dir)
    )


@pytest.mark.parametrize("name", ["throughput_forecast", "operating_regimes"])
def test_empty_input_returns_no_rows(spark, folder_of, name):
    assert QUERIES[name](spark, folder_of()).collect() == []
