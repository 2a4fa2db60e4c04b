"""Test named queries against their reference SQL and on empty input tables."""

import importlib
from contextlib import nullcontext
from threading import Lock

import pyarrow as pa
import pytest

from firstrung.cli import get_named_queries
from firstrung.jobs.analysis import LAYER_TABLES
from firstrung.session import configured
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_tables_equal,
    run_cases_concurrently,
    run_sql,
    tuples,
)

QUERIES = get_named_queries()

# These have no SQL equivalent, mostly because they are approximate or ML-based; other tests cover them.
QUERIES_WITHOUT_SQL = {
    "adjusted_pay_index",
    "approx_distinct_postings",
    "approx_timeframe_stats",
    "category_fill",
    "csv_ingest_job",
    "demand_forecast",
    "infer_csv_schema",
    "junior_level_model",
    "migrate_csv_archive",
    "pay_model",
    "posting_segments",
    "recover_rejected_roles",
    "scam_scores",
    "similar_postings",
    "skill_centrality",
    "skill_communities",
    "skill_suggestions",
}
QUERIES_WITH_SQL = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]

# These share the layer table names in the catalog, so they cannot run concurrently.
QUERIES_WITH_LAYER_NAMES = {"analysis_job", "full_refresh_job", "layer_tables_refresh"}


def get_reference_sql(name: str) -> str:
    package = QUERIES[name].__module__.removesuffix(".queries")
    return getattr(importlib.import_module(f"{package}.sql"), name.upper())


def run_queries(request, spark, data_dir: str) -> dict:
    catalog_lock = Lock()

    def run_query(name: str) -> pa.Table:
        with catalog_lock if name in QUERIES_WITH_LAYER_NAMES else nullcontext():
            return QUERIES[name](spark, data_dir).toArrow()

    return run_cases_concurrently(request, run_query)


@pytest.fixture(scope="module")
def on_samples(request, spark, sample_dir) -> dict:
    return run_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir) -> dict:
    with configured(spark, CLUSTER_LIKE_CONF):
        return run_queries(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_no_rows(request, spark, empty_dir) -> dict:
    return run_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(on_samples, sample_dir, name):
    expected = run_sql(get_reference_sql(name), sample_dir)
    assert len(expected) > 0
    assert_tables_equal(on_samples[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_many_partitions(on_odd_rows, odd_dir, name):
    expected = run_sql(get_reference_sql(name), odd_dir)
    assert len(expected) > 0
    assert_tables_equal(on_odd_rows[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_input_tables(on_no_rows, name):
    expected = (
        [(table, 0, 0) for table in sorted(LAYER_TABLES)]
        if name == "layer_tables_refresh"
        else []
    )
    assert tuples(on_no_rows[name].result()) == expected
