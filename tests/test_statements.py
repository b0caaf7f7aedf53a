"""Every query with a reference SQL statement returns the same rows as that statement."""

import pytest

from footfall.catalog import discover_runnables
from footfall.plain_sql import has_statement, load_statement
from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.made_up import write_inputs

QUERIES_WITH_SQL = {
    name: query for name, query in discover_runnables().items() if has_statement(name)
}
JSON_REWRITING_QUERIES = (
    "configured_ingest",
    "flatten_event_json",
    "ingest_feeds",
    "normalize_json",
    "replay_rejects",
    "stream_ingest_pages",
)


def check(spark, name, data_dir):
    expected = run_duckdb_sql(load_statement(name), data_dir)
    assert_same_rows(
        QUERIES_WITH_SQL[name](spark, data_dir),
        expected,
        json_by_value=name in JSON_REWRITING_QUERIES,
    )


def test_paged_scan_matches_sql_for_long_pagination_chains(spark, awkward, long_walks):
    check(spark, "paged_scan", awkward)


@pytest.mark.parametrize(
    "name",
    [
        "daily_refresh",
        "backfill_refresh",
        "warehouse_initial_load",
        "check_constraints",
        "identity_graph",
        "stream_first_touch",
        "stream_device_sessions",
        "erase_users",
        "incremental_refresh",
        "configured_ingest",
        "replay_rejects",
        "archive_old_events",
        "compact_events",
        "device_user_history",
        "experiment_readout",
    ],
)
def test_query_matches_sql_on_empty_inputs(spark, name, tmp_path):
    check(spark, name, write_inputs(tmp_path))
