"""Every catalog query with reference SQL returns the same rows as DuckDB."""

import pytest

from deedline import catalog
from deedline.reference_sql import available, reference_sql

from tests.conftest import data_dir
from tests.support import assert_same_rows

# Shared CTE files, not queries.
PRELUDES = {
    "clean_rows",
    "sales_history",
    "core_tables",
    "busiest_day",
    "history_state",
    "agent_towns",
    "town_values",
    "core_key_checks",
    "task_polls_flat",
}
QUERIES = [n for n in available() if n not in PRELUDES and hasattr(catalog, n)]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, name):
    folder = data_dir("sf0.001")
    assert_same_rows(getattr(catalog, name)(spark, folder), folder, reference_sql(name))


def test_unparseable_values_on_odd_rows(spark):
    folder = data_dir("odd")
    got = catalog.unparseable_values(spark, folder)
    assert_same_rows(got, folder, reference_sql("unparseable_values"))
    assert got.count() > 0


# Steps that need no agent id on every record, so the odd tables (NULL
# agents, repeated rows and keys, null tokens) run through them.
ODD_SAFE = [
    "scan_feed_rows",
    "null_key_rejects",
    "property_id_hash",
    "parse_amounts",
    "parse_recorded_dates",
    "task_snapshot_flatten",
    "task_args_parse",
    "task_log_load",
    "task_runtime_report",
    "task_runtime_daily",
    "run_durations",
    "task_state_summary",
]


def test_cleaning_fails_on_a_missing_agent(spark):
    with pytest.raises(Exception, match="serial_number"):
        catalog.clean_stage(spark, data_dir("odd")).collect()
