"""Check that results stay exact when completed tasks are recomputed, e.g. after executor loss."""

import pytest

from tests.comparison import assert_same_table, run_sql
from tieout.queries.catalog import all_queries, sql_statements


@pytest.mark.slow
@pytest.mark.parametrize(
    "name",
    [
        "reconcile_files",
        "ordered_outcomes",
        "account_statements",
        "transaction_pages",
        "at_risk_by_account",
        "reversal_pairs",
        "folded_key_matches",
        "break_cases",
        "trace_unsettled_funds",
        "status_history",
        "stream_duplicate_alerts",
    ],
)
def test_query_recovers_from_lost_outputs(
    spark, mixed_tables, as_if_large, lost_outputs, name
):
    expected = run_sql(sql_statements()[name], mixed_tables)
    assert_same_table(all_queries()[name](spark, mixed_tables), expected)
    assert lost_outputs
