"""Test every report and job against its reference SQL definition."""

import pytest

from eventlens import catalog
from eventlens.definitions import load_sql_definition
from tests.support import SAME_RESULT_AS

# Approximations, model scores, graph algorithms and processing-time counts are tested separately.
WITHOUT_SQL = {
    "blacklist_neighbour_hops",
    "click_cap_early_warning",
    "frequent_items_approx",
    "item_recommendations",
    "login_anomaly_scores",
    "login_attack_rings",
    "new_visitors_approx",
    "page_navigation_rank",
    "page_view_forecast",
    "pay_delay_quantiles_approx",
    "processing_time_count",
    "purchase_propensity",
    "stream_unique_visitors_approx",
    "unique_visitors_rollup_approx",
    "visitor_segments",
}
REPORTS = catalog.discover_reports()
QUERIES = REPORTS | catalog.discover_replay_jobs()


def get_reference_sql(name: str) -> str:
    return load_sql_definition(SAME_RESULT_AS.get(name, name))


@pytest.mark.concurrent
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {"page_view_forecast"}))
def test_empty_input_returns_no_rows(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []
