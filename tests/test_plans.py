"""Plan shape of the main jobs: equi-joins only, Python only where needed."""

import pytest

from briefkit.plans import briefs, cadence, news, traffic
from tests.support import plan_text, tables_dir

JOBS = {
    "traffic_comparison": traffic.traffic_comparison,
    "traffic_comparison_backfill": traffic.traffic_comparison_backfill,
    "order_metrics": traffic.order_metrics,
    "heavy_users": traffic.heavy_users,
    "news_digest": news.news_digest,
    "news_digest_by_day": news.news_digest_by_day,
    "match_keywords": news.match_keywords,
    "filter_domains": news.filter_domains,
    "outlet_volume": news.outlet_volume,
    "due_subscriptions": cadence.due_subscriptions,
    "frequency_history": cadence.frequency_history,
    "due_recipients": cadence.due_recipients,
    "assemble_briefs": briefs.assemble_briefs,
}
PYTHON_ALLOWED = {"frequency_history", "due_recipients", "assemble_briefs"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_nested_loop_or_cartesian_join(spark, name):
    plan = plan_text(JOBS[name](spark, tables_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    if name not in PYTHON_ALLOWED:
        assert "EvalPython" not in plan and "MapInPandas" not in plan
