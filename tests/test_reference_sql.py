"""Every job with a reference SQL query returns the same rows as DuckDB."""

import pytest

from briefkit.plans import briefs, cadence, news, reference_sql, traffic
from briefkit.streaming import articles as article_streams
from briefkit.streaming import overdue
from briefkit.streaming import traffic as traffic_streams
from tests.support import difference, duckdb_rows, spark_rows, tables_dir

JOBS = {}
for module in (traffic, news, cadence, briefs):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))
JOBS["effective_frequency"] = cadence.effective_frequency_of
JOBS["stream_traffic_metrics"] = traffic_streams.stream_traffic_metrics
JOBS["stream_scan_articles"] = article_streams.stream_scan_articles
JOBS["stream_article_dedup"] = article_streams.stream_article_dedup
JOBS["stream_overdue_replies"] = overdue.stream_overdue_replies

NAMES = sorted(reference_sql.all_queries())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    path = tables_dir(folder)
    got = spark_rows(JOBS[name](spark, path))
    want = duckdb_rows(reference_sql.query(name), path)
    assert got == want, difference(got, want)
