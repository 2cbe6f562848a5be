"""Steps that hold much more than they read are dealt out by their number of rows."""

import pytest

from briefkit.operators import paths, traffic
from briefkit.operators.tasks import tasks_for
from briefkit.sources.tables import read_table
from tests.support import tables_dir


def test_tasks_grow_with_the_rows(spark):
    fewest = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert tasks_for(spark.range(0), 10) == fewest
    assert tasks_for(spark.range(1000), 10) == 101


@pytest.mark.parametrize("module, job", [(paths, "page_paths"), (traffic, "distinct_events"), (traffic, "traffic_cube")])
def test_job_is_dealt_out_by_rows(spark, monkeypatch, module, job):
    asked = []

    def counted(rows, rows_per_task):
        asked.append(rows.count())
        return 13

    events = read_table(spark, tables_dir("sf0.001"), "web_events")
    usual = getattr(module, job)(events).collect()
    monkeypatch.setattr(module, "tasks_for", counted)
    other = getattr(module, job)(events)
    assert len(asked) == 1 and asked[0] > 100
    assert len(other.collect()) == len(usual) > 0
