"""Traffic forecasts: better than last week's value, and blind to what comes later."""

import math
from datetime import date, timedelta

from pyspark.sql import functions as F

from briefkit.operators.forecast import traffic_forecast
from briefkit.plans import traffic as plans
from tests.support import tables_dir

SCHEMA = "event_date date, metric string, label string, value bigint"
LAST = date(2024, 6, 30)


def rows_of(df):
    return {(row.event_date, row.metric, row.label): (row.actual, row.forecast) for row in df.collect()}


def test_beats_last_week(spark):
    path = tables_dir("sf0.01")
    values = {(row.event_date, row.metric, row.label): row.value for row in plans.daily_traffic_metrics(spark, path).collect()}
    forecasts = rows_of(plans.traffic_forecast(spark, path))
    last = max(day for day, *_ in values)
    wanted = set()
    for week in range(5):
        start = last + timedelta(days=1 - 7 * week)
        seen = {key[1:] for key in values if 1 <= (start - key[0]).days <= 28}
        wanted |= {(start + timedelta(days=day), *label) for day in range(7) for label in seen}
    assert set(forecasts) == wanted
    errors = {}
    for (day, metric, label), (actual, forecast) in forecasts.items():
        assert math.isfinite(forecast) and forecast >= 0
        assert actual == (None if day > last else values.get((day, metric, label), 0))
        if actual is not None:
            ours, naive = errors.get(metric, (0, 0))
            before = values.get((day - timedelta(days=7), metric, label), 0)
            errors[metric] = ours + (forecast - actual) ** 2, naive + (before - actual) ** 2
    assert set(errors) == {"pageviews", "countries", "sources"}
    assert all(ours < 0.8 * naive for ours, naive in errors.values())


def test_blind_to_later_values(spark):
    days = [LAST - timedelta(days=back) for back in range(70)]
    rows = [(day, "sources", label, 5 + 3 * day.weekday() + day.day % size) for day in days for label, size in (("a", 3), (None, 5))]
    before = rows_of(traffic_forecast(spark.createDataFrame(rows, SCHEMA)))
    changed = spark.createDataFrame(rows, SCHEMA).withColumn(
        "value", F.when(F.col("event_date") > F.lit(LAST - timedelta(days=14)), F.col("value") * 100).otherwise(F.col("value")))
    after = rows_of(traffic_forecast(changed))
    assert set(before) == set(after)
    for key in before:
        if key[0] <= LAST - timedelta(days=7):
            assert math.isclose(before[key][1], after[key][1])
    assert any(before[key][1] != after[key][1] for key in before)


def test_exact_rhythm_and_short_tables(spark):
    steady = [(LAST - timedelta(days=back), "pageviews", "a", 10 * (1 + (LAST - timedelta(days=back)).weekday())) for back in range(21)]
    for (day, *_), (_, forecast) in rows_of(traffic_forecast(spark.createDataFrame(steady, SCHEMA))).items():
        # The first week is forecast from nothing and is left out; each later one repeats the one before.
        assert math.isclose(forecast, 10 * (1 + day.weekday()))
    single = rows_of(traffic_forecast(spark.createDataFrame([(LAST, "pageviews", None, 4)], SCHEMA)))
    assert single == {(LAST + timedelta(days=day), "pageviews", None): (None, 4.0) for day in range(1, 8)}
    assert traffic_forecast(spark.createDataFrame([], SCHEMA)).count() == 0
