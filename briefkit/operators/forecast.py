"""Next week's traffic per label, with forecasts of past weeks to judge it by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weights of the last four weeks, the latest first: newer weeks say more about the next one.
WEEK_WEIGHTS = (0.4, 0.3, 0.2, 0.1)
SHOWN_WEEKS = 5
JUDGED_WEEKS = 4


def _total(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def traffic_forecast(daily: DataFrame) -> DataFrame:
    """Expected value per date, metric and label for the week after the last date and, as
    they would have been made then, for the four weeks before.

    ``daily`` has one row per date, metric and label with a value.  Two guesses are mixed.
    One is the label's own weighted mean of the same weekday in the last four weeks.  The
    other spreads the label's mean over the week as the whole metric is spread, which
    helps labels with few events.  How much the second counts is learned per metric from the
    errors in the four weeks before the forecast one.

    Weeks are counted back from the last date; week 0 is the coming one.  A value is moved to the
    four weeks that it helps to forecast, so each label and week is one group of at most 35 rows.
    """
    span = daily.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    age = F.datediff(last, "event_date")
    week, lags = F.floor(age / 7).cast("int") + 1, len(WEEK_WEIGHTS)
    moved = (daily.select("metric", "label", "value", week.alias("own_week"), (week * 7 - age - 1).alias("weekday"),
                          F.explode(F.sequence(F.lit(0), F.lit(lags))).alias("lag"))
             .withColumn("week", F.col("own_week") - F.col("lag"))
             .where(F.col("week").between(0, SHOWN_WEEKS + JUDGED_WEEKS - 1)))
    weight = F.get(F.array(F.lit(0.0), *map(F.lit, WEEK_WEIGHTS)), F.col("lag"))
    past = [F.sum(F.when(F.col("weekday") == day, F.col("value") * weight).otherwise(0.0)) for day in range(7)]
    came = [F.sum(F.when((F.col("weekday") == day) & (F.col("lag") == 0), F.col("value")).otherwise(0)) for day in range(7)]
    labels = (moved.groupBy("week", "metric", "label").agg(F.array(*past).alias("past"), F.array(*came).alias("came"))
              .where(F.exists("past", lambda value: value > 0)))
    # Dates before the table begins are unknown, not 0: they have no weight.
    begun = F.datediff(last, first)
    weeks = F.array(*(F.struct(F.lit(lag).alias("lag"), F.lit(share).alias("share")) for lag, share in enumerate(WEEK_WEIGHTS, 1)))
    known = F.transform(F.sequence(F.lit(0), F.lit(6)), lambda day: _total(F.transform(
        F.filter(weeks, lambda past: (F.col("week") + past["lag"]) * 7 - day - 1 <= F.col("begun")), lambda past: past["share"])))
    labels = (labels.withColumn("begun", begun).withColumn("known", known)
              .withColumn("mean", _total("past") / _total("known")))
    metrics = (labels.groupBy("week", "metric")
               .agg(F.array(*(F.sum(F.col("past")[day]) for day in range(7))).alias("all_past"), F.sum("mean").alias("all_mean")))
    days = (labels.join(metrics, ["week", "metric"])
            .select("week", "metric", "label", "mean", "known", "past", "came", "all_past", "all_mean",
                    F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day")))
    seen = F.get("known", F.col("day"))
    spread = F.col("mean") * F.when(seen > 0, F.get("all_past", F.col("day")) / seen / F.col("all_mean")).otherwise(1.0)
    guesses = (days.withColumn("spread", spread)
               .withColumn("own", F.when(seen > 0, F.get("past", F.col("day")) / seen).otherwise(F.col("spread")))
               .select("week", "metric", "label", "day", "own", "spread", F.get("came", F.col("day")).alias("actual")))
    # The mix with the smallest squared error solves one linear equation.
    apart = F.col("spread") - F.col("own")
    errors = (guesses.groupBy("week", "metric")
              .agg(F.sum((F.col("actual") - F.col("own")) * apart).alias("toward"), F.sum(apart * apart).alias("apart")))
    judged = Window.partitionBy("metric").orderBy("week").rangeBetween(1, JUDGED_WEEKS)
    learned = F.sum("toward").over(judged) / F.nullif(F.sum("apart").over(judged), F.lit(0.0))
    mix = errors.select("week", "metric", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(learned, F.lit(0.5)))).alias("mix"))
    return (guesses.where(F.col("week") < SHOWN_WEEKS).join(mix, ["week", "metric"])
            .select(F.date_add(last, F.col("day") + 1 - F.col("week") * 7).alias("event_date"), "metric", "label",
                    F.when(F.col("week") > 0, F.col("actual")).cast("long").alias("actual"),
                    (F.col("own") + F.col("mix") * apart).alias("forecast")))
