"""Worth of traffic sources: a chain solved by hand, and chains solved from the definition."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from briefkit.operators.attribution import source_attribution

SCHEMA = "user_pseudo_id string, session_id bigint, started_at timestamp, source_label string"


def visits_of(spark, journeys):
    """Visits of each visitor in the given order; every second one starts at the time of the one before."""
    start = datetime(2024, 5, 1)
    rows = [(f"u{user}", number, start + timedelta(hours=number // 2), label)
            for user, labels in enumerate(journeys) for number, label in enumerate(labels)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def found(spark, journeys):
    return {row.source_label: row[1:] for row in source_attribution(visits_of(spark, journeys)).collect()}


def expected_visits(journeys, without=()):
    """Visits per visitor when no visit may have a label of ``without``."""
    labels = list(dict.fromkeys(label for journey in journeys for label in journey))
    count = {label: sum(journey.count(label) for journey in journeys) for label in labels}
    first = np.array([sum(journey[0] == label for journey in journeys) / len(journeys) for label in labels])
    follows = np.array([[sum(pair == (a, b) for journey in journeys for pair in zip(journey, journey[1:])) / count[a]
                         for b in labels] for a in labels])
    for gone in without:
        first[labels.index(gone)] = 0
        follows[:, labels.index(gone)] = 0
    return float(first @ np.linalg.solve(np.eye(len(labels)) - follows, np.ones(len(labels))))


def test_chain_solved_by_hand(spark):
    # Of 4/3 visits per visitor, 1/3 remain without a and 2/3 without b.
    got = found(spark, [["a", "b"], ["a"], ["b"]])
    assert got == {"a": (2, pytest.approx(0.75), pytest.approx(0.6)), "b": (2, pytest.approx(0.5), pytest.approx(0.4))}


def test_random_chains(spark):
    draw = random.Random(3)
    journeys = [[draw.choice(["a / x", "b / y", None, "", "c / z"]) for _ in range(draw.choice([1, 1, 2, 5]))] for _ in range(40)]
    journeys += [["crawler / x"] * 300, ["once / x"]]
    got = found(spark, journeys)
    whole = expected_visits(journeys)
    lost = {label: 1 - expected_visits(journeys, [label]) / whole for label in got}
    assert {label for journey in journeys for label in journey} == set(got)
    for label, (visits, share, weight) in got.items():
        assert visits == sum(journey.count(label) for journey in journeys)
        assert share == pytest.approx(lost[label]) and weight == pytest.approx(lost[label] / sum(lost.values()))


def test_one_label_and_no_visits(spark):
    assert found(spark, [[None, None], [None]]) == {None: (3, pytest.approx(1), pytest.approx(1))}
    assert found(spark, [["a"]]) == {"a": (1, 1.0, 1.0)}
    assert source_attribution(visits_of(spark, [["a"]]).limit(0)).count() == 0
