"""Run planning on runs and stations built here (made up for the test)."""

import datetime as dt

import pytest

from gaugeworks.functions.cells import unify_number_marks
from gaugeworks.sources.tables import POLL_RUNS_SCHEMA, STATIONS_SCHEMA

UTC = dt.timezone.utc


@pytest.fixture
def runs(spark):
    return spark.createDataFrame(
        [
            ("r1", "c1", "html", dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 5, 0, tzinfo=UTC)),
            ("r2", "c2", "html", dt.date(2024, 3, 1), dt.datetime(2024, 3, 3, 23, 30, tzinfo=UTC)),
        ],
        POLL_RUNS_SCHEMA,
    )


@pytest.fixture
def stations(spark):
    return spark.createDataFrame(
        [
            ("10", "A", "dam", "c1", 60, True),
            ("20", "B", "dam", None, 5, True),
            ("30", "C", "dam", "c2", 60, False),
        ],
        STATIONS_SCHEMA,
    )


def test_number_marks_must_differ():
    with pytest.raises(ValueError):
        unify_number_marks(None, thousands=",", decimal=",")
