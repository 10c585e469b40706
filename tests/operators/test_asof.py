"""Tests for the forward as-of join, checked against a brute-force search."""

import random
from datetime import datetime, timedelta

import pytest

from mergeproof.operators.asof import join_first_within
from tests.support import to_multiset, configured, table

HOUR = timedelta(hours=1)


@pytest.fixture(autouse=True)
def new_york(spark):
    """Use a session time zone with a DST gap from 02:00 to 03:00 on 10 March 2024."""
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield


def test_ignores_session_time_zone():
    events_df = table("key int, asked timestamp_ntz", (1, "2024-03-10T01:50:00"))
    responses_df = table("key int, answered timestamp_ntz", (1, "2024-03-10T02:10:00"))
    joined_df = join_first_within(
        events_df, responses_df, "key", "asked", "answered", HOUR
    )
    assert joined_df.first().answered == datetime(2024, 3, 10, 2, 10)


@pytest.mark.parametrize(
    "start", [datetime(2024, 3, 9, 20), datetime(1969, 12, 31, 20)]
)
def test_matches_earliest_response_within_tolerance(spark, start):
    rng = random.Random(5)
    timestamps = [None, *[start + timedelta(minutes=20 * step) for step in range(30)]]
    events, responses = (
        [
            (rng.choice(["a", "b", "c", None]), rng.choice(timestamps))
            for _ in range(size)
        ]
        for size in (120, 30)
    )

    def find_first_response(key, event_ts):
        candidates = [
            ts
            for response_key, ts in responses
            if key and event_ts and ts and response_key == key
        ]
        return min(
            (ts for ts in candidates if event_ts <= ts <= event_ts + HOUR), default=None
        )

    joined_df = join_first_within(
        spark.createDataFrame(events, "key string, asked timestamp_ntz"),
        spark.createDataFrame(responses, "key string, answered timestamp_ntz"),
        "key",
        "asked",
        "answered",
        HOUR,
    )
    assert to_multiset(joined_df) == to_multiset(
        (*event, find_first_response(*event)) for event in events
    )
