"""Outages and dwell times on small tables, with values at the edges of ranges. All rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

from railpulse.operators.dwells import dwell_times
from railpulse.operators.silences import topic_outages

START = datetime(2024, 8, 25, 5, tzinfo=UTC)


def test_outages_match_neighbours_in_time(spark):
    rng = random.Random(5)
    steps = [3600, 3600.000001, 7200, 7200.000001, 3599.999999, 0, 1, 1800, 9000, 100_000]
    rows = []
    for topic in ("a", "b", None):
        at = START
        for _ in range(300):
            at += timedelta(seconds=rng.choice(steps))
            rows += [(topic, at)] * rng.randint(1, 3)
    rows.append(("a", None))
    rng.shuffle(rows)
    expected = set()
    for topic in ("a", "b", None):
        times = sorted({at for t, at in rows if t == topic and at})
        for one, two in zip(times, times[1:], strict=False):
            gap = (two - one).total_seconds()
            if gap > 3600:
                expected.add((topic, one, two, gap, "error" if gap > 7200 else "warn"))
    found = topic_outages(spark.createDataFrame(rows, "topic string, timestamp timestamp")).collect()
    assert {(r.topic, r.outage_start.astimezone(UTC), r.outage_end.astimezone(UTC), r.outage_seconds, r.status) for r in found} == expected
    assert len(found) == len(expected) > 100


def test_dwells_take_the_first_departure_after_the_first_arrival(spark):
    def call(train, place, event, seconds):
        return train, place, event, None if seconds is None else START + timedelta(seconds=seconds)

    rows = [
        call("T1", "A", "DEPARTURE", 0),  # before it arrives
        call("T1", "A", "ARRIVAL", 60), call("T1", "A", "DEPARTURE", 90.9), call("T1", "A", "DEPARTURE", 600),
        call("T1", "A", "ARRIVAL", 500),  # a later visit
        call("T2", "A", "ARRIVAL", 60), call("T2", "A", "DEPARTURE", 60),  # at the same time
        call("T3", "A", "ARRIVAL", 60), call("T3", "A", "departure", 70), call("T3", "A", "DEPARTURE ", 70),
        call("T4", "A", "DEPARTURE", 70), call(None, "A", "ARRIVAL", 1), call("T5", None, "ARRIVAL", 1), call("T5", "A", "ARRIVAL", None),
    ]
    table = "train_id string, loc_stanox string, event_type string, actual_timestamp timestamp"
    for given in (rows, rows[::-1] * 3):
        found = dwell_times(spark.createDataFrame(given, table)).collect()
        assert sorted((r.train_id, r.loc_stanox, r.departed_at and (r.departed_at.astimezone(UTC) - START).total_seconds(), r.dwell_seconds) for r in found) == [
            ("T1", "A", 90.9, 30), ("T2", "A", 60, 0), ("T3", "A", None, None),
        ]
