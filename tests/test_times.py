"""Time conversion between epoch milliseconds, London local text and UTC instants."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railpulse.functions import times

# Epoch milliseconds, London text, UTC date and hour: winter, both clock
# changes, a fraction, a local date differing from the UTC date.
CASES = [
    (1704067200000, "2024-01-01 00:00:00+00:00", "2024-01-01", "00"),
    (1711846799000, "2024-03-31 00:59:59+00:00", "2024-03-31", "00"),
    (1711846800000, "2024-03-31 02:00:00+01:00", "2024-03-31", "01"),
    (1724562000123, "2024-08-25 06:00:00.123000+01:00", "2024-08-25", "05"),
    (1724628600000, "2024-08-26 00:30:00+01:00", "2024-08-25", "23"),
    (1729989000000, "2024-10-27 01:30:00+01:00", "2024-10-27", "00"),
    (1729992600000, "2024-10-27 01:30:00+00:00", "2024-10-27", "01"),
]


def test_epoch_to_london_text_and_utc_partition(spark):
    df = spark.createDataFrame([(str(c[0]),) for c in CASES], "ms string")
    instant = times.epoch_ms_to_instant("ms")
    out = df.select(
        times.london_text(instant).alias("local"),
        times.utc_date_text(instant).alias("dt"),
        times.utc_hour_text(instant).alias("hour"),
        times.parse_instant(times.london_text(instant)).alias("back"),
        instant.alias("instant"),
    ).collect()
    assert [(r.local, r.dt, r.hour) for r in out] == [c[1:] for c in CASES]
    assert all(r.back == r.instant for r in out)


def test_epoch_rejects_non_integers(spark):
    df = spark.createDataFrame([("",), ("None",), ("12.5",), ("abc",), (None,), ("1704067200000",)], "ms string")
    out = [r[0] for r in df.select(times.epoch_ms_to_instant("ms")).collect()]
    assert out[:5] == [None] * 5 and out[5] == dt.datetime(2024, 1, 1)


def test_parse_instant_accepts_only_full_iso_text(spark):
    texts = [
        ("2024-08-25T05:00:00Z", dt.datetime(2024, 8, 25, 5)),
        ("2024-08-25 05:00:00", dt.datetime(2024, 8, 25, 5)),
        ("2024-08-25 06:00:00+01:00", dt.datetime(2024, 8, 25, 5)),
        ("2024-08-25 01:00:00.5-04:00", dt.datetime(2024, 8, 25, 5, 0, 0, 500000)),
        ("2024", None),
        ("12:30:00", None),
        ("None", None),
        ("", None),
        ("N/A", None),
        ("2024-13-45 10:00:00", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    assert [r[0] for r in df.select(times.parse_instant("t")).collect()] == [e for _, e in texts]


def test_event_time_choice_falls_back_in_order(spark):
    rows = [
        ("2024-08-25 05:10:00", "2024-08-25 07:00:00", "actual", "05"),
        ("None", "2024-08-25 07:00:00", "planned", "07"),
        (None, "garbage", "ingest", "09"),
    ]
    df = spark.createDataFrame([(a, p) for a, p, _, _ in rows], "a string, p string").withColumn(
        "ingest", F.lit("2024-08-25 09:30:00").cast("timestamp")
    )
    chosen, basis = times.event_time_choice(F.col("a"), F.col("p"), F.col("ingest"))
    out = df.select(basis.alias("b"), times.utc_hour_text(chosen).alias("h")).collect()
    assert [(r.b, r.h) for r in out] == [(b, h) for _, _, b, h in rows]


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=2_145_916_800_000_000))
def test_london_text_round_trips_any_instant(spark, micros):
    df = spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("t"))
    out = df.select((times.parse_instant(times.london_text("t")) == F.col("t")).alias("same")).collect()
    assert out[0].same
