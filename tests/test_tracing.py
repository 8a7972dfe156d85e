"""Each movement message found again at every stage. All frames are made up for the tests."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from railpulse.plans import hourly, landing, tracing
from railpulse.session import workspace


def message(kind="0003", **body):
    return {"header": {"msg_type": kind}, "body": body}


def ms(text):
    return str(int(datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp() * 1000))


BODY = {"train_id": "T1", "actual_timestamp": ms("2024-08-25T23:59:59")}
FRAMES = [
    (1, [message(**BODY), message("0001"), message(**BODY), message(train_id="T2", planned_timestamp=ms("2024-08-24T01:00:00"))]),
    (2, [message(**BODY)]),  # redelivered
    (3, [message(train_id="T3", actual_timestamp="", planned_timestamp="soon")]),
    (4, []),
]
EXPECTED = {
    (1, 0, "2024-08-25", "23", "table"), (1, 2, "2024-08-25", "23", "table"), (1, 3, "2024-08-24", "01", "raw"),
    (2, 0, "2024-08-25", "23", "table"), (3, 0, "2024-08-26", "09", "raw"),
}


@pytest.fixture
def frames(spark):
    rows = [(i, json.dumps(body), datetime(2024, 8, 26, 9, tzinfo=UTC)) for i, body in FRAMES] + [(5, "[{", datetime(2024, 8, 26, 9, tzinfo=UTC))]
    return spark.createDataFrame(rows, "frame_id long, body string, received_at timestamp")


def test_messages_are_traced_through_the_whole_chain(spark, frames, tmp_path):
    frames.write.parquet(str(tmp_path / "feed_frames.parquet"))
    assert {tuple(r) for r in tracing.trace_movements(spark, str(tmp_path)).collect()} == EXPECTED


def test_lost_messages_show_where_they_were_last(spark, frames):
    work = workspace(spark, "lossy")
    published = landing.frames_as_topic(frames, trace=tracing.TRACE).where("offset != 2 << 24")
    kept = published.where(~F.col("value").cast("string").contains("1-2"))
    landing.land_raw(kept, f"{work}/raw")
    hourly.run_hours(spark, f"{work}/raw", f"{work}/processed", "lossy", f"{work}/table", [("2024-08-24", "01")], extra=[tracing.TRACE])
    found = tracing.trace_messages(frames, published, landing.read_landed(spark, f"{work}/raw"), spark.table("lossy"))
    assert {(r.frame_id, r.msg_index): r.last_stage for r in found.collect()} == {
        (1, 0): "raw", (1, 2): "topic", (1, 3): "raw", (2, 0): "feed", (3, 0): "raw",
    }


def test_a_table_takes_up_a_field_that_newer_messages_carry(spark, frames):
    work = workspace(spark, "new-field")
    args = (spark, f"{work}/raw", f"{work}/processed", "new_field", f"{work}/table")
    landing.land_raw(landing.frames_as_topic(frames.where("frame_id = 1")), f"{work}/raw")
    hourly.run_hours(*args)
    assert "trace_id" not in spark.table("new_field").columns
    later = frames.where("frame_id = 2").withColumn("body", F.replace("body", F.lit(BODY["actual_timestamp"]), F.lit(ms("2024-08-26T03:00:00"))))
    landing.land_raw(landing.frames_as_topic(later, trace="trace_id"), f"{work}/raw")
    hourly.run_hours(*args, [("2024-08-26", "03")], extra=["trace_id"])
    assert sorted((r.dt, r.trace_id or "") for r in spark.table("new_field").collect()) == [("2024-08-25", ""), ("2024-08-25", ""), ("2024-08-26", "2-0")]
    # A later load without the field still fits the table.
    hourly.run_hours(*args, [("2024-08-26", "03")])
    assert spark.table("new_field").where("trace_id is not null").count() == 0 and spark.table("new_field").count() == 3
