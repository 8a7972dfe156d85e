"""Feed frames and topic messages: decoding, rejects and the hour each record is filed under.

All frames and messages here are made up for the test.
"""

from __future__ import annotations

import json

from railpulse.plans.landing import landable_lines
from railpulse.schemas import MOVEMENT_FIELDS
from railpulse.sources import feed, topic


def body(**fields):
    base = {f: "" for f in MOVEMENT_FIELDS}
    base.update(fields)
    return base


def msg(msg_type, b, queue="1724562000000"):
    return {"header": {"msg_type": msg_type, "msg_queue_timestamp": queue}, "body": b}


def frames_df(spark, frames):
    return spark.createDataFrame(
        [(i, f"m{i}", body_text) for i, body_text in enumerate(frames)], "frame_id bigint, message_id string, body string"
    ).selectExpr("frame_id", "message_id", "current_timestamp() as received_at", "body")


def test_frames_keep_movements_and_count_the_rest(spark):
    moving = body(actual_timestamp="1724562000123", route="2", direction_ind="UP", toc_id="06")
    absent = {k: v for k, v in body(toc_id="23").items() if k != "gbtt_timestamp"}
    frames = [
        json.dumps([msg("0003", moving), msg("0001", {"x": 1}), msg("0003", absent)]),
        "[]",
        '[{"header": {"msg_type": "0003"}, "body": {"actual_ti',
        '[{"header": {"msg_type": "0001"}}] trailing',
        '[7, {"header": {"msg_type": "0003"}, "body": {"train_id": "T9"}}]',
    ]
    df = frames_df(spark, frames)
    counts = sorted(tuple(r) for r in feed.frame_message_counts(df).collect())
    assert counts == [(0, 2, 1), (1, 0, 0), (4, 1, 1)]
    untyped = [r for r in feed.explode_frames(df).collect() if r.frame_id == 4 and r.msg_index == 0]
    assert len(untyped) == 1 and untyped[0].msg_type is None and untyped[0].body is None
    out = {r.msg_index: r for r in feed.normalize_movements(df).where("frame_id = 0").collect()}
    assert sorted(out) == [0, 2]
    assert out[0].actual_timestamp == "2024-08-25 06:00:00.123000+01:00"
    assert out[0].route == "2" and out[0].direction_ind == "UP"
    assert out[0].gbtt_timestamp is None and out[2].gbtt_timestamp is None
    assert out[0].current_train_id is None
    values = [json.loads(r.value) for r in feed.feed_to_topic(df).collect()]
    assert all(set(v) == set(MOVEMENT_FIELDS) for v in values)


def records_df(spark, values):
    rows = [("movements", 0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary").selectExpr(
        "topic", "partition", "offset", "timestamp'2024-08-25 09:30:00' as timestamp", "0 as timestampType",
        "cast(null as binary) as key", "value"
    )


def test_rejects_and_decoded_rows_partition_the_input(spark):
    good = json.dumps({"actual_timestamp": "2024-08-25 06:00:00+01:00", "train_id": "T1", "extra": 5}).encode()
    values = [good, b"{bad", b"[1]", b"42", b"", None, b'{"a": "\xff"}', b'  {"train_id": 7}  ', b'{"a":1} x', good,
              b"{'a': 1}", b"null", b'{"a": "x\ty"}']
    df = records_df(spark, [bytearray(v) if v is not None else None for v in values])
    rejects = {r.offset: r.reason for r in topic.reject_messages(df).collect()}
    assert rejects == {1: "syntax", 2: "not_object", 3: "not_object", 4: "syntax", 5: "syntax",
                       6: "encoding", 8: "syntax", 10: "syntax", 11: "not_object", 12: "syntax"}
    decoded = {r.offset: r for r in topic.decode_messages(df).collect()}
    assert sorted(decoded) == [0, 7, 9]
    assert decoded[7].train_id == "7" and decoded[0].actual_timestamp == "2024-08-25 06:00:00+01:00"
    assert len(rejects) + len(decoded) == len(values)


def test_event_partition_prefers_actual_then_planned_then_arrival(spark):
    values = [
        {"actual_timestamp": "2024-08-26 00:30:00+01:00", "planned_timestamp": "2024-08-26 03:00:00+01:00"},
        {"actual_timestamp": "None", "planned_timestamp": "2024-08-25T07:15:00Z"},
        {"actual_timestamp": "", "planned_timestamp": None},
        {"planned_timestamp": "2024-08-25 05:00:00"},
    ]
    df = records_df(spark, [bytearray(json.dumps(v).encode()) for v in values])
    out = sorted((r.offset, r.dt, r.hour, r.basis) for r in topic.event_partitions(df).collect())
    assert out == [
        (0, "2024-08-25", "23", "actual"),
        (1, "2024-08-25", "07", "planned"),
        (2, "2024-08-25", "09", "ingest"),
        (3, "2024-08-25", "05", "planned"),
    ]


def test_landed_line_keeps_every_key_and_value(spark):
    payload = {"actual_timestamp": "2024-08-25 06:00:00+01:00", "producer_version": 2, "route": None}
    pretty = json.dumps(payload, indent=2).encode()
    df = records_df(spark, [bytearray(pretty), bytearray(pretty)])
    out = landable_lines(df).collect()
    assert len(out) == 2
    assert all("\n" not in r.line and json.loads(r.line) == payload for r in out)
    assert {(r.dt, r.hour) for r in out} == {("2024-08-25", "05")}
