"""Feed, topic and raw-line jobs against brute-force Python versions over the same tables.

The Python side reads the Parquet files with pyarrow and decodes each value
with the standard library, so it shares no code with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from railpulse.plans import feed_jobs
from railpulse.schemas import MOVEMENT_FIELDS, TIMESTAMP_FIELDS

LONDON = ZoneInfo("Europe/London")
UTC = dt.timezone.utc
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$", re.ASCII)
SCALES = ["sf0.01", "odd"]


def table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def naive(t):
    return None if t is None else t.astimezone(UTC).replace(tzinfo=None)


def london(t: dt.datetime) -> str:
    local = t.replace(tzinfo=UTC).astimezone(LONDON)
    offset = local.utcoffset()
    sign = "-" if offset < dt.timedelta(0) else "+"
    minutes = abs(int(offset.total_seconds())) // 60
    frac = f".{t.microsecond:06d}" if t.microsecond else ""
    return f"{local:%Y-%m-%d %H:%M:%S}{frac}{sign}{minutes // 60:02d}:{minutes % 60:02d}"


def epoch(text):
    if isinstance(text, str) and re.fullmatch(r"-?\d{1,15}", text, re.ASCII):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(text))
    return None


def instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    s = text.replace("Z", "+00:00")
    try:
        parsed = dt.datetime.fromisoformat(s)
    except ValueError:
        return None
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=UTC)
    return naive(parsed)


def frames(data_dir):
    for f in table(data_dir, "feed_frames"):
        try:
            messages = json.loads(f["body"])
        except ValueError:
            continue
        if isinstance(messages, list):
            yield f, messages


def text_of(v):
    return v if isinstance(v, str) or v is None else json.dumps(v)


def reject(value):
    if value is None:
        return "syntax"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "encoding"
    try:
        parsed = json.loads(text)
    except ValueError:
        return "syntax"
    return None if isinstance(parsed, dict) else "not_object"


def ordered(items):
    return sorted(items, key=lambda r: tuple((x is None, str(x)) for x in r))


def rows(df):
    return ordered(tuple(r) for r in df.collect())


@pytest.fixture(params=SCALES)
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_explode_and_count_frames(spark, data_dir):
    want, counts = [], []
    for f, messages in frames(data_dir):
        moves = 0
        for i, m in enumerate(messages):
            header = m.get("header") or {}
            want.append((f["frame_id"], i, text_of(header.get("msg_type")), epoch(header.get("msg_queue_timestamp"))))
            moves += header.get("msg_type") == "0003"
        counts.append((f["frame_id"], moves, len(messages) - moves))
    got = rows(feed_jobs.explode_frames(spark, data_dir).select("frame_id", "msg_index", "msg_type", "msg_queue_time"))
    assert got == ordered(want)
    assert rows(feed_jobs.filter_movements(spark, data_dir)) == ordered(counts)


def test_feed_to_topic_values(spark, data_dir):
    want = {}
    for f, messages in frames(data_dir):
        for i, m in enumerate(messages):
            if (m.get("header") or {}).get("msg_type") != "0003":
                continue
            body = m.get("body") or {}
            value = {}
            for k in MOVEMENT_FIELDS:
                v = text_of(body.get(k))
                v = None if v == "" else v
                if k in TIMESTAMP_FIELDS:
                    t = epoch(v)
                    v = london(t) if t is not None else None
                value[k] = v
            want[(f["frame_id"], i)] = value
    got = {(r.frame_id, r.msg_index): json.loads(r.value) for r in feed_jobs.feed_to_topic(spark, data_dir).collect()}
    assert got == want


def test_decode_and_reject_topic_records(spark, data_dir):
    records = table(data_dir, "topic_records")
    want_rejects, want_decoded = [], {}
    for r in records:
        reason = reject(r["value"])
        if reason:
            want_rejects.append((r["partition"], r["offset"], reason))
        else:
            obj = json.loads(r["value"].decode("utf-8"))
            want_decoded[(r["partition"], r["offset"])] = tuple(text_of(obj.get(k)) for k in MOVEMENT_FIELDS)
    assert rows(feed_jobs.reject_messages(spark, data_dir)) == ordered(want_rejects)
    got = {(r.partition, r.offset): tuple(r)[2:] for r in feed_jobs.decode_messages(spark, data_dir).collect()}
    assert got == want_decoded


def test_event_partitions_and_landing_lag(spark, data_dir):
    want, lag = {}, {}
    for r in table(data_dir, "topic_records"):
        if reject(r["value"]):
            continue
        obj = json.loads(r["value"].decode("utf-8"))
        actual, planned = instant(obj.get("actual_timestamp")), instant(obj.get("planned_timestamp"))
        chosen = actual or planned or naive(r["timestamp"])
        basis = "actual" if actual else "planned" if planned else "ingest"
        want[(r["partition"], r["offset"])] = (chosen.strftime("%Y-%m-%d"), chosen.strftime("%H"), basis)
        if actual:
            seconds = (naive(r["timestamp"]) - actual).total_seconds()
            hour = actual.replace(minute=0, second=0, microsecond=0)
            n, late, worst = lag.get(hour, (0, 0, None))
            lag[hour] = (n + 1, late + (seconds > 3600), seconds if worst is None else max(worst, seconds))
    got = {(r.partition, r.offset): (r.dt, r.hour, r.basis) for r in feed_jobs.event_partitions(spark, data_dir).collect()}
    assert got == want
    got_lag = {r.event_hour: (r.record_count, r.late_count, r.max_lag_seconds) for r in feed_jobs.landing_lag(spark, data_dir).collect()}
    assert got_lag.keys() == lag.keys()
    for k, (n, late, worst) in lag.items():
        assert got_lag[k][:2] == (n, late) and got_lag[k][2] == pytest.approx(worst, abs=1e-6)


def test_london_text_of_every_actual_time(spark, data_dir):
    instants = {naive(r["actual_timestamp"]) for r in table(data_dir, "movements") if r["actual_timestamp"]}
    got = {r.actual_timestamp: r.local_text for r in feed_jobs.uk_local_time(spark, data_dir).collect()}
    assert got == {t: london(t) for t in instants}


def test_parse_utc_and_raw_hour_audit(spark, data_dir):
    want, audit = {}, {}
    for r in table(data_dir, "raw_lines"):
        key = (r["dt"], r["hour"])
        files, n, bad, misfiled = audit.get(key, (set(), 0, 0, 0))
        files.add(r["file_name"])
        try:
            obj = json.loads(r["line"])
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            audit[key] = (files, n + 1, bad + 1, misfiled)
            continue
        text = text_of(obj.get("actual_timestamp"))
        t = instant(text)
        want[(r["dt"], r["hour"], r["file_name"], r["line_no"])] = (text, t)
        wrong = t is None or (t.strftime("%Y-%m-%d"), t.strftime("%H")) != key
        audit[key] = (files, n + 1, bad, misfiled + wrong)
    got = {(r.dt, r.hour, r.file_name, r.line_no): (r.actual_text, r.actual_utc) for r in feed_jobs.parse_utc(spark, data_dir).collect()}
    assert got == want
    got_audit = {(r.dt, r.hour): tuple(r)[2:] for r in feed_jobs.raw_hour_audit(spark, data_dir).collect()}
    assert got_audit == {k: (len(f), n, b, m) for k, (f, n, b, m) in audit.items()}


def test_encoded_messages_read_back_to_the_rows(spark, data_dir):
    movements = table(data_dir, "movements")
    got = sorted(
        (tuple(instant(v[k]) if k in TIMESTAMP_FIELDS else v[k] for k in MOVEMENT_FIELDS)
         for v in (json.loads(r.value) for r in feed_jobs.encode_messages(spark, data_dir).collect())),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )
    want = sorted(
        (tuple(naive(m[k]) if k in TIMESTAMP_FIELDS else m[k] for k in MOVEMENT_FIELDS) for m in movements),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )
    assert got == want
