"""Property: topic records split exactly into decoded rows and rejects, with the reasons
a strict standard-library parser gives. The records are generated for the test."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from railpulse.sources import topic

json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(max_size=8),
    lambda children: st.lists(children, max_size=4) | st.dictionaries(st.text(max_size=6), children, max_size=4),
    max_leaves=12,
)


@st.composite
def record_values(draw):
    doc = json.dumps(draw(json_values), ensure_ascii=draw(st.booleans()))
    kind = draw(st.sampled_from(["as_is", "object", "truncate", "junk", "quotes", "spaces", "bytes", "none"]))
    if kind == "object":
        doc = json.dumps({"train_id": draw(st.text(max_size=5)), "v": draw(json_values)})
    elif kind == "truncate" and len(doc) > 1:
        doc = doc[: draw(st.integers(min_value=0, max_value=len(doc) - 1))]
    elif kind == "junk":
        doc = doc + draw(st.sampled_from([" x", ",", "}", "]", " {}", "\x00"]))
    elif kind == "quotes":
        doc = doc.replace('"', "'")
    elif kind == "spaces":
        doc = " \t\n" + doc + "\r\n "
    elif kind == "bytes":
        return draw(st.binary(max_size=12))
    elif kind == "none":
        return None
    return doc.encode("utf-8", "surrogatepass")


def strict_reason(value: bytes | None) -> str | None:
    if value is None:
        return "syntax"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "encoding"

    def no_constants(name):
        raise ValueError(name)

    try:
        parsed = json.loads(text, parse_constant=no_constants)
    except (ValueError, RecursionError):
        return "syntax"
    return None if isinstance(parsed, dict) else "not_object"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(record_values(), min_size=20, max_size=60))
def test_rejects_and_decoded_partition_the_records(spark, values):
    rows = [("movements", 0, i, bytearray(v) if v is not None else None) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary").selectExpr(
        "topic", "partition", "offset", "timestamp'2026-10-05 00:00:00' as timestamp", "0 as timestampType",
        "cast(null as binary) as key", "value"
    )
    rejects = {r.offset: r.reason for r in topic.reject_messages(records).collect()}
    decoded = {r.offset for r in topic.decode_messages(records).collect()}
    assert not (decoded & rejects.keys())
    assert decoded | rejects.keys() == set(range(len(values)))
    for i, v in enumerate(values):
        assert rejects.get(i) == strict_reason(v), (v, rejects.get(i))
