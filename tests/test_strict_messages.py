"""Messages that look like something else: texts that hold JSON, numbers, repeated keys. All are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from railpulse.functions.jsontext import reject_reason
from railpulse.sources import feed, topic

MESSAGE = '{"header":{"msg_type":"0003"},"body":{"train_id":"T1"}}'


def exploded(spark, body):
    frames = spark.createDataFrame([(1, body)], "frame_id long, body string").withColumn("received_at", F.current_timestamp())
    return [(r.msg_type, r.body) for r in feed.explode_frames(frames).collect()], feed.frame_message_counts(frames).first()


@pytest.mark.parametrize("text", [MESSAGE, " " + MESSAGE, "\n" + MESSAGE, "{}"])
def test_a_text_that_holds_a_message_is_none(spark, text):
    messages, counts = exploded(spark, f"[{json.dumps(text)},{MESSAGE}]")
    assert messages == [(None, None), ("0003", '{"train_id":"T1"}')]
    assert (counts.movement_count, counts.other_count) == (1, 1)


def test_a_unicode_escape_hides_no_message(spark):
    messages, _ = exploded(spark, '["\\u007b' + json.dumps(MESSAGE)[2:] + "]")
    assert messages == [(None, None)]


@pytest.mark.parametrize("body", ['"a text"', '"{\\"train_id\\":\\"T1\\"}"', '""', '{"body":"x"}', "null", "[1,2]", "7", "true"])
def test_bodies_are_json_text(spark, body):
    messages, _ = exploded(spark, f'[{{"header":{{"msg_type":"0003"}},"body": {body}}}]')
    assert messages == [("0003", None if body == "null" else body)]


def test_numbers_keep_their_digits(spark):
    value = '{"train_id": 1e2, "route":0.12345678901234567890, "toc_id":-0, "platform":"say \\"1e2\\": 1e2,", "line_ind":{"a":1}, "loc_stanox":[1], "event_type":true}'
    records = spark.createDataFrame([(0, 1, bytearray(value.encode()))], "partition int, offset long, value binary")
    found = topic.decode_messages(records).first()
    assert (found.train_id, found.route, found.toc_id, found.platform) == ("1e2", "0.12345678901234567890", "-0", 'say "1e2": 1e2,')
    assert (found.line_ind, found.loc_stanox, found.event_type, found.division_code) == ('{"a":1}', "[1]", "true", None)


def test_reasons_of_values_that_are_no_object(spark):
    values = {'[{"a":1,"a":2}]': "not_object", '{"a":1,"a":2}': None, "[1": "syntax", "7": "not_object", '"x"': "not_object", "[] 1": "syntax", "": "syntax"}
    rows = spark.createDataFrame([(v, bytearray(v.encode())) for v in values], "text string, value binary")
    assert {r.text: r.reason for r in rows.select("text", reject_reason("value").alias("reason")).collect()} == values
