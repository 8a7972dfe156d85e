"""Frame bodies that are not standard JSON arrays, and ranges of hours. All bodies are made up for the tests."""

from railpulse.functions.jsontext import is_json_array
from railpulse.plans.hourly import hours_between


def test_only_standard_arrays_are_frame_bodies(spark):
    expected = {
        '[{"a": "b"}]': True,
        ' [1, [2], {"a": {"a": 1}}]\n': True,
        "[]": True,
        "[{'a': 'b'}]": False,
        '[{"a": "b\tc"}]': False,
        '[1] [2]': False,
        '{"a": [1]}': False,
        "": False,
    }
    rows = spark.createDataFrame([(t,) for t in expected], "t string")
    assert {r.t: r.ok for r in rows.select("t", is_json_array("t").alias("ok")).collect()} == expected


def test_hours_between_includes_both_ends():
    assert hours_between("2026102423", "2026102501") == [("2026-10-24", "23"), ("2026-10-25", "00"), ("2026-10-25", "01")]
    assert hours_between("2026102501", "2026102500") == []
