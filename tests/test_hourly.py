"""The hourly batch on a small raw zone the test writes: transform, load, rerun, audit.

The raw lines are made up for the test; one is broken JSON, one sits in the
wrong folder and one hour holds only rows of another hour.
"""

from __future__ import annotations

import json
import os

import pytest

from railpulse.plans import hourly
from railpulse.session import workspace


def line(actual, train, **extra):
    return json.dumps({"actual_timestamp": actual, "train_id": train, "toc_id": "06", **extra})


RAW = {
    ("2024-08-25", "05", "batch-1.json"): [
        line("2024-08-25 06:10:00+01:00", "T1"),
        line("2024-08-25T05:20:00Z", "T2", unknown_key=1),
        line("2024-08-25 06:10:00+01:00", "T1"),
        '{"actual_timestamp": "2024-08-25 06:1',
    ],
    ("2024-08-25", "05", "batch-2.json"): [line("2024-08-25 07:30:00+01:00", "T3")],
    ("2024-08-25", "06", "batch-3.json"): [line("None", "T4", planned_timestamp="2024-08-25 07:00:00+01:00")],
}


def write_raw(root):
    for (dt, hour, name), lines in RAW.items():
        folder = os.path.join(root, f"dt={dt}", f"hour={hour}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    return root


@pytest.fixture()
def zones(spark):
    return write_raw(workspace(spark, "raw")), workspace(spark, "processed"), workspace(spark, "table")


def snapshot(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r))


def test_transform_rerun_changes_nothing(spark, zones):
    raw, processed, _ = zones
    assert hourly.transform_hours(spark, raw, processed)
    first = snapshot(hourly.read_processed(spark, processed))
    assert len(first) == 6
    assert hourly.transform_hours(spark, raw, processed, [("2024-08-25", "05")])
    assert snapshot(hourly.read_processed(spark, processed)) == first
    assert not hourly.transform_hours(spark, raw, processed, [("2024-08-25", "09")])


def test_run_loads_rows_of_their_own_hour_and_audits(spark, zones):
    raw, processed, location = zones
    audit = {(r.dt, r.hour): tuple(r)[2:] for r in hourly.run_hours(spark, raw, processed, "t_run", location).collect()}
    assert audit == {("2024-08-25", "05"): (2, 5, 3, 2), ("2024-08-25", "06"): (1, 1, 0, 1)}
    table = hourly.read_table(spark, "t_run")
    assert sorted(r.train_id for r in table.collect()) == ["T1", "T1", "T2"]
    before = snapshot(table)
    hourly.run_hours(spark, raw, processed, "t_run", location, [("2024-08-25", "05"), ("2024-08-25", "06")])
    assert snapshot(hourly.read_table(spark, "t_run")) == before


def test_load_clears_an_hour_whose_rows_all_left(spark, zones):
    raw, processed, location = zones
    hourly.transform_hours(spark, raw, processed)
    hourly.load_hours(spark, processed, "t_clear", location)
    assert hourly.read_table(spark, "t_clear").count() == 3
    moved = hourly.read_processed(spark, processed, [("2024-08-25", "05")]).withColumn("train_id", hourly.F.lit("X"))
    moved = moved.withColumn("actual_timestamp", hourly.F.lit(None).cast("timestamp"))
    hourly.overwrite_hours(spark, moved, processed)
    audit = hourly.load_hours(spark, processed, "t_clear", location, [("2024-08-25", "05")]).collect()
    assert [(r.rows_read, r.rows_loaded) for r in audit] == [(5, 0)]
    assert hourly.read_table(spark, "t_clear").count() == 0


def test_run_one_hour_by_partition_id(spark, zones):
    raw, processed, location = zones
    audit = hourly.run_hour(spark, raw, processed, "t_one", location, "2024082505").collect()
    assert [(r.dt, r.hour, r.rows_loaded) for r in audit] == [("2024-08-25", "05", 3)]
    assert hourly.read_table(spark, "t_one").count() == 3
    assert hourly.hour_of("2026102501") == ("2026-10-25", "01")


def test_load_creates_the_named_database(spark, zones):
    raw, processed, location = zones
    hourly.run_hours(spark, raw, processed, "rail_test.movements", location)
    assert hourly.read_table(spark, "rail_test.movements").count() == 3
