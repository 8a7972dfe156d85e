"""Reruns, replays and interruptions: no hour, line or micro-batch gets lost.

All records are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from railpulse.functions.times import epoch_ms_to_instant, parse_instant
from railpulse.plans import hourly, reports
from railpulse.plans.landing import land_raw, read_landed
from railpulse.session import workspace
from railpulse.streaming import control, jobs

HOURS = ["2024-08-25T05", "2024-08-25T06"]


def records(spark, times, first=0):
    rows = [
        ("t", 0, first + i, json.dumps({"actual_timestamp": f"{t}:10:00Z", "train_id": f"T{first + i}"}).encode())
        for i, t in enumerate(times)
    ]
    found = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    return found.withColumn("timestamp", F.lit("2024-08-25 09:00:00").cast("timestamp")).select(
        "topic", "partition", "offset", "timestamp", F.lit(0).alias("timestampType"), F.lit(None).cast("binary").alias("key"), "value"
    )


def hours_of(spark, table):
    return {(r.hour, r.n) for r in spark.table(table).groupBy("hour").agg(F.count("*").alias("n")).collect()}


def test_loading_one_hour_keeps_the_others(spark):
    work = workspace(spark, "one-hour")
    land_raw(records(spark, [HOURS[0], HOURS[0], HOURS[1]]), f"{work}/raw")
    args = (spark, f"{work}/raw", f"{work}/processed", "one_by_one", f"{work}/table")
    for partition_id in ("2024082505", "2024082506", "2024082505"):
        hourly.run_hour(*args, partition_id)
    assert hours_of(spark, "one_by_one") == {("05", 2), ("06", 1)}
    spark.sql("DROP TABLE one_by_one")
    hourly.ensure_table(spark, "one_by_one", f"{work}/table")
    assert hours_of(spark, "one_by_one") == {("05", 2), ("06", 1)}


def test_batches_and_streams_share_a_zone(spark):
    work = workspace(spark, "shared-zone")
    records(spark, HOURS).write.parquet(f"{work}/topic")
    source = spark.readStream.schema(records(spark, HOURS).schema).parquet(f"{work}/topic")
    for query in jobs.start_landing(source, f"{work}/raw", f"{work}/rejects", f"{work}/checkpoints", available_now=True):
        control.drain(query)
    land_raw(records(spark, HOURS + HOURS[:1], first=10), f"{work}/raw")
    assert read_landed(spark, f"{work}/raw").count() == 5


def test_drain_tells_when_a_stream_has_not_ended(spark):
    query = spark.readStream.format("rate").load().writeStream.format("noop").start()
    with pytest.raises(TimeoutError):
        control.drain(query, timeout_s=1)
    control.stop_gracefully(query)


def test_loading_before_anything_is_processed_loads_nothing(spark):
    work = workspace(spark, "no-zone")
    assert hourly.load_hours(spark, f"{work}/none", "never_filled", f"{work}/table").count() == 0


def test_time_texts_are_taken_whole(spark):
    rows = [("1724562600000",), ("1724562600000\n",), ("9000000000000000",), ("99999999999999999999",), ("1e3",)]
    found = spark.createDataFrame(rows, "t string").select(epoch_ms_to_instant("t").isNotNull().alias("ok")).collect()
    assert [r.ok for r in found] == [True, False, True, False, False]
    rows = [("2024-08-25T05:10:00Z",), ("2024-08-25T05:10:00Z\n",)]
    found = spark.createDataFrame(rows, "t string").select(parse_instant("t").isNotNull().alias("ok")).collect()
    assert [r.ok for r in found] == [True, False]


def test_checks_report_missing_columns(spark, sf0001, tmp_path):
    movements = spark.read.parquet(f"{sf0001}/movements.parquet")
    movements.drop("event_type", "actual_timestamp").write.parquet(str(tmp_path / "movements.parquet"))
    spark.read.parquet(f"{sf0001}/operating_companies.parquet").write.parquet(str(tmp_path / "operating_companies.parquet"))
    assert not any(r.passed for r in reports.dq_schema(spark, str(tmp_path)).collect())
    report = reports.dq_report(spark, str(tmp_path)).collect()
    assert len(report) == 14 and sum(not r.passed for r in report) >= 6
