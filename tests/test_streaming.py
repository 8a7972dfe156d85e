"""Streams give the same result as the batch jobs, across a stop and a restart.

Topic messages and movements here are made up for the test.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from railpulse.plans.landing import landable_lines, read_landed
from railpulse.session import workspace
from railpulse.sources import topic
from railpulse.streaming import control, jobs
from railpulse.streaming.sources import parquet_stream


def topic_files(spark, folder, pieces=4):
    values = []
    for i in range(40):
        hour = i % 5
        values.append(json.dumps({"actual_timestamp": f"2024-08-25 {hour:02d}:30:00+01:00", "train_id": f"T{i}"}))
    values += ["{bad", "[1]"]
    rows = [("movements", i % 3, i, f"2024-08-25 {i % 24:02d}:00:00", bytearray(v.encode())) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, ts string, value binary").selectExpr(
        "topic", "partition", "offset", "cast(ts as timestamp) as timestamp", "0 as timestampType",
        "cast(null as binary) as key", "value"
    )
    df.repartitionByRange(pieces, "offset").write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def test_landing_stream_equals_batch_across_restart(spark):
    work = workspace(spark, "stream-test")
    batch = topic_files(spark, f"{work}/topic")

    def start(available_now):
        stream = parquet_stream(spark, f"{work}/topic", batch.schema, max_files=1)
        return jobs.start_landing(stream, f"{work}/raw", f"{work}/rejects", f"{work}/cp",
                                  available_now=available_now, interval="1 second")

    for q in start(False):
        control.run_batches(q, 2)
    for q in start(True):
        control.drain(q)
    landed = sorted(tuple(r) for r in read_landed(spark, f"{work}/raw").collect())
    assert landed == sorted(tuple(r) for r in landable_lines(batch).collect())
    rejects = sorted(tuple(r) for r in spark.read.parquet(f"{work}/rejects").collect())
    assert rejects == sorted(tuple(r) for r in topic.reject_messages(batch).collect())


def test_status_counts_stream_does_not_double_count(spark):
    work = workspace(spark, "status-test")
    rows = [(f"2024-08-25 {i % 6:02d}:{i % 60:02d}:00", ["LATE", "ON TIME", None][i % 3]) for i in range(60)]
    df = spark.createDataFrame(rows, "ts string, variation_status string").selectExpr(
        "cast(ts as timestamp) as actual_timestamp", "variation_status"
    )
    df.repartition(5).write.mode("overwrite").parquet(f"{work}/in")

    def start(available_now):
        stream = parquet_stream(spark, f"{work}/in", df.schema, max_files=1)
        return jobs.start_status_counts(stream, f"{work}/counts", f"{work}/cp", available_now=available_now,
                                        interval="1 second", compact_every=2)

    control.run_batches(start(False), 2)
    control.drain(start(True))
    assert jobs.latest_generation(spark, f"{work}/counts") >= 2
    got = sorted(tuple(r) for r in jobs.read_status_counts(spark, f"{work}/counts").collect())
    want = sorted(
        tuple(r) for r in df.groupBy(F.date_trunc("hour", "actual_timestamp"), "variation_status").count().collect()
    )
    assert got == want
