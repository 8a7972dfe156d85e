"""Physical plans: broadcast joins, filters reaching the scan, pruned columns, no Python in the hot path."""

from __future__ import annotations

from railpulse.plans import feed_jobs, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_join_is_a_broadcast_hash_join(spark, sf0001):
    text = plan(reports.fct_movements(spark, sf0001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_recent_window_reaches_the_parquet_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        text = plan(reports.top_late_company(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line for line in text.splitlines() if "movements.parquet" in line][0]
    assert "GreaterThanOrEqual(actual_timestamp,2026-10-26" in pushed
    assert "EqualTo(variation_status,LATE)" in pushed
    assert "TakeOrderedAndProject" in text


def test_scans_read_only_the_columns_used(spark, sf0001):
    text = plan(reports.top_off_route_train(spark, sf0001))
    scan = [line for line in text.splitlines() if "movements.parquet" in line and "ReadSchema" in line]
    assert scan and "gbtt_timestamp" not in scan[0] and "train_file_address" not in scan[0]


def test_no_python_evaluation_in_report_plans(spark, sf0001):
    jobs = [
        reports.peak_late_hour, reports.never_late_trains, reports.train_status_history, reports.dq_report,
        feed_jobs.decode_messages, feed_jobs.feed_to_topic, feed_jobs.frame_message_types, feed_jobs.encode_messages,
    ]
    for job in jobs:
        text = plan(job(spark, sf0001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_loaded_table_window_prunes_hour_partitions(spark, tmp_path):
    from railpulse.operators import facts

    rows = [("2026-10-20", "05", "a"), ("2026-10-27", "06", "b")]
    spark.createDataFrame(rows, "dt string, hour string, train_id string").write.partitionBy("dt", "hour").parquet(
        str(tmp_path / "t")
    )
    table = spark.read.schema("train_id string, dt string, hour string").parquet(str(tmp_path / "t"))
    pruned = facts.loaded_since(table, "2026-10-29", 3)
    text = plan(pruned)
    scan = [line for line in text.splitlines() if "PartitionFilters" in line][0]
    assert "dt" in scan.split("PartitionFilters:")[1].split("]")[0]
    assert [r.train_id for r in pruned.collect()] == ["b"]


def test_reports_shuffle_once_on_their_group_keys(spark, sf0001):
    one_shuffle = [
        reports.never_late_trains, reports.company_status_counts, reports.company_punctuality,
        reports.late_by_hour, reports.top_off_route_train, reports.status_timeseries,
        reports.approx_distinct_trains_by_company,
    ]
    for job in one_shuffle:
        text = plan(job(spark, sf0001))
        assert text.count("Exchange hashpartitioning") == 1, job.__name__
        assert "SortMergeJoin" not in text and "CartesianProduct" not in text, job.__name__
    # Exact distinct counts use the two-phase distinct plan: one more exchange, of partial rows.
    for job in (reports.distinct_trains_by_company, reports.train_day_summary):
        assert plan(job(spark, sf0001)).count("Exchange hashpartitioning") == 2, job.__name__
