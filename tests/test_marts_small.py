"""Marts on a small hand-built table set with the awkward cases spelled out.

Companies: code 88 is listed twice, code 99 is unknown. Movements include a
NULL status, a future date and two LATE rows straddling midnight.
"""

from __future__ import annotations

import datetime as dt

import pytest

from railpulse.operators import facts, marts, overview, quality

COMPANIES = [("06", "Alpha"), ("23", "Beta"), ("88", "Gamma"), ("88", "Delta")]

MOVEMENTS = [
    ("DEPARTURE", "2024-08-21 23:10:00", "AUTOMATIC", "A", "LATE", "23"),
    ("ARRIVAL", "2024-08-21 23:59:59", "AUTOMATIC", "A", "LATE", "23"),
    ("ARRIVAL", "2024-08-23 08:00:00", "AUTOMATIC", "A", "LATE", "23"),
    ("ARRIVAL", "2024-08-22 00:00:00", "AUTOMATIC", "B", "LATE", "06"),
    ("DEPARTURE", "2024-08-22 00:30:00", "MANUAL", "B", "LATE", "06"),
    ("ARRIVAL", "2024-08-22 09:00:00", "AUTOMATIC", "C", "LATE", "88"),
    ("DEPARTURE", "2024-08-25 10:00:00", "AUTOMATIC", "D", "ON TIME", "88"),
    ("DEPARTURE", "2024-08-25 10:05:00", "AUTOMATIC", "E", "ON TIME", "99"),
    ("ARRIVAL", "2024-08-26 01:00:00", "AUTOMATIC", "E", "ON TIME", "99"),
    ("ARRIVAL", "2024-08-25 11:00:00", "MANUAL", "F", "OFF ROUTE", "23"),
    ("ARRIVAL", "2024-08-25 12:00:00", "AUTOMATIC", "F", "EARLY", "06"),
    ("ARRIVAL", "2024-08-25 13:00:00", "AUTOMATIC", "G", None, "23"),
]

AS_OF = "2024-08-25"


@pytest.fixture(scope="module")
def fact(spark):
    companies = spark.createDataFrame(COMPANIES, "toc_id string, company_name string")
    movements = spark.createDataFrame(
        MOVEMENTS, "event_type string, ts string, event_source string, train_id string, variation_status string, toc_id string"
    ).selectExpr(
        "event_type", "cast(ts as timestamp) as actual_timestamp", "event_source", "train_id", "variation_status", "toc_id"
    )
    return facts.fact_movements(movements, companies)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_fact_fans_out_and_keeps_unknown_codes(fact):
    out = fact.collect()
    assert len(out) == 14
    assert sum(r["company_name"] is None for r in out) == 2


def test_top_late_company_window_opens_three_days_back(fact):
    assert rows(marts.top_late_company(fact, AS_OF, 3)) == [("Alpha", "LATE", 2)]


def test_top_on_time_company_null_company_can_win(fact):
    assert rows(marts.top_on_time_company(fact, AS_OF, 3)) == [(None, "ON TIME", 2)]


def test_top_off_route_train(fact):
    assert rows(marts.top_off_route_train(fact)) == [("F", 1)]


def test_peak_late_hour_earliest_hour_wins_ties(fact):
    assert rows(marts.peak_late_hour(fact)) == [
        (dt.date(2024, 8, 21), "23:00:00", "LATE", 2),
        (dt.date(2024, 8, 22), "00:00:00", "LATE", 2),
        (dt.date(2024, 8, 23), "08:00:00", "LATE", 1),
    ]


def test_never_late_trains_grain_is_the_pair(fact):
    assert rows(marts.never_late_trains(fact)) == [("D", "Delta"), ("D", "Gamma"), ("E", None), ("F", "Alpha")]


def test_kpi_summary_keeps_null_status_in_denominator(fact):
    (r,) = overview.kpi_summary(fact).collect()
    assert (r.record_count, r.late_count, r.on_time_count, r.early_count, r.off_route_count) == (14, 7, 4, 1, 1)
    assert r.pct_on_time == pytest.approx(400 / 14)


def test_kpi_summary_empty_input_has_null_percentage(fact):
    (r,) = overview.kpi_summary(fact.limit(0)).collect()
    assert r.record_count == 0 and r.pct_on_time is None


def test_train_status_history_sorted_with_repeats(fact):
    out = {(r.train_id, r.company_name): r for r in marts.train_status_history(fact).collect()}
    assert out[("A", "Beta")].statuses == ["LATE", "LATE", "LATE"]
    assert out[("G", "Beta")].statuses == [] and out[("G", "Beta")].null_status_count == 1


def test_top_k_ranks_with_code_point_ties(fact):
    out = rows(marts.top_k_late_companies(fact, "2024-08-20", 0, k=5))
    assert out == [(1, "Beta", 3), (2, "Alpha", 2), (3, "Delta", 1), (4, "Gamma", 1)]


def test_dq_report_flags_null_status_and_duplicate_code(spark, fact):
    movements = fact.select(
        "event_type", "actual_timestamp_utc", "event_source", "train_id", "variation_status", "toc_id"
    ).dropDuplicates()
    companies = spark.createDataFrame(COMPANIES, "toc_id string, company_name string")
    report = quality.dq_report(spark, movements, companies).collect()
    assert len(report) == 14
    failed = sorted((r.column_name, r.check_name, r.failures) for r in report if not r.passed)
    assert failed == [("toc_id", "unique", 2), ("variation_status", "not_null", 1)]
