"""Each report job against SQL stating its expected result, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from railpulse.operators import facts
from railpulse.plans import reports
from tests import compare

AS_OF, DAYS = reports.REPORT_DATE, reports.REPORT_DAYS

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {s: compare.duck(os.path.join(data_root, s)) for s in SCALES if os.path.isdir(os.path.join(data_root, s))}


def test_approximate_distinct_trains_within_five_percent(spark, sf001):
    approx = {r.company_name: r.train_estimate for r in reports.approx_distinct_trains_by_company(spark, sf001).collect()}
    fact = reports.fct_movements(spark, sf001)
    exact = {r[0]: r[1] for r in fact.groupBy("company_name").agg(F.count_distinct("train_id")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_late_minutes_percentiles_match_exact_ranks(spark, sf001):
    """Approximate percentiles against exact ones computed by brute force from the same rows."""
    import numpy as np

    got = {r.company_name: r for r in reports.late_minutes_by_company(spark, sf001).collect()}
    fact = facts.fact_movements(
        reports.tables.movements(spark, sf001), reports.tables.operating_companies(spark, sf001), "timetable_variation"
    )
    minutes = {}
    for r in fact.where("variation_status = 'LATE'").select("company_name", "timetable_variation").collect():
        text = r.timetable_variation
        if text is not None and text.lstrip("-").isdigit():
            minutes.setdefault(r.company_name, []).append(int(text))
    assert set(got) == set(minutes)
    for company, values in minutes.items():
        values = np.sort(np.array(values))
        row = got[company]
        assert row.late_count == len(values) and row.max_minutes == values[-1]
        for q, value in ((0.5, row.median_minutes), (0.9, row.p90_minutes)):
            # The summary returns a value whose rank is within 1/accuracy of q.
            lo = np.searchsorted(values, value, side="left") / len(values)
            hi = np.searchsorted(values, value, side="right") / len(values)
            assert lo - 1e-4 <= q <= hi + 1e-4 or value in values[int(q * (len(values) - 1))]
