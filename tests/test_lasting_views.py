"""Lasting views: another session reads the models, in any time zone, and sees later loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railpulse.plans import reports
from railpulse.plans.views import publish_lasting_views, view_row_counts
from railpulse.sources import tables
from tests.compare import spark_rows

SAME = {
    "staging.stg_movements": reports.stg_movements,
    "staging.stg_operating_companies": reports.stg_companies,
    "reporting.fct_movements": reports.fct_movements,
    "reporting.top_late_company": reports.top_late_company,
    "reporting.top_on_time_company": reports.top_on_time_company,
    "reporting.top_off_route_train": reports.top_off_route_train,
    "reporting.peak_late_hour": reports.peak_late_hour,
    "reporting.never_late_trains": reports.never_late_trains,
}


@pytest.fixture
def stored(spark, sf0001):
    """Both tables in the catalog, movements without its later days; gives those that are still to come."""
    spark.sql("CREATE DATABASE IF NOT EXISTS rail_views")
    movements = tables.movements(spark, sf0001)
    early = F.col("dt") < "2026-10-19"
    movements.where(early).write.mode("overwrite").partitionBy("dt", "hour").saveAsTable("rail_views.movements")
    tables.operating_companies(spark, sf0001).write.mode("overwrite").saveAsTable("rail_views.companies")
    yield movements.where(~early)
    for schema in ("reporting", "staging", "rail_views"):
        spark.sql(f"DROP DATABASE IF EXISTS {schema} CASCADE")


def test_another_session_reads_every_model_and_later_loads(spark, sf0001, stored):
    names = publish_lasting_views(spark, "rail_views.movements", "rail_views.companies", "2026-10-29", 3)
    assert names == list(SAME)
    reader = spark.newSession()
    reader.conf.set("spark.sql.session.timeZone", "America/New_York")
    before = {r.view_name: r.row_count for r in view_row_counts(reader, names).collect()}
    stored.write.insertInto("rail_views.movements")
    assert publish_lasting_views(spark, "rail_views.movements", "rail_views.companies", "2026-10-29", 3) == names
    for name, report in SAME.items():
        assert spark_rows(reader.table(name)) == spark_rows(report(spark, sf0001)), name
    after = {r.view_name: r.row_count for r in view_row_counts(reader, names).collect()}
    assert after["stg_movements"] > before["stg_movements"] > 0 and after["top_late_company"] == 1


def test_an_impossible_date_is_refused(spark):
    with pytest.raises(ValueError):
        publish_lasting_views(spark, "a", "b", "2026-10-29' OR 1=1")
