"""Dashboard figures over the movement fact: headline counts, per-company and
per-day punctuality, status time series and source and type splits.

``pct_on_time`` is 100 x ON TIME records / all records; EARLY is not on time
and the denominator keeps NULL and odd statuses. It is NULL on no records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.operators.marts import EARLY, LATE, OFF_ROUTE, ON_TIME


def _status() -> F.Column:
    return F.col("variation_status")


def _ts() -> F.Column:
    return F.col("actual_timestamp_utc")


def punctuality_measures() -> list[Column]:
    """The headline counts, computed in one pass with fixed-size state."""
    return [
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(_status() == LATE).alias("late_count"),
        F.count_if(_status() == ON_TIME).alias("on_time_count"),
        F.count_if(_status() == EARLY).alias("early_count"),
        F.count_if(_status() == OFF_ROUTE).alias("off_route_count"),
    ]


def _pct(num: str, den: str) -> Column:
    return F.try_divide(F.col(num) * F.lit(100.0), F.col(den)).cast("double")


def kpi_summary(fact: DataFrame) -> DataFrame:
    """One row: records, counts per status and percentage on time."""
    return fact.agg(*punctuality_measures()).withColumn("pct_on_time", _pct("on_time_count", "record_count"))


def company_punctuality(fact: DataFrame) -> DataFrame:
    """The headline figures per company; NULL company is one group."""
    return (
        fact.groupBy("company_name")
        .agg(*punctuality_measures())
        .withColumn("pct_on_time", _pct("on_time_count", "record_count"))
    )


def daily_punctuality(fact: DataFrame) -> DataFrame:
    """The headline figures per UTC day; NULL times form a NULL-date row."""
    return (
        fact.groupBy(F.to_date(_ts()).alias("actual_date"))
        .agg(*punctuality_measures())
        .withColumn("pct_on_time", _pct("on_time_count", "record_count"))
    )


def company_daily_punctuality(fact: DataFrame) -> DataFrame:
    """Records, LATE, ON TIME and percentage on time per (company, UTC day); NULL times ignored."""
    return (
        fact.where(_ts().isNotNull())
        .groupBy("company_name", F.to_date(_ts()).alias("actual_date"))
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count_if(_status() == LATE).alias("late_count"),
            F.count_if(_status() == ON_TIME).alias("on_time_count"),
        )
        .withColumn("pct_on_time", _pct("on_time_count", "record_count"))
    )


def status_timeseries(fact: DataFrame, grain: str = "hour") -> DataFrame:
    """Records per (time bucket, status); buckets are UTC ``grain`` starts, empty ones absent."""
    return fact.groupBy(
        F.date_trunc(grain, _ts()).alias("bucket_start"), "variation_status"
    ).agg(F.count(F.lit(1)).alias("record_count"))


def _share(fact: DataFrame, key: str) -> DataFrame:
    """Records per value of ``key`` and its percentage of all records.

    The total is a window sum over the already grouped rows, a handful of
    values, so nothing but those rows meets in one partition.
    """
    counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("record_count"))
    total = F.sum("record_count").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("pct", (F.col("record_count") * F.lit(100.0) / total).cast("double"))


def event_source_breakdown(fact: DataFrame) -> DataFrame:
    """Records and share per event source as stored."""
    return _share(fact, "event_source")


def event_type_breakdown(fact: DataFrame) -> DataFrame:
    """Records and share per event type as stored."""
    return _share(fact, "event_type")


def location_late_counts(movements: DataFrame) -> DataFrame:
    """Records, LATE records and LATE percentage per reporting location code (no company join)."""
    return (
        movements.groupBy("loc_stanox")
        .agg(F.count(F.lit(1)).alias("record_count"), F.count_if(_status() == LATE).alias("late_count"))
        .withColumn("pct_late", _pct("late_count", "record_count"))
    )


def segment_punctuality(movements: DataFrame) -> DataFrame:
    """Records, LATE records and LATE percentage per line segment (reporting location to next one).

    Segments are (``loc_stanox``, ``next_report_stanox``) as stored, NULL a
    value of either; no company join, so no code is counted twice.
    """
    return (
        movements.groupBy("loc_stanox", "next_report_stanox")
        .agg(F.count(F.lit(1)).alias("record_count"), F.count_if(_status() == LATE).alias("late_count"))
        .withColumn("pct_late", _pct("late_count", "record_count"))
    )


def location_company_late_share(fact: DataFrame) -> DataFrame:
    """Records, LATE records and LATE percentage per (reporting location, company).

    Read next to the per-location and per-company figures, it tells whether
    lateness follows the place or the operator. ``fact`` must carry
    ``loc_stanox``.
    """
    return (
        fact.groupBy("loc_stanox", "company_name")
        .agg(F.count(F.lit(1)).alias("record_count"), F.count_if(_status() == LATE).alias("late_count"))
        .withColumn("pct_late", _pct("late_count", "record_count"))
    )


# Expected-result SQL (DuckDB dialect) for the dashboard figures over the fact.
_MEASURES_SQL = """count(*) AS record_count,
       count(*) FILTER (WHERE variation_status = 'LATE') AS late_count,
       count(*) FILTER (WHERE variation_status = 'ON TIME') AS on_time_count,
       count(*) FILTER (WHERE variation_status = 'EARLY') AS early_count,
       count(*) FILTER (WHERE variation_status = 'OFF ROUTE') AS off_route_count,
       100.0 * count(*) FILTER (WHERE variation_status = 'ON TIME') / nullif(count(*), 0) AS pct_on_time"""


def _with_fact(body: str) -> str:
    from railpulse.operators.facts import FACT_MOVEMENTS_SQL

    return f"WITH fact AS ({FACT_MOVEMENTS_SQL})\n{body}"


KPI_SUMMARY_SQL = _with_fact(f"SELECT {_MEASURES_SQL} FROM fact")
COMPANY_PUNCTUALITY_SQL = _with_fact(f"SELECT company_name, {_MEASURES_SQL} FROM fact GROUP BY 1")
DAILY_PUNCTUALITY_SQL = _with_fact(
    f"SELECT CAST(actual_timestamp_utc AS DATE) AS actual_date, {_MEASURES_SQL} FROM fact GROUP BY 1"
)
COMPANY_DAILY_PUNCTUALITY_SQL = _with_fact(
    """SELECT company_name, CAST(actual_timestamp_utc AS DATE) AS actual_date, count(*) AS record_count,
       count(*) FILTER (WHERE variation_status = 'LATE') AS late_count,
       count(*) FILTER (WHERE variation_status = 'ON TIME') AS on_time_count,
       100.0 * count(*) FILTER (WHERE variation_status = 'ON TIME') / count(*) AS pct_on_time
FROM fact WHERE actual_timestamp_utc IS NOT NULL GROUP BY 1, 2"""
)
STATUS_TIMESERIES_SQL = _with_fact(
    """SELECT date_trunc('hour', actual_timestamp_utc) AS bucket_start, variation_status, count(*) AS record_count
FROM fact GROUP BY 1, 2"""
)
EVENT_SOURCE_BREAKDOWN_SQL = _with_fact(
    """SELECT event_source, count(*) AS record_count, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM fact GROUP BY 1"""
)
EVENT_TYPE_BREAKDOWN_SQL = _with_fact(
    """SELECT event_type, count(*) AS record_count, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM fact GROUP BY 1"""
)
LOCATION_LATE_COUNTS_SQL = """
SELECT loc_stanox, count(*) AS record_count, count(*) FILTER (WHERE variation_status = 'LATE') AS late_count,
       100.0 * count(*) FILTER (WHERE variation_status = 'LATE') / count(*) AS pct_late
FROM movements GROUP BY 1
"""

LOCATION_COMPANY_LATE_SHARE_SQL = """
SELECT m.loc_stanox, c.company_name, count(*) AS record_count,
       count(*) FILTER (WHERE m.variation_status = 'LATE') AS late_count,
       100.0 * count(*) FILTER (WHERE m.variation_status = 'LATE') / count(*) AS pct_late
FROM movements m LEFT JOIN operating_companies c ON m.toc_id = c.toc_id
GROUP BY 1, 2
"""

SEGMENT_PUNCTUALITY_SQL = """
SELECT loc_stanox, next_report_stanox, count(*) AS record_count,
       count(*) FILTER (WHERE variation_status = 'LATE') AS late_count,
       100.0 * count(*) FILTER (WHERE variation_status = 'LATE') / count(*) AS pct_late
FROM movements GROUP BY 1, 2
"""
