"""Report jobs over the movements table and the company lookup.

Each job takes a SparkSession and the folder holding the tables, pins the
session to UTC and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.operators import audits, dwells, facts, marts, overview, quality, silences
from railpulse.session import use_utc
from railpulse.sources import tables

# The report date and look-back of the published recent-window reports.
REPORT_DATE = "2026-10-29"
REPORT_DAYS = 3
# The instant the published freshness check is graded against.
FRESHNESS_AS_OF = "2026-11-02 00:00:00"
# The capture period whose hours the readiness report lists: [start, end).
PERIOD_START = "2026-10-05 00:00:00"
PERIOD_END = "2026-11-02 00:00:00"


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movement fact over the tables of ``data_dir``, with the session pinned to UTC."""
    use_utc(spark)
    return facts.fact_movements(tables.movements(spark, data_dir), tables.operating_companies(spark, data_dir))


def stg_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six movement columns the reports read, actual time as `actual_timestamp_utc`."""
    use_utc(spark)
    return facts.stage_movements(tables.movements(spark, data_dir))


def stg_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company lookup as it is."""
    return facts.stage_companies(tables.operating_companies(spark, data_dir))


def fct_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movement with its company name by exact code; a code listed twice doubles its rows."""
    return fact(spark, data_dir)


def recent_movements(spark, data_dir, as_of=REPORT_DATE, days=REPORT_DAYS) -> DataFrame:
    """Fact rows on or after the report date minus the look-back (default 3 days)."""
    return facts.recent(fact(spark, data_dir), as_of, days)


def top_late_company(spark, data_dir, as_of=REPORT_DATE, days=REPORT_DAYS) -> DataFrame:
    """Company with the most LATE records in the recent window."""
    return marts.top_late_company(fact(spark, data_dir), as_of, days)


def top_on_time_company(spark, data_dir, as_of=REPORT_DATE, days=REPORT_DAYS) -> DataFrame:
    """Company with the most ON TIME records in the recent window."""
    return marts.top_on_time_company(fact(spark, data_dir), as_of, days)


def top_off_route_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with the most OFF ROUTE records over all time."""
    return marts.top_off_route_train(fact(spark, data_dir))


def top_k_late_companies(spark, data_dir, as_of=REPORT_DATE, days=REPORT_DAYS, k=5) -> DataFrame:
    """The k companies with the most LATE records in the window, ranked."""
    return marts.top_k_late_companies(fact(spark, data_dir), as_of, days, k)


def top_k_off_route_trains(spark, data_dir, k=10) -> DataFrame:
    """The k trains with the most OFF ROUTE records, ranked."""
    return marts.top_k_off_route_trains(fact(spark, data_dir), k)


def peak_late_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each UTC day, the hour with the most LATE records (earliest on ties)."""
    return marts.peak_late_hour(fact(spark, data_dir))


def peak_late_hour_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same per company and day."""
    return marts.peak_late_hour_by_company(fact(spark, data_dir))


def never_late_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """(train, company) pairs with no LATE, OFF ROUTE or missing status."""
    return marts.never_late_trains(fact(spark, data_dir))


def company_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per company and status as stored."""
    return marts.company_status_counts(fact(spark, data_dir))


def late_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """LATE records per UTC date and hour."""
    return marts.late_by_hour(fact(spark, data_dir))


def train_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (train, company), its statuses in order with repeats, plus NULL and total counts."""
    return marts.train_status_history(fact(spark, data_dir))


def distinct_trains_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trains and records per company and status."""
    return marts.distinct_trains_by_company(fact(spark, data_dir))


def approx_distinct_trains_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct trains per company."""
    return marts.approx_distinct_trains_by_company(fact(spark, data_dir))


def company_late_share_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day, the three companies with the highest LATE share."""
    return marts.company_late_share_rank(fact(spark, data_dir))


def late_minutes_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th percentile and worst minutes late per company."""
    use_utc(spark)
    fact = facts.fact_movements(
        tables.movements(spark, data_dir), tables.operating_companies(spark, data_dir), "timetable_variation"
    )
    return marts.late_minutes_by_company(fact)


def company_on_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling seven-day percentage on time per company and day."""
    return marts.company_on_time_trend(fact(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, counts per status and percentage on time."""
    return overview.kpi_summary(fact(spark, data_dir))


def status_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per UTC hour and status."""
    return overview.status_timeseries(fact(spark, data_dir))


def event_source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and share per event source."""
    return overview.event_source_breakdown(fact(spark, data_dir))


def event_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and share per event type."""
    return overview.event_type_breakdown(fact(spark, data_dir))


def company_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures per company."""
    return overview.company_punctuality(fact(spark, data_dir))


def daily_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures per UTC day."""
    return overview.daily_punctuality(fact(spark, data_dir))


def company_daily_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, LATE, ON TIME and percentage on time per company and day."""
    return overview.company_daily_punctuality(fact(spark, data_dir))


def location_late_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and LATE share per reporting location."""
    use_utc(spark)
    return overview.location_late_counts(tables.movements(spark, data_dir))


def segment_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and LATE share per line segment (location to next reporting location)."""
    return overview.segment_punctuality(tables.movements(spark, data_dir))


def location_company_late_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and LATE share per reporting location and company."""
    use_utc(spark)
    fact = facts.fact_movements(
        tables.movements(spark, data_dir), tables.operating_companies(spark, data_dir), "loc_stanox"
    )
    return overview.location_company_late_share(fact)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts for the seven not-null columns."""
    return quality.dq_not_null(stg_movements(spark, data_dir), stg_companies(spark, data_dir))


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the accepted event types and statuses, with counts."""
    return quality.dq_accepted_values(tables.movements(spark, data_dir))


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company codes listed more than once."""
    return quality.dq_unique(tables.operating_companies(spark, data_dir))


def _checked_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movements under their staged names, also where columns are missing."""
    return tables.movements(spark, data_dir).withColumnRenamed("actual_timestamp", "actual_timestamp_utc")


def dq_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existence and type of the declared columns, from the schema alone."""
    return quality.dq_schema(spark, _checked_movements(spark, data_dir))


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fourteen declared checks with failures and pass flags."""
    return quality.dq_report(spark, _checked_movements(spark, data_dir), stg_companies(spark, data_dir))


def source_freshness(spark, data_dir, as_of=FRESHNESS_AS_OF) -> DataFrame:
    """Age of the newest actual time, graded pass, warn or error."""
    use_utc(spark)
    return quality.source_freshness(tables.movements(spark, data_dir), as_of)


def hour_partition_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per `YYYYMMDDHH` hour of actual time."""
    use_utc(spark)
    return audits.hour_partition_ids(tables.movements(spark, data_dir))


def misplaced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filed hour, rows with no actual time or one from another hour."""
    use_utc(spark)
    return audits.misplaced_rows(tables.movements(spark, data_dir))


def duplicate_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once, identical in every column."""
    return audits.duplicate_movements(tables.movements(spark, data_dir))


def resolved_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct movement ignoring the correction flag, with copies and whether one was a correction."""
    return audits.resolved_movements(tables.movements(spark, data_dir))


def unmatched_company_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement codes the lookup does not know, with counts."""
    return audits.unmatched_company_codes(
        tables.movements(spark, data_dir), tables.operating_companies(spark, data_dir)
    )


def company_code_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes listed more than once and the extra fact rows they cause."""
    return audits.company_code_fanout(tables.movements(spark, data_dir), tables.operating_companies(spark, data_dir))


def off_route_flag_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code, rows where the off-route flag and status disagree."""
    return audits.off_route_flag_mismatch(tables.movements(spark, data_dir))


def train_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per train: first and last time, movements, LATE rows, locations, terminated."""
    use_utc(spark)
    return audits.train_day_summary(tables.movements(spark, data_dir))


def partition_readiness(spark, data_dir, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Readiness of each hour of the period, reading the movements table's (dt, hour) folders."""
    use_utc(spark)
    filed = tables.movements(spark, data_dir).select("dt", "hour")
    return audits.partition_readiness(spark, filed, start, end)


def topic_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past stretch in which the movement topic was silent for over an hour."""
    use_utc(spark)
    return silences.topic_outages(tables.topic_records(spark, data_dir))


def dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per train and location, the first arrival, the first departure after it and the seconds between."""
    use_utc(spark)
    return dwells.dwell_times(tables.station_calls(spark, data_dir))
