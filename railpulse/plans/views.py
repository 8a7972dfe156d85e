"""The models as lasting catalog views.

Each view is SQL over the stored tables, or over views below it, so other
sessions can read it by name and always see what was loaded last. No rows are
copied. Spark keeps the publisher's time zone with a view, so dates and hours
stay UTC whatever zone a reader's session is in.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.session import use_utc

STAGING, REPORTING = "staging", "reporting"

_TOP_COMPANY = """
SELECT company_name, '{status}' AS variation_status, count(*) AS {count}
FROM {reporting}.fct_movements
WHERE variation_status = '{status}' AND actual_timestamp_utc >= CAST(date_sub({as_of}, {days}) AS TIMESTAMP)
GROUP BY company_name ORDER BY {count} DESC, company_name ASC NULLS LAST LIMIT 1
"""

#: Schema, name and definition of each view; a view comes after those it reads.
VIEWS = [
    (STAGING, "stg_movements", """
SELECT event_type, actual_timestamp AS actual_timestamp_utc, event_source, train_id, variation_status, toc_id
FROM {movements}
"""),
    (STAGING, "stg_operating_companies", "SELECT toc_id, company_name FROM {companies}"),
    (REPORTING, "fct_movements", """
SELECT m.event_type, m.actual_timestamp_utc, m.event_source, m.train_id, m.variation_status, m.toc_id, c.company_name
FROM {staging}.stg_movements m LEFT JOIN {staging}.stg_operating_companies c ON m.toc_id = c.toc_id
"""),
    (REPORTING, "top_late_company", _TOP_COMPANY.replace("{status}", "LATE").replace("{count}", "number_of_records")),
    (REPORTING, "top_on_time_company", _TOP_COMPANY.replace("{status}", "ON TIME").replace("{count}", "record_count")),
    (REPORTING, "top_off_route_train", """
SELECT train_id, count(*) AS record_count
FROM {reporting}.fct_movements WHERE variation_status = 'OFF ROUTE'
GROUP BY train_id ORDER BY record_count DESC, train_id ASC NULLS LAST LIMIT 1
"""),
    (REPORTING, "peak_late_hour", """
SELECT actual_date, actual_hour, 'LATE' AS variation_status, record_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY actual_date ORDER BY record_count DESC, actual_hour ASC NULLS LAST) AS place
  FROM (
    SELECT to_date(actual_timestamp_utc) AS actual_date, date_format(actual_timestamp_utc, 'HH:00:00') AS actual_hour,
           count(*) AS record_count
    FROM {reporting}.fct_movements WHERE variation_status = 'LATE' GROUP BY 1, 2
  )
)
WHERE place = 1
"""),
    (REPORTING, "never_late_trains", """
SELECT train_id, company_name
FROM {reporting}.fct_movements
GROUP BY train_id, company_name
HAVING count_if(variation_status IS NULL OR variation_status IN ('LATE', 'OFF ROUTE')) = 0
"""),
]


def publish_lasting_views(
    spark: SparkSession,
    movements: str,
    companies: str,
    as_of: str | None = None,
    days: int = 3,
    staging: str = STAGING,
    reporting: str = REPORTING,
) -> list[str]:
    """Create or replace the eight model views over two catalog tables; returns the views' full names.

    ``as_of`` fixes the date that the recent-window reports look back from;
    without it they follow the day on which they are read. Both schemas are
    created if absent. Publishing again replaces each view with the same one.
    """
    use_utc(spark)
    fixed = "current_date()" if as_of is None else f"DATE '{date.fromisoformat(str(as_of))}'"
    schemas = {STAGING: staging, REPORTING: reporting}
    for schema in schemas.values():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    names = []
    for schema, name, text in VIEWS:
        query = text.format(
            movements=movements, companies=companies, staging=staging, reporting=reporting, as_of=fixed, days=int(days)
        )
        names.append(f"{schemas[schema]}.{name}")
        spark.sql(f"CREATE OR REPLACE VIEW {names[-1]} AS {query}")
    return names


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """The rows that a full read of each view returns: ``schema_name``, ``view_name`` and ``row_count``."""
    counts = [
        spark.table(name).agg(F.count("*").alias("row_count")).select(
            F.lit(name.split(".")[0]).alias("schema_name"), F.lit(name.split(".")[1]).alias("view_name"), "row_count"
        )
        for name in names
    ]
    found = counts[0]
    for other in counts[1:]:
        found = found.union(other)
    return found
