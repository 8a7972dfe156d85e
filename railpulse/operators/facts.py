"""Staging models and the movement fact.

The fact pairs every staged movement with every company row of exactly the
same code; an unknown or NULL code keeps the movement once with a NULL name,
and a code listed twice doubles its movements. The company lookup is small
and fixed, so it is broadcast, but only after its size has been checked:
past the limit the join falls back to a shuffle join, which adaptive
execution can split when one code is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.schemas import STAGED_COLUMNS

# The largest lookup, in rows, that is shipped to every task.
MAX_BROADCAST_ROWS = 200_000


def stage_movements(movements: DataFrame, *extra: str) -> DataFrame:
    """The six columns the reports read, ``actual_timestamp`` renamed ``actual_timestamp_utc``.

    ``extra`` names further movement columns to carry, for reports that need them.
    """
    return movements.select(
        "event_type",
        F.col("actual_timestamp").alias("actual_timestamp_utc"),
        "event_source",
        "train_id",
        "variation_status",
        "toc_id",
        *extra,
    )


def stage_companies(companies: DataFrame) -> DataFrame:
    """The company lookup as it is: ``toc_id`` and ``company_name``."""
    return companies.select("toc_id", "company_name")


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast when it has at most ``max_rows`` rows.

    Counting the lookup is one small job; it proves the bound instead of
    trusting a statistic. A larger side is returned unmarked.
    """
    return F.broadcast(small) if small.limit(max_rows + 1).count() <= max_rows else small


def join_companies(left: DataFrame, companies: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left join on exact ``toc_id`` text, adding ``company_name``."""
    return left.join(bounded_broadcast(stage_companies(companies), max_rows), on="toc_id", how="left")


def fact_movements(movements: DataFrame, companies: DataFrame, *extra: str) -> DataFrame:
    """The movement fact: staged movements with their company names (and any ``extra`` columns)."""
    return join_companies(stage_movements(movements, *extra), companies).select(
        *STAGED_COLUMNS, "company_name", *extra
    )


def report_date(as_of=None) -> F.Column:
    """The report date as a column: ``as_of`` when given, else today's UTC date."""
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


def recent(fact: DataFrame, as_of=None, days: int = 3) -> DataFrame:
    """Fact rows whose UTC date is on or after ``as_of`` (default today) minus ``days``; no upper bound.

    The cut-off is compared as an instant, so the bound reaches the Parquet
    scan as a pushed filter on ``actual_timestamp``.
    """
    cutoff = F.to_timestamp(F.date_sub(report_date(as_of), days))
    return fact.where(F.col("actual_timestamp_utc") >= cutoff)


def loaded_since(movements: DataFrame, as_of=None, days: int = 3) -> DataFrame:
    """Skip whole hour partitions older than the recent window of a loaded movements table.

    Only for a table filled by the hourly load, where every row sits in the
    (dt, hour) partition of its own actual time; then ``dt >= cutoff`` drops
    exactly the rows the window would drop, but as partition pruning, so old
    hours are never listed or opened. Apply ``recent`` to the fact as well.
    """
    cutoff = F.date_format(F.date_sub(report_date(as_of), days), "yyyy-MM-dd")
    return movements.where(F.col("dt") >= cutoff)


# Expected-result SQL (DuckDB dialect, tables registered as views under their own
# names) stating what the staging models and the fact return. Instants are
# returned as naive UTC timestamps.
STG_MOVEMENTS_SQL = """
SELECT event_type, timezone('UTC', actual_timestamp) AS actual_timestamp_utc, event_source,
       train_id, variation_status, toc_id
FROM movements
"""

STG_COMPANIES_SQL = "SELECT toc_id, company_name FROM operating_companies"

FACT_MOVEMENTS_SQL = f"""
SELECT m.event_type, m.actual_timestamp_utc, m.event_source, m.train_id, m.variation_status, m.toc_id,
       c.company_name
FROM ({STG_MOVEMENTS_SQL}) m LEFT JOIN operating_companies c ON m.toc_id = c.toc_id
"""


def recent_sql(as_of: str, days: int) -> str:
    """Expected-result SQL for the fact rows of the recent window."""
    return f"""
SELECT * FROM ({FACT_MOVEMENTS_SQL}) f
WHERE CAST(f.actual_timestamp_utc AS DATE) >= DATE '{as_of}' - INTERVAL {int(days)} DAY
"""
