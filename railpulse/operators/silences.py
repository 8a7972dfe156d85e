"""Outages: stretches in which a topic stayed silent for longer than the freshness limits allow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WARN_AFTER_S = 3600
ERROR_AFTER_S = 7200


def topic_outages(records: DataFrame, warn_after_s: int = WARN_AFTER_S, error_after_s: int = ERROR_AFTER_S) -> DataFrame:
    """One row per pair of neighbouring broker times of a topic that lie more than ``warn_after_s`` apart.

    Time is cut into ranges as long as the limit. No outage fits into one
    range, so all that a range has to say is its first and its last time. The
    search for neighbours then sees one row per topic and range, however many
    records a topic has. Records without a time are ignored.
    """
    width = warn_after_s * 1_000_000
    edges = (
        records.where("timestamp is not null")
        .groupBy("topic", F.floor(F.unix_micros("timestamp") / width).alias("time_range"))
        .agg(F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    )
    before = F.lag("last_time").over(Window.partitionBy("topic").orderBy("time_range"))
    silence = F.unix_micros("outage_end") - F.unix_micros("outage_start")
    return (
        edges.select("topic", before.alias("outage_start"), F.col("first_time").alias("outage_end"))
        .where(silence > width)
        .withColumn("outage_seconds", silence / F.lit(1_000_000.0))
        .withColumn("status", F.when(silence > error_after_s * 1_000_000, "error").otherwise("warn"))
    )


# Expected-result SQL (DuckDB dialect): neighbours among a topic's distinct times.
TOPIC_OUTAGES_SQL = f"""
SELECT topic, timezone('UTC', outage_start) AS outage_start, timezone('UTC', outage_end) AS outage_end,
       (epoch_us(outage_end) - epoch_us(outage_start)) / 1e6 AS outage_seconds,
       CASE WHEN outage_end - outage_start > INTERVAL {ERROR_AFTER_S} SECOND THEN 'error' ELSE 'warn' END AS status
FROM (
  SELECT topic, lag(timestamp) OVER (PARTITION BY topic ORDER BY timestamp) AS outage_start, timestamp AS outage_end
  FROM (SELECT DISTINCT topic, timestamp FROM topic_records WHERE timestamp IS NOT NULL)
)
WHERE outage_end - outage_start > INTERVAL {WARN_AFTER_S} SECOND
"""
