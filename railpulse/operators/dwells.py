"""Dwell times: how long trains stand at the locations they call at."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dwell_times(calls: DataFrame) -> DataFrame:
    """Per train and location, its first arrival, the first departure at or after it, and the seconds between.

    First arrivals are found first, one per pair, and meet the departures in a
    join on the pair, whose rows are folded to the earliest departure straight
    away. No list of a pair's calls is built, so a pair with very many rows is
    split like any other. Repeated rows and row order don't matter. Rows
    without a train, location or actual time are left out, and event types
    must match exactly.
    """
    timed = calls.where("train_id is not null and loc_stanox is not null and actual_timestamp is not null")
    pair = ["train_id", "loc_stanox"]
    arrivals = timed.where("event_type = 'ARRIVAL'").groupBy(*pair).agg(F.min("actual_timestamp").alias("arrived_at"))
    departures = timed.where("event_type = 'DEPARTURE'").select(*pair, F.col("actual_timestamp").alias("left_at"))
    met = arrivals.join(departures, pair, "left")
    departed = F.min(F.when(F.col("left_at") >= F.col("arrived_at"), F.col("left_at")))
    stood = F.unix_micros("departed_at") - F.unix_micros("arrived_at")
    return (
        met.groupBy(*pair, "arrived_at").agg(departed.alias("departed_at"))
        .withColumn("dwell_seconds", F.floor(stood / 1_000_000).cast("long"))
    )


# Expected-result SQL (DuckDB dialect), with a look-up per arrival instead of a join.
DWELL_TIMES_SQL = """
WITH calls AS (
  SELECT train_id, loc_stanox, event_type, actual_timestamp AS call_time FROM station_calls
  WHERE train_id IS NOT NULL AND loc_stanox IS NOT NULL AND actual_timestamp IS NOT NULL
), arrivals AS (
  SELECT train_id, loc_stanox, min(call_time) AS arrived_at FROM calls WHERE event_type = 'ARRIVAL' GROUP BY ALL
), matched AS (
  SELECT *, (SELECT min(c.call_time) FROM calls c WHERE c.event_type = 'DEPARTURE' AND c.train_id = a.train_id
             AND c.loc_stanox = a.loc_stanox AND c.call_time >= a.arrived_at) AS departed_at
  FROM arrivals a
)
SELECT train_id, loc_stanox, timezone('UTC', arrived_at) AS arrived_at, timezone('UTC', departed_at) AS departed_at,
       (epoch_us(departed_at) - epoch_us(arrived_at)) // 1000000 AS dwell_seconds
FROM matched
"""
