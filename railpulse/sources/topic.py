"""Decoding the movement topic.

A topic record is landable when its value is UTF-8 text holding exactly one
JSON object. Everything else is a reject with a reason, never silently
dropped. Decoding reads the 29 movement fields as text: an absent key or JSON
null gives NULL, other values keep their text, and unknown keys are ignored
here but kept in the landed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.jsontext import reject_reason, text_fields
from railpulse.functions.times import event_time_choice, parse_instant, utc_date_text, utc_hour_text
from railpulse.schemas import MOVEMENT_FIELDS, MOVEMENT_TEXT


def classify(records: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (NULL when landable) and the value as ``payload`` text."""
    return records.withColumn("reject_reason", reject_reason("value")).withColumn(
        "payload", F.col("value").cast("string")
    )


def valid_records(records: DataFrame) -> DataFrame:
    """Landable records with their ``payload`` text."""
    return classify(records).where(F.col("reject_reason").isNull())


def reject_messages(records: DataFrame) -> DataFrame:
    """Records that cannot be landed: partition, offset and reason."""
    return (
        classify(records)
        .where(F.col("reject_reason").isNotNull())
        .select("partition", "offset", F.col("reject_reason").alias("reason"))
    )


def decode_payload(payload) -> F.Column:
    """The 29 movement fields of a JSON object payload, all as text."""
    return text_fields(payload, MOVEMENT_TEXT)


def decode_messages(records: DataFrame) -> DataFrame:
    """Each landable record as partition, offset and the 29 movement fields as text."""
    return (
        valid_records(records)
        .select("partition", "offset", decode_payload("payload").alias("m"))
        .select("partition", "offset", *[F.col(f"m.{f}").alias(f) for f in MOVEMENT_FIELDS])
    )


def with_event_partition(valid: DataFrame) -> DataFrame:
    """Add the UTC ``dt`` and ``hour`` folder of each landable record, and its ``basis``.

    The record is filed by its first usable actual or planned time, else by
    its broker timestamp, so a late record still lands in its own hour.
    """
    times = F.from_json("payload", "actual_timestamp string, planned_timestamp string")
    chosen, basis = event_time_choice(times["actual_timestamp"], times["planned_timestamp"], F.col("timestamp"))
    return (
        valid.withColumn("_event_time", chosen)
        .withColumn("basis", basis)
        .withColumn("dt", utc_date_text("_event_time"))
        .withColumn("hour", utc_hour_text("_event_time"))
        .drop("_event_time")
    )


def event_partitions(records: DataFrame) -> DataFrame:
    """The UTC date and hour folder chosen for each landable record, and what it was based on."""
    return with_event_partition(valid_records(records)).select("partition", "offset", "dt", "hour", "basis")


def landing_lag(records: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per event hour: records, records reaching the topic over ``late_after_s`` late, worst lag."""
    actual = parse_instant(F.from_json("payload", "actual_timestamp string")["actual_timestamp"])
    lagged = (
        valid_records(records)
        .withColumn("_actual", actual)
        .where(F.col("_actual").isNotNull())
        .withColumn("_lag", (F.unix_micros("timestamp") - F.unix_micros("_actual")) / F.lit(1_000_000.0))
    )
    return lagged.groupBy(F.date_trunc("hour", "_actual").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("_lag") > late_after_s).alias("late_count"),
        F.max("_lag").cast("double").alias("max_lag_seconds"),
    )
