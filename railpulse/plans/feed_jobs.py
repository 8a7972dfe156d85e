"""Feed, topic and raw-line jobs over the captured tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions.jsontext import is_json_object
from railpulse.functions.times import london_text, parse_instant, utc_date_text, utc_hour_text
from railpulse.schemas import MOVEMENT_FIELDS, TIMESTAMP_FIELDS
from railpulse.session import use_utc
from railpulse.sources import feed, tables, topic


def explode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message of each frame: position, type, queue time, body."""
    use_utc(spark)
    return feed.explode_frames(tables.feed_frames(spark, data_dir)).drop("received_at")


def filter_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frame, movement messages kept and others dropped."""
    return feed.frame_message_counts(tables.feed_frames(spark, data_dir))


def normalize_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movement message as the 29-field record, times as London text."""
    use_utc(spark)
    return feed.normalize_movements(tables.feed_frames(spark, data_dir))


def epoch_to_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's epoch-millisecond times of each movement as instants."""
    use_utc(spark)
    return feed.epoch_to_instant(tables.feed_frames(spark, data_dir))


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyless JSON topic message per movement message."""
    use_utc(spark)
    return feed.feed_to_topic(tables.feed_frames(spark, data_dir))


def frame_message_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and frames per hour of receipt and message type."""
    use_utc(spark)
    return feed.frame_message_types(tables.feed_frames(spark, data_dir))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid topic message as the 29 fields as text."""
    return topic.decode_messages(tables.topic_records(spark, data_dir))


def reject_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages that cannot be landed, with the reason."""
    return topic.reject_messages(tables.topic_records(spark, data_dir))


def event_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UTC date and hour folder of each message, and what it was based on."""
    use_utc(spark)
    return topic.event_partitions(tables.topic_records(spark, data_dir))


def landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event hour: records, records over an hour late, worst lag."""
    use_utc(spark)
    return topic.landing_lag(tables.topic_records(spark, data_dir))


def encode_movements(movements: DataFrame) -> DataFrame:
    """Each movement row as the topic's JSON message, times as London text, NULLs explicit."""
    fields = [london_text(f).alias(f) if f in TIMESTAMP_FIELDS else F.col(f) for f in MOVEMENT_FIELDS]
    return movements.select(feed.movement_json(fields).alias("value"))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table row as the topic's JSON message, times as London text."""
    use_utc(spark)
    return encode_movements(tables.movements(spark, data_dir))


def uk_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct actual time of the movements table with its London local text."""
    use_utc(spark)
    instants = tables.movements(spark, data_dir).select("actual_timestamp").where(
        F.col("actual_timestamp").isNotNull()
    ).distinct()
    return instants.select("actual_timestamp", london_text("actual_timestamp").alias("local_text"))


def parse_actual_times(lines: DataFrame) -> DataFrame:
    """For each object line: its actual time text and the UTC instant it names."""
    text = F.from_json("line", "actual_timestamp string")["actual_timestamp"]
    return (
        lines.where(is_json_object("line"))
        .withColumn("actual_text", text)
        .withColumn("actual_utc", parse_instant("actual_text"))
    )


def parse_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line's actual-time text and the UTC instant it names."""
    use_utc(spark)
    return parse_actual_times(tables.raw_lines(spark, data_dir)).select(
        "dt", "hour", "file_name", "line_no", "actual_text", "actual_utc"
    )


def raw_hour_audit_of(lines: DataFrame) -> DataFrame:
    """Per raw folder: files, lines, non-object lines and object lines filed under another hour."""
    is_obj = is_json_object("line")
    actual = parse_instant(F.from_json("line", "actual_timestamp string")["actual_timestamp"])
    in_hour = F.coalesce(
        (utc_date_text(actual) == F.col("dt")) & (utc_hour_text(actual) == F.col("hour")), F.lit(False)
    )
    return lines.groupBy("dt", "hour").agg(
        F.count_distinct("file_name").alias("file_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(~is_obj).alias("bad_line_count"),
        F.count_if(is_obj & ~in_hour).alias("misfiled_count"),
    )


def raw_hour_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw folder: files, lines, broken lines and lines of another hour."""
    use_utc(spark)
    return raw_hour_audit_of(tables.raw_lines(spark, data_dir))
