"""Tracing movement messages from the captured frames to the movements table.

Each message is published with an identity of its own, its frame and its place
in it. The raw zone keeps every key of a message, and the hourly load carries
the identity on as an extra field, so equal movements are told apart at every stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.plans import hourly, landing
from railpulse.session import use_utc, workspace
from railpulse.sources import feed, tables

TRACE = "trace_id"
#: Stages in the order that a message passes them.
STAGES = ["feed", "topic", "raw", "table"]


def _ids(rows: DataFrame, json_col: str, stage: int, *keep: str) -> DataFrame:
    trace = F.get_json_object(F.col(json_col).cast("string"), f"$.{TRACE}")
    return rows.select(trace.alias(TRACE), F.lit(stage).alias("stage"), *keep)


def trace_messages(frames: DataFrame, published: DataFrame, landed: DataFrame, movements: DataFrame) -> DataFrame:
    """How far each movement message of the frames got: ``frame_id``, ``msg_index``, ``dt``, ``hour``, ``last_stage``.

    ``published`` are topic records, ``landed`` raw lines with their folder and
    ``movements`` the loaded table, all carrying the identity. Sightings are
    counted up per message in one shuffle. ``dt`` and ``hour`` name the raw
    folder, and are null for a message that never landed. Sightings of
    messages that no frame holds are left out.
    """
    nowhere = [F.lit(None).cast("string").alias(c) for c in ("dt", "hour")]
    sent = feed.movement_messages(frames).select(F.concat_ws("-", "frame_id", "msg_index").alias(TRACE), F.lit(0).alias("stage"), *nowhere)
    seen = (
        sent.union(_ids(published, "value", 1).select("*", *nowhere))
        .union(_ids(landed, "line", 2, "dt", "hour"))
        .union(movements.select(TRACE, F.lit(3), *nowhere))
    )
    found = seen.where(f"{TRACE} is not null").groupBy(TRACE).agg(
        F.min("stage").alias("first_stage"), F.max("stage").alias("stage"), F.max("dt").alias("dt"), F.max("hour").alias("hour")
    )
    place = F.split(TRACE, "-")
    return found.where("first_stage = 0").select(
        place[0].cast("long").alias("frame_id"),
        place[1].cast("int").alias("msg_index"),
        "dt",
        "hour",
        F.element_at(F.array(*map(F.lit, STAGES)), F.col("stage") + 1).alias("last_stage"),
    )


def trace_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the captured frames through topic, raw zone and hourly load, and find each movement message again."""
    use_utc(spark)
    work = workspace(spark, "trace")
    frames = tables.feed_frames(spark, data_dir)
    landing.frames_as_topic(frames, trace=TRACE).write.parquet(f"{work}/topic")
    published = spark.read.parquet(f"{work}/topic")
    landing.land_raw(published, f"{work}/raw", f"{work}/rejects")
    table = f"traced_{uuid.uuid4().hex[:10]}"
    hourly.run_hours(spark, f"{work}/raw", f"{work}/processed", table, f"{work}/table", extra=[TRACE])
    return trace_messages(frames, published, landing.read_landed(spark, f"{work}/raw"), spark.table(table))
