"""Decoding captured frames of the movement feed.

A frame body is a JSON array of ``{header, body}`` messages of many types;
type '0003' is a movement. Frames are decoded where they sit: exploding,
filtering and reshaping are narrow steps, so no frame waits for another and
the same functions serve a batch table and a stream. Timestamps arrive as
epoch milliseconds and leave as London local text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.functions.jsontext import is_json_array
from railpulse.functions.times import epoch_ms_to_instant, london_text
from railpulse.schemas import FRAME_MESSAGE, MOVEMENT_FIELDS, MOVEMENT_TEXT, TIMESTAMP_FIELDS

MOVEMENT_TYPE = "0003"


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add ``messages``, the parsed array, keeping only frames whose body is one valid JSON array.

    The array is read as the raw text of each element, then each element as
    a message, so an element that is not an object is still a message (with
    no type) instead of voiding its whole frame. The filter tests the body
    text only, so the parse itself runs once per frame.
    """
    elements = F.from_json("body", "array<string>")
    # A text element loses its quotes here, so one that holds a message would pass for a message.
    # Only frames in which some text begins like an object need the slower parse that tells them apart.
    kinds = F.from_json("body", "array<variant>")
    apart = F.zip_with(elements, kinds, lambda e, v: F.when(~_is_text(v), e))
    elements = F.when(F.col("body").rlike(r'"(?:\s|\\[tnr])*(?:\{|\\u00)'), F.coalesce(apart, elements)).otherwise(elements)
    return frames.where(is_json_array("body")).withColumn("messages", F.transform(elements, _message))


def _is_text(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def _message(element: Column) -> Column:
    """A message's header fields and its body as JSON text."""
    message = F.from_json(element, FRAME_MESSAGE)
    body = F.from_json(element, "body variant")["body"]
    # A body that is a text keeps its quotes.
    quoted = F.when(_is_text(body), F.to_json(body)).otherwise(message["body"])
    text = F.when(element.rlike(r'"body"\s*:\s*"'), quoted).otherwise(message["body"])
    return F.struct(message["header"].alias("header"), text.alias("body"))


def explode_frames(frames: DataFrame) -> DataFrame:
    """One row per message of every parseable frame, with its position, type and queue time."""
    return (
        parse_frames(frames)
        .select("frame_id", "received_at", F.posexplode("messages").alias("msg_index", "msg"))
        .select(
            "frame_id",
            "received_at",
            F.col("msg_index").cast("int"),
            F.col("msg.header.msg_type").alias("msg_type"),
            epoch_ms_to_instant(F.col("msg.header.msg_queue_timestamp")).alias("msg_queue_time"),
            F.col("msg.body").alias("body"),
        )
    )


def frame_message_counts(frames: DataFrame) -> DataFrame:
    """Per parseable frame: movement messages kept and other messages dropped."""
    def is_movement(m):
        return F.coalesce(m["header"]["msg_type"] == MOVEMENT_TYPE, F.lit(False))

    moves = F.size(F.filter("messages", is_movement))
    return parse_frames(frames).select(
        "frame_id",
        moves.cast("long").alias("movement_count"),
        (F.size("messages") - moves).cast("long").alias("other_count"),
    )


def movement_messages(frames: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type-0003 messages only: frame, position, the ``keep`` columns and the body fields as text."""
    return (
        explode_frames(frames)
        .where(F.col("msg_type") == MOVEMENT_TYPE)
        .select("frame_id", "msg_index", *keep, F.from_json("body", MOVEMENT_TEXT).alias("m"))
    )


def _field(name: str) -> Column:
    raw = F.nullif(F.col(f"m.{name}"), F.lit(""))
    if name in TIMESTAMP_FIELDS:
        return london_text(epoch_ms_to_instant(raw)).alias(name)
    return raw.alias(name)


def normalize_movements(frames: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each movement message as the 29-field record: empty or absent fields NULL, times as London text."""
    return movement_messages(frames, keep).select(
        "frame_id", "msg_index", *keep, *[_field(f) for f in MOVEMENT_FIELDS]
    )


def epoch_to_instant(frames: DataFrame) -> DataFrame:
    """The actual, planned and timetable epoch times of each movement message as instants."""
    return movement_messages(frames).select(
        "frame_id",
        "msg_index",
        epoch_ms_to_instant("m.actual_timestamp").alias("actual_time"),
        epoch_ms_to_instant("m.planned_timestamp").alias("planned_time"),
        epoch_ms_to_instant("m.gbtt_timestamp").alias("gbtt_time"),
    )


def movement_json(fields: list[Column] | None = None) -> Column:
    """The topic message: a JSON object of the 29 fields with NULLs written as JSON null."""
    cols = fields if fields is not None else [F.col(f) for f in MOVEMENT_FIELDS]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def feed_to_topic(frames: DataFrame, keep: tuple[str, ...] = (), trace: str | None = None) -> DataFrame:
    """One keyless topic message per movement message: frame, position and JSON ``value``.

    ``trace`` names a further key that holds the frame and the position.
    """
    fields = [F.col(f) for f in MOVEMENT_FIELDS]
    if trace:
        fields.append(F.concat_ws("-", "frame_id", "msg_index").alias(trace))
    return normalize_movements(frames, keep).select("frame_id", "msg_index", *keep, movement_json(fields).alias("value"))


def frame_message_types(frames: DataFrame) -> DataFrame:
    """Messages and frames per UTC hour of receipt and message type.

    Each frame first reduces its own array to (type, messages) pairs with
    array functions, so the only shuffle carries one row per frame and type.
    """
    per_frame = parse_frames(frames).select(
        F.date_trunc("hour", "received_at").alias("hour_start"),
        F.transform(
            F.array_distinct(F.transform("messages", lambda m: m["header"]["msg_type"])),
            lambda t: F.struct(
                t.alias("msg_type"),
                F.size(F.filter("messages", lambda m: m["header"]["msg_type"].eqNullSafe(t))).alias("n"),
            ),
        ).alias("types"),
    )
    return (
        per_frame.select("hour_start", F.explode("types").alias("t"))
        .groupBy("hour_start", F.col("t.msg_type").alias("msg_type"))
        .agg(F.sum("t.n").cast("long").alias("message_count"), F.count(F.lit(1)).alias("frame_count"))
    )
