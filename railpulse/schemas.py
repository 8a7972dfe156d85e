"""Schemas of the feed, the topic, the zones and the tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 29 movement fields in table order. The four *_timestamp fields are
# instants in the typed zones and text everywhere upstream.
MOVEMENT_FIELDS = [
    "actual_timestamp",
    "auto_expected",
    "correction_ind",
    "current_train_id",
    "delay_monitoring_point",
    "direction_ind",
    "division_code",
    "event_source",
    "event_type",
    "gbtt_timestamp",
    "line_ind",
    "loc_stanox",
    "next_report_run_time",
    "next_report_stanox",
    "offroute_ind",
    "original_loc_stanox",
    "original_loc_timestamp",
    "planned_event_type",
    "planned_timestamp",
    "platform",
    "reporting_stanox",
    "route",
    "timetable_variation",
    "toc_id",
    "train_id",
    "train_file_address",
    "train_service_code",
    "train_terminated",
    "variation_status",
]

TIMESTAMP_FIELDS = ["actual_timestamp", "gbtt_timestamp", "original_loc_timestamp", "planned_timestamp"]

PARTITION_COLUMNS = ["dt", "hour"]

# Every movement field as text: the shape of a topic message or a raw line.
MOVEMENT_TEXT = StructType([StructField(f, StringType()) for f in MOVEMENT_FIELDS])

# The typed movement record of the processed zone and the movements table.
MOVEMENT = StructType(
    [StructField(f, TimestampType() if f in TIMESTAMP_FIELDS else StringType()) for f in MOVEMENT_FIELDS]
)

MOVEMENT_PARTITIONED = StructType(
    MOVEMENT.fields + [StructField("dt", StringType()), StructField("hour", StringType())]
)


def movements_schema(extra: Iterable[str] = ()) -> StructType:
    """The movements table with ``extra`` text fields between the movement record and its partition."""
    return StructType(MOVEMENT.fields + [StructField(f, StringType()) for f in extra] + MOVEMENT_PARTITIONED.fields[-2:])


COMPANY = StructType([StructField("toc_id", StringType()), StructField("company_name", StringType())])

# One message of a feed frame: a header and a body of text fields. The body
# is kept as raw JSON text so that non-movement types keep all their fields.
FRAME_MESSAGE = StructType(
    [
        StructField(
            "header",
            StructType(
                [StructField("msg_type", StringType()), StructField("msg_queue_timestamp", StringType())]
            ),
        ),
        StructField("body", StringType()),
    ]
)

# The record shape of the movement topic as a broker source delivers it.
TOPIC_RECORD = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

# Raw zone text files, with the folder values declared as text so that
# hour=05 stays '05'.
RAW_TEXT = StructType(
    [StructField("value", StringType()), StructField("dt", StringType()), StructField("hour", StringType())]
)

# Staged movement columns used by the reports.
STAGED_COLUMNS = ["event_type", "actual_timestamp_utc", "event_source", "train_id", "variation_status", "toc_id"]

# The accepted values declared for the staged columns.
ACCEPTED_EVENT_TYPES = ["ARRIVAL", "DEPARTURE"]
ACCEPTED_STATUSES = ["ON TIME", "LATE", "EARLY", "OFF ROUTE"]
