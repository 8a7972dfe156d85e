"""Column expressions shared by the jobs: time conversion and JSON checks.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation with no Python in the hot path.
"""

from railpulse.functions.jsontext import is_json_array, is_json_object, is_single_json_value, reject_reason
from railpulse.functions.times import (
    epoch_ms_to_instant,
    event_time_choice,
    hour_label,
    london_text,
    parse_instant,
    partition_id,
    utc_date_text,
    utc_hour_text,
)

__all__ = [
    "epoch_ms_to_instant",
    "event_time_choice",
    "hour_label",
    "is_json_array",
    "is_json_object",
    "is_single_json_value",
    "london_text",
    "parse_instant",
    "partition_id",
    "reject_reason",
    "utc_date_text",
    "utc_hour_text",
]
