"""Time conversion between the feed's epoch milliseconds, London local text and UTC.

The feed carries epoch milliseconds. Topic messages and raw lines carry
Europe/London local time with its offset, so that the two 01:30s of the night
the clocks go back stay distinct. All stored instants and all report dates
and hours are UTC; the session must run in UTC (see ``railpulse.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONDON = "Europe/London"

# A usable timestamp text: a date, a space or 'T', a time with an optional
# fraction, then an optional 'Z' or numeric offset. No zone means UTC.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"

# Whole epoch milliseconds, and the largest that fits an instant's microseconds.
EPOCH_MS = r"^-?[0-9]+\z"
MAX_EPOCH_MS = (2**63 - 1) // 1000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_instant(text) -> Column:
    """Epoch-millisecond text to an instant; empty, absent or non-integer text gives NULL."""
    t = _col(text)
    ms = F.when(t.rlike(EPOCH_MS), t.try_cast("long"))
    return F.timestamp_millis(F.when(ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), ms))


def parse_instant(text) -> Column:
    """ISO text to the UTC instant it names, or NULL when the text is not usable.

    The strict pattern runs first because Spark's own parser also accepts a
    bare year or a bare time of day.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT), t.try_cast("timestamp"))


def london_text(ts) -> Column:
    """Render an instant as London local time 'YYYY-MM-DD HH:MM:SS[.ffffff]+HH:MM'.

    The six-digit fraction appears only when it is not zero. The offset is
    computed from the local and UTC readings of the same instant, which is
    what tells the two passes through the repeated autumn hour apart.
    """
    t = _col(ts)
    local = F.from_utc_timestamp(t, LONDON)
    offset = F.floor((F.unix_micros(local) - F.unix_micros(t)) / F.lit(1_000_000)).cast("long")
    magnitude = F.abs(offset)
    sign = F.when(offset < 0, F.lit("-")).otherwise(F.lit("+"))
    zone = F.concat(
        sign,
        F.lpad((magnitude / 3600).cast("long").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(((magnitude % 3600) / 60).cast("long").cast("string"), 2, "0"),
    )
    micros = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(t.isNotNull(), F.concat(F.date_format(local, "yyyy-MM-dd HH:mm:ss"), fraction, zone))


def utc_date_text(ts) -> Column:
    """UTC date of an instant as 'YYYY-MM-DD'."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def utc_hour_text(ts) -> Column:
    """UTC hour of an instant as two digits."""
    return F.date_format(_col(ts), "HH")


def hour_label(ts) -> Column:
    """UTC time of day truncated to the hour, as 'HH:00:00'."""
    return F.date_format(_col(ts), "HH:00:00")


def partition_id(ts) -> Column:
    """Hour partition identifier 'YYYYMMDDHH' of an instant."""
    return F.date_format(_col(ts), "yyyyMMddHH")


def event_time_choice(actual_text, planned_text, ingest_ts) -> tuple[Column, Column]:
    """The instant that files a record, and the name of its source.

    The first usable of the actual and planned timestamp texts wins; a record
    with neither falls back to the time it reached the topic, passed in as a
    column so that a replay files every record exactly as the first run did.
    """
    actual = parse_instant(actual_text)
    planned = parse_instant(planned_text)
    chosen = F.coalesce(actual, planned, _col(ingest_ts))
    basis = (
        F.when(actual.isNotNull(), F.lit("actual"))
        .when(planned.isNotNull(), F.lit("planned"))
        .when(_col(ingest_ts).isNotNull(), F.lit("ingest"))
    )
    return chosen, basis
