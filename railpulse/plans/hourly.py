"""The hourly batch: raw folders to the processed zone, then to the movements table.

``transform_hours`` rewrites processed hours from their raw folders;
``load_hours`` replaces hour partitions of the movements table with the rows
whose actual time is in that hour; ``run_hours`` does both for a range and
keeps an audit record per hour. Every step replaces whole hours, so a rerun
of any hour leaves the zone and the table as they were.

A range is handled by one Spark job per step, not one per hour: the
processed zone and the table are written with dynamic partition overwrite,
which replaces exactly the hours present in the output, and the ``rebalance``
hint sizes the files of busy and quiet hours alike.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators.audits import in_own_hour
from railpulse.schemas import MOVEMENT_FIELDS, MOVEMENT_PARTITIONED, PARTITION_COLUMNS, movements_schema
from railpulse.session import use_utc, workspace
from railpulse.sources.raw_zone import batch_root, path_exists, raw_files, read_raw_zone, typed_lines

Hours = list[tuple[str, str]]

DT_PATTERN = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
HOUR_PATTERN = re.compile(r"^[0-9]{2}$")

AUDIT = "dt string, hour string, files_read bigint, rows_read bigint, rows_loaded bigint, rows_left_out bigint"


def prepare_writes(spark: SparkSession) -> None:
    """Session settings every writing job needs: UTC, instants as INT64 microseconds, and many small files in a task.

    INT64 microseconds keep row-group statistics, so time filters can skip
    data; the older INT96 encoding has none. By default Spark counts a file
    as 4 MB at least, which gives a zone of small files a task for every 32.
    """
    use_utc(spark)
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.files.openCostInBytes", "256k")


def write_hours(df: DataFrame, root: str) -> None:
    """Write rows partitioned by (dt, hour), replacing only the hours present in ``df``."""
    (
        df.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(root)
    )


def transform_hours(
    spark: SparkSession, raw_root: str, processed_root: str, hours: Hours | None = None, extra: Sequence[str] = ()
) -> bool:
    """Convert raw folders to typed Parquet in the processed zone; ``True`` when anything was written.

    A missing or empty hour is a clean no-op: nothing is written and no
    other hour is touched. Each line is parsed once. ``extra`` names fields
    that messages carry beyond the 29, to be kept as text.
    """
    prepare_writes(spark)
    lines = read_raw_zone(spark, raw_root, hours)
    if lines.isEmpty():
        return False
    write_hours(typed_lines(lines, keep=PARTITION_COLUMNS, extra=extra), processed_root)
    return True


OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def read_processed(
    spark: SparkSession, processed_root: str, hours: Hours | None = None, extra: Sequence[str] = ()
) -> DataFrame:
    """The processed zone with its declared schema; ``hours`` prune the folders read.

    A zone that doesn't exist yet has no rows, and ``extra`` fields are null in hours written without them.
    """
    schema = movements_schema(extra)
    if not path_exists(spark, processed_root):
        path = f"{workspace(spark, 'empty-zone')}/processed"
        spark.createDataFrame([], schema).write.parquet(path)
        return spark.read.schema(schema).parquet(path)
    df = spark.read.schema(schema).parquet(processed_root)
    if hours is not None:
        df = df.where(F.struct("dt", "hour").isin([F.struct(F.lit(d), F.lit(h)) for d, h in hours]))
    return df


def ensure_table(spark: SparkSession, table: str, location: str, extra: Sequence[str] = ()) -> None:
    """Create the movements table, partitioned by dt and hour, unless it exists.

    An existing table gains those ``extra`` text fields that it lacks; they are null in the hours loaded before.

    A database named in ``table`` ('rail.movements') is created first if absent.
    A table created over hour folders that are already there takes them in.
    """
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rsplit('.', 1)[0]}")
    if spark.catalog.tableExists(table):
        missing = [f for f in extra if f not in spark.table(table).columns]
        if missing:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{f}` STRING' for f in missing)})")
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in movements_schema(extra).fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"PARTITIONED BY (dt, hour) LOCATION '{location}'"
    )
    if path_exists(spark, location):
        spark.catalog.recoverPartitions(table)


def load_hours(
    spark: SparkSession, processed_root: str, table: str, location: str, hours: Hours | None = None
) -> DataFrame:
    """Replace hour partitions of ``table`` with the processed rows that belong to their hour.

    Hours without processed files are skipped. Rows with no actual time, or
    one in another hour, are left out and counted. An hour whose rows are all
    left out is still cleared, with a static partition overwrite, so a rerun
    never leaves stale rows behind. Returns the per-hour audit, written next
    to the table.
    """
    prepare_writes(spark)
    processed = read_processed(spark, processed_root, hours)
    audit = processed.groupBy(*PARTITION_COLUMNS).agg(
        F.count_distinct(F.col("_metadata.file_path")).alias("files_read"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(in_own_hour()).alias("rows_loaded"),
    ).withColumn("rows_left_out", F.col("rows_read") - F.col("rows_loaded"))
    kept = keep_audit(spark, audit, f"{location.rstrip('/')}_audit")
    _load_frame(spark, processed, table, location, kept)
    return kept


def clear_hour(spark: SparkSession, table: str, dt: str, hour: str) -> None:
    """Empty one hour partition of ``table`` (a static overwrite with no rows)."""
    columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString().upper()}) AS `{f.name}`"
                        for f in spark.table(table).schema.fields if f.name not in PARTITION_COLUMNS)
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION ({_spec(dt, hour)}) SELECT {columns} WHERE false"
    )


def file_counts(spark: SparkSession, raw_root: str, hours: Hours | None = None) -> DataFrame:
    """Files in each raw folder, from their listing: ``dt``, ``hour`` and ``files_read``."""
    roots = [r for r in (raw_root, batch_root(raw_root)) if path_exists(spark, r)]
    files = reduce(DataFrame.union, [raw_files(spark, r) for r in roots])
    if hours is not None:
        files = files.where(F.struct("dt", "hour").isin([F.struct(F.lit(d), F.lit(h)) for d, h in hours]))
    return files.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("files_read"))


def hour_audit(processed: DataFrame, files: DataFrame) -> DataFrame:
    """Per hour of ``files``: files and rows read, rows loaded (those in their own hour) and rows left out.

    The rows are counted in the processed zone, where they need no parsing.
    """
    rows = processed.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(in_own_hour()).alias("rows_loaded")
    )
    return files.join(rows, PARTITION_COLUMNS).withColumn("rows_left_out", F.col("rows_read") - F.col("rows_loaded"))


def run_hours(
    spark: SparkSession,
    raw_root: str,
    processed_root: str,
    table: str,
    location: str,
    hours: Hours | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Transform, check and load a range of hours (all raw folders when ``hours`` is None).

    The load is skipped when the transform wrote nothing. The audit of each
    raw folder (files, lines, lines loaded and left out) is written beside the
    table and returned. ``extra`` fields of the messages are carried into the
    table as text.
    """
    if not transform_hours(spark, raw_root, processed_root, hours, extra):
        return spark.createDataFrame([], AUDIT)
    processed = read_processed(spark, processed_root, hours, extra)
    audit = hour_audit(processed, file_counts(spark, raw_root, hours))
    audit = keep_audit(spark, audit, f"{location.rstrip('/')}_run_audit")
    if hours is None:
        # Load exactly the hours the raw zone holds: the audit has one small row per hour.
        processed = processed.join(F.broadcast(audit.select(*PARTITION_COLUMNS)), PARTITION_COLUMNS, "left_semi")
    _load_frame(spark, processed, table, location, audit, extra)
    return audit


def hour_of(partition_id: str) -> tuple[str, str]:
    """The (dt, hour) folder of an hour partition identifier 'YYYYMMDDHH'."""
    if not re.fullmatch(r"[0-9]{10}", partition_id):
        raise ValueError(f"not an hour partition id: {partition_id!r}")
    return f"{partition_id[:4]}-{partition_id[4:6]}-{partition_id[6:8]}", partition_id[8:]


def hours_between(first: str, last: str) -> Hours:
    """All hours from ``first`` to ``last``, both 'YYYYMMDDHH' and included, for the jobs that take hours.

    Rerunning recent hours picks up files that landed late in their raw folders.
    """
    at, end = (datetime.strptime(" ".join(hour_of(p)), "%Y-%m-%d %H") for p in (first, last))
    count = int((end - at).total_seconds()) // 3600 + 1
    return [hour_of(f"{at + timedelta(hours=n):%Y%m%d%H}") for n in range(count)]


def run_hour(spark: SparkSession, raw_root: str, processed_root: str, table: str, location: str,
             partition_id: str) -> DataFrame:
    """The hourly job for one hour 'YYYYMMDDHH': transform, check, load and audit it.

    A scheduler calls this once per hour; rerunning an hour, for instance
    after late files landed in its raw folder, replaces it whole.
    """
    return run_hours(spark, raw_root, processed_root, table, location, [hour_of(partition_id)])


def keep_audit(spark: SparkSession, audit: DataFrame, root: str) -> DataFrame:
    """Write one run's audit (one row per hour, a small table) under ``root`` and read it back.

    Each run gets its own folder, so the audit history of every load is kept
    and a rerun adds a new record instead of rewriting an old one.
    """
    path = f"{root}/run={uuid.uuid4().hex}"
    audit.coalesce(1).write.mode("overwrite").parquet(path)
    return read_audit(spark, path)


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    """An audit folder read back with its declared schema, so hour '05' stays text."""
    return spark.read.schema(AUDIT).parquet(root).select(
        "dt", "hour", "files_read", "rows_read", "rows_loaded", "rows_left_out"
    )


def _load_frame(
    spark: SparkSession, processed: DataFrame, table: str, location: str, audit: DataFrame, extra: Sequence[str] = ()
) -> None:
    """Load the in-hour rows of ``processed``, then clear the audited hours that loaded nothing."""
    ensure_table(spark, table, location, extra)
    # A table may have fields that these rows lack.
    missing = {f: F.lit(None).cast("string") for f in spark.table(table).columns if f not in processed.columns}
    loaded = processed.where(in_own_hour()).withColumns(missing).select(*spark.table(table).columns)
    # An insert into a table follows this session setting only; without it every other hour would go.
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        loaded.hint("rebalance", *PARTITION_COLUMNS).write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(OVERWRITE_MODE, before)
    # The audit holds one row per hour; the emptied hours are a handful of
    # partition keys, and only those the table already has need clearing.
    for row in audit.where(F.col("rows_loaded") == 0).select(*PARTITION_COLUMNS).collect():
        if has_partition(spark, table, row["dt"], row["hour"]):
            clear_hour(spark, table, row["dt"], row["hour"])


def _spec(dt: str, hour: str) -> str:
    if not (DT_PATTERN.match(dt) and HOUR_PATTERN.match(hour)):
        raise ValueError(f"not an hour partition: dt={dt!r} hour={hour!r}")
    return f"dt = '{dt}', hour = '{hour}'"


def has_partition(spark: SparkSession, table: str, dt: str, hour: str) -> bool:
    """Whether ``table`` has the (dt, hour) partition, from catalog metadata alone."""
    return len(spark.sql(f"SHOW PARTITIONS {table} PARTITION ({_spec(dt, hour)})").take(1)) > 0


def overwrite_hours(spark: SparkSession, batch: DataFrame, processed_root: str) -> None:
    """Write a batch of typed rows with (dt, hour) so that only the hours it holds are replaced."""
    prepare_writes(spark)
    write_hours(batch.select(*[f.name for f in MOVEMENT_PARTITIONED.fields]), processed_root)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*MOVEMENT_FIELDS, *PARTITION_COLUMNS)
