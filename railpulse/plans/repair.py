"""Repairs of zones that are read and rewritten at once: misfiled rows, and too many small files.

Both jobs first write the new content of the hours they change to a journal
beside the zone, and only then replace those hours from it. A run that stops
while it writes the journal has changed nothing. One that stops while it
replaces hours leaves a complete journal, and the next run finishes it before
anything else, so no row is lost or repeated. Only one job may write to a zone
at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions.times import utc_date_text, utc_hour_text
from railpulse.operators.facts import bounded_broadcast
from railpulse.plans.hourly import prepare_writes, read_processed, write_hours
from railpulse.schemas import MOVEMENT, PARTITION_COLUMNS
from railpulse.sources.raw_zone import batch_root, file_lines, hour_path, path_exists, raw_files, read_lines

#: An hour's lines are merged into one file for each so many bytes.
FILE_BYTES = 128 * 1024 * 1024


def journal_root(root: str) -> str:
    return f"{root.rstrip('/')}-journal"


def _mark(spark: SparkSession, path: str) -> None:
    spark.range(0).write.mode("overwrite").parquet(path)


def _replace_hours(spark: SparkSession, root: str, journal: str) -> None:
    """Replace the hours of a complete journal in the zone; doing it again gives the same zone."""
    content = spark.read.parquet(f"{journal}/content")
    if "value" in content.columns:
        # Each piece is one task's, and so one file.
        lines = content.repartition(*PARTITION_COLUMNS, "piece").select("value", *PARTITION_COLUMNS)
        lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS).text(root)
    else:
        write_hours(content, root)
    # An overwrite leaves hours without new rows alone. The few that lost all theirs are emptied one by one.
    emptied = spark.read.parquet(f"{journal}/hours").join(content.select(*PARTITION_COLUMNS).distinct(), PARTITION_COLUMNS, "left_anti")
    for row in emptied.collect():
        spark.createDataFrame([], MOVEMENT).write.mode("overwrite").parquet(hour_path(root, row["dt"], row["hour"]))
    _mark(spark, f"{journal}/done")


def finish_repairs(spark: SparkSession, root: str) -> int:
    """Finish the repairs of a zone that were stopped while they replaced hours; returns how many there were."""
    prepare_writes(spark)
    if not path_exists(spark, journal_root(root)):
        return 0
    marks = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    found = marks.load(journal_root(root)).select(F.regexp_extract("path", "/run=([0-9a-f]+)/(ready|done)/", 0).alias("mark"))
    names = {r.mark for r in found.where("mark != ''").distinct().collect()}
    open_runs = sorted(m.split("/")[1] for m in names if m.endswith("/ready/") and m.replace("/ready/", "/done/") not in names)
    for run in open_runs:
        _replace_hours(spark, root, f"{journal_root(root)}/{run}")
    return len(open_runs)


def _rewrite(spark: SparkSession, root: str, hours: DataFrame, content) -> int:
    """Replace the given hours by ``content(is_changed, hours)``; returns the number of hours."""
    journal = f"{journal_root(root)}/run={uuid.uuid4().hex}"
    hours.write.parquet(f"{journal}/hours")
    changed = spark.read.parquet(f"{journal}/hours")
    # Hours are few, and their dates fewer; the dates prune the folders that are read.
    dates = [r.dt for r in changed.select("dt").distinct().collect()]
    if not dates:
        return 0
    content(F.col("dt").isin(dates), bounded_broadcast(changed)).write.parquet(f"{journal}/content")
    _mark(spark, f"{journal}/ready")
    n = changed.count()
    _replace_hours(spark, root, journal)
    # The marks stay; the rows that this run kept twice don't.
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{journal}/content")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return n


def refile_misplaced(spark: SparkSession, processed_root: str) -> int:
    """Move each row of the processed zone to the hour of its actual time; returns the number of hours rewritten.

    Rows without an actual time stay where they are. Only hours that lose or
    gain rows are rewritten, so repairing a sound zone writes nothing.
    """
    finish_repairs(spark, processed_root)
    zone = read_processed(spark, processed_root)
    right: list[Column] = [F.coalesce(f("actual_timestamp"), F.col(c)) for f, c in zip((utc_date_text, utc_hour_text), PARTITION_COLUMNS, strict=True)]
    moves = zone.select(*PARTITION_COLUMNS, right[0].alias("new_dt"), right[1].alias("new_hour")).distinct()
    moves = moves.where("dt != new_dt or hour != new_hour")
    hours = moves.select(F.explode(F.array(F.struct("dt", "hour"), F.struct(F.col("new_dt").alias("dt"), F.col("new_hour").alias("hour")))).alias("h"))

    def refiled(is_changed: Column, changed: DataFrame) -> DataFrame:
        rows = zone.where(is_changed).join(changed, PARTITION_COLUMNS, "left_semi")
        return rows.withColumns(dict(zip(PARTITION_COLUMNS, right, strict=True))).hint("rebalance", *PARTITION_COLUMNS)

    return _rewrite(spark, processed_root, hours.select("h.*").distinct(), refiled)


def compact_raw_zone(spark: SparkSession, raw_root: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge the small files of each raw hour folder; returns the number of hours rewritten.

    An hour gets one file, or one for each full ``file_bytes``, and is left
    alone if it has no more than that. Lines keep their bytes and their hour,
    broken and repeated ones included. Files that a landing stream wrote are
    left alone as well, because its log names them.
    """
    rewritten = 0
    for root in (raw_root.rstrip("/"), batch_root(raw_root)):
        if not path_exists(spark, root) or path_exists(spark, f"{root}/_spark_metadata"):
            continue
        finish_repairs(spark, root)
        sizes = raw_files(spark, root).groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        sizes = sizes.withColumn("pieces", F.greatest(F.lit(1), F.floor(F.col("bytes") / file_bytes)))

        def merged(is_changed: Column, changed: DataFrame, root: str = root) -> DataFrame:
            lines = file_lines(spark, root, [root], "\n").where(is_changed)
            piece = F.pmod(F.xxhash64("file_name"), F.col("pieces")).alias("piece")
            return lines.join(changed, PARTITION_COLUMNS).select("value", *PARTITION_COLUMNS, piece)

        rewritten += _rewrite(spark, root, sizes.where("files > pieces").select(*PARTITION_COLUMNS, "pieces"), merged)
    return rewritten


def raw_zone_files(spark: SparkSession, root: str) -> DataFrame:
    """Per hour folder of a raw zone: its data files, lines and bytes of lines, line ends left out."""
    lines = read_lines(spark, root).select(*PARTITION_COLUMNS, "value", F.col("_metadata.file_path").alias("file"))
    return lines.groupBy(*PARTITION_COLUMNS).agg(
        F.count_distinct("file").alias("file_count"),
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("value")).cast("long").alias("byte_count"),
    )
