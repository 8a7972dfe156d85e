"""The streaming jobs.

* ``start_feed_publisher``: frames become keyless topic messages, stateless.
* ``start_landing``: topic records land in the raw zone under the UTC hour of
  their event time, with no lateness limit, through an exactly-once file sink;
  rejects go to a folder beside it through a second query started with it.
* ``start_status_counts``: running counts per hour and status kept in state
  and written after each batch as idempotent per-batch updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railpulse.plans.landing import landable_lines
from railpulse.schemas import PARTITION_COLUMNS
from railpulse.sources import feed, topic

LANDING_INTERVAL = "60 seconds"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_feed_publisher(
    frames: DataFrame,
    checkpoint: str,
    *,
    servers: str | None = None,
    topic_name: str | None = None,
    path: str | None = None,
    available_now: bool = False,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Publish each movement message of a frame stream to the topic, without a key.

    With ``servers`` and ``topic_name`` the sink is the broker; with ``path``
    it is a Parquet folder holding frame, position and value.
    """
    messages = feed.feed_to_topic(frames)
    if servers is not None:
        writer = (
            messages.select("value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic_name)
        )
    else:
        writer = messages.writeStream.format("parquet").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, interval).start()


def start_landing(
    records: DataFrame,
    raw_root: str,
    reject_root: str,
    checkpoint_root: str,
    *,
    available_now: bool = False,
    interval: str = LANDING_INTERVAL,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Land a topic stream into the raw zone and its rejects beside it.

    The raw zone is a partitioned text file sink: each micro-batch appends
    new, uniquely named files under ``dt=/hour=``, so a record 72 hours late
    lands in its own old hour. There is no watermark and no state. The
    sink's commit log makes each batch land exactly once across restarts;
    read the zone from its root so that the log is honoured. Rejects are
    written by a second query with its checkpoint next to the first.
    """
    lines = landable_lines(records)
    raw = (
        lines.writeStream.format("text")
        .partitionBy(*PARTITION_COLUMNS)
        .option("path", raw_root)
        .option("checkpointLocation", f"{checkpoint_root}/raw")
        .outputMode("append")
    )
    rejects = (
        topic.reject_messages(records).writeStream.format("parquet")
        .option("path", reject_root)
        .option("checkpointLocation", f"{checkpoint_root}/rejects")
        .outputMode("append")
    )
    return (
        _trigger(raw, available_now, interval).start(),
        _trigger(rejects, available_now, interval).start(),
    )


def status_counts(movements: DataFrame) -> DataFrame:
    """Running records per (UTC hour start, status as stored); NULLs are groups."""
    return movements.groupBy(
        F.date_trunc("hour", "actual_timestamp").alias("bucket_start"), "variation_status"
    ).agg(F.count(F.lit(1)).alias("record_count"))


STATUS_KEYS = ["bucket_start", "variation_status"]
STATUS_SCHEMA = "bucket_start timestamp, variation_status string, record_count bigint"


def start_running_aggregate(
    aggregated: DataFrame,
    keys: list[str],
    table_root: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    interval: str = "30 seconds",
    compact_every: int = 100,
    state_partitions: int = 16,
) -> StreamingQuery:
    """Keep a streaming aggregation in checkpointed state and write the changed groups after each batch.

    ``aggregated`` is a streaming ``groupBy().agg()`` over ``keys`` whose values are
    absolute (counts, sums, maxima), so in update mode each batch emits the
    new value of every changed group and writing a batch twice after a
    restart changes nothing. Changes go to ``gen=<g>/changes/batch_id=<n>``;
    every ``compact_every`` batches the generation is folded into one
    snapshot that starts a new generation, so readers list a bounded number
    of folders however long the stream runs.

    The state holds one row per group, so it lives in ``state_partitions``
    partitions rather than the session's shuffle width; the number is fixed
    in the checkpoint at the first start.
    """
    spark = aggregated.sparkSession
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aggregated.schema.fields)

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        gen = latest_generation(spark, table_root)
        changed.write.mode("overwrite").parquet(f"{table_root}/gen={gen}/changes/batch_id={batch_id}")
        if batch_id - gen >= compact_every:
            snapshot = read_generation(spark, table_root, gen, keys, schema)
            snapshot.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
                f"{table_root}/gen={batch_id}/snapshot"
            )

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint)
    )
    # The query copies the session settings when it starts, so the width is
    # set for the start only and the caller's session is left as it was.
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return _trigger(writer, available_now, interval).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def start_status_counts(movements: DataFrame, table_root: str, checkpoint: str, **options) -> StreamingQuery:
    """Running counts per hour and status, written after each batch (see ``start_running_aggregate``)."""
    return start_running_aggregate(status_counts(movements), STATUS_KEYS, table_root, checkpoint, **options)


def _children(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def latest_generation(spark: SparkSession, table_root: str) -> int:
    """The newest generation whose snapshot is committed, or -1 before the first compaction."""
    done = [
        int(name.split("=", 1)[1])
        for name in _children(spark, table_root)
        if name.startswith("gen=") and "_SUCCESS" in _children(spark, f"{table_root}/{name}/snapshot")
    ]
    return max(done, default=-1)


def read_generation(spark: SparkSession, table_root: str, gen: int, keys: list[str], schema: str) -> DataFrame:
    """The values of one generation: its snapshot overlaid with the changes written after it."""
    base = f"{table_root}/gen={gen}"
    parts = []
    if gen >= 0:
        parts.append(spark.read.schema(schema + ", batch_id bigint").parquet(f"{base}/snapshot"))
    if "changes" in _children(spark, base):
        parts.append(spark.read.schema(schema + ", batch_id bigint").parquet(f"{base}/changes"))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), "batch_id").alias("_v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_running(spark: SparkSession, table_root: str, keys: list[str], schema: str) -> DataFrame:
    """The current values of a running aggregate: the latest write of each group."""
    return read_generation(spark, table_root, latest_generation(spark, table_root), keys, schema)


def read_status_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The current counts per (bucket, status)."""
    return read_running(spark, table_root, STATUS_KEYS, STATUS_SCHEMA)


LAG_KEYS = ["event_hour"]
LAG_SCHEMA = "event_hour timestamp, record_count bigint, late_count bigint, max_lag_seconds double"


def start_landing_lag(records: DataFrame, table_root: str, checkpoint: str, **options) -> StreamingQuery:
    """Running landing lag per event hour as topic records arrive (see ``topic.landing_lag``)."""
    return start_running_aggregate(topic.landing_lag(records), LAG_KEYS, table_root, checkpoint, **options)


def read_landing_lag(spark: SparkSession, table_root: str) -> DataFrame:
    """The current landing lag per event hour."""
    return read_running(spark, table_root, LAG_KEYS, LAG_SCHEMA)
