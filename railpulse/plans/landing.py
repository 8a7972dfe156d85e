"""Landing the movement topic into the raw zone, and the model runs on top of the table.

``land_raw`` files each landable record under the UTC date and hour of its
event time, as one JSON line with every key kept, and returns the rejects
instead of dropping them. ``publish_views`` exposes the staging, fact and
report models to SQL users as lazy views. ``build_marts`` materialises the
fact once and the five reports from it. ``frames_to_marts`` runs the whole
chain from captured feed frames to the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators import facts, marts
from railpulse.plans import hourly
from railpulse.plans.reports import REPORT_DATE, REPORT_DAYS
from railpulse.schemas import PARTITION_COLUMNS
from railpulse.session import use_utc, workspace
from railpulse.sources import feed, tables, topic
from railpulse.sources.raw_zone import batch_root, read_raw_zone


def landable_lines(records: DataFrame) -> DataFrame:
    """Landable records as (dt, hour, line): the payload on one line, all keys kept."""
    # A raw line break can only sit between JSON tokens, so replacing it with
    # a space keeps the document, every key and every value exactly.
    return topic.with_event_partition(topic.valid_records(records)).select(
        "dt", "hour", F.regexp_replace("payload", r"[\r\n]+", " ").alias("line")
    )


def land_raw(records: DataFrame, raw_root: str, reject_root: str | None = None) -> DataFrame:
    """Append landable records to the raw zone and return the rejects.

    Batches land beside the folders that a landing stream writes
    (``batch_root``), and readers of the zone take both. Files are appended under
    ``dt=YYYY-MM-DD/hour=HH``; Spark names each file
    uniquely per write, so a new batch never replaces an earlier one. The
    ``rebalance`` hint keeps one busy hour from becoming one huge file and
    quiet hours from becoming many tiny ones. An empty batch writes nothing.
    """
    lines = landable_lines(records)
    if not lines.isEmpty():
        lines.hint("rebalance", *PARTITION_COLUMNS).write.mode("append").partitionBy(*PARTITION_COLUMNS).text(
            batch_root(raw_root)
        )
    rejects = topic.reject_messages(records)
    if reject_root is not None and not rejects.isEmpty():
        rejects.write.mode("append").parquet(batch_root(reject_root))
    return rejects


def read_landed(spark: SparkSession, raw_root: str) -> DataFrame:
    """The raw zone read back from its root as (dt, hour, line)."""
    return read_raw_zone(spark, raw_root).select("dt", "hour", F.col("value").alias("line"))


def land_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the captured topic into a new raw zone and read the zone back."""
    use_utc(spark)
    work = workspace(spark, "landing")
    land_raw(tables.topic_records(spark, data_dir), f"{work}/raw", f"{work}/rejects")
    return read_landed(spark, f"{work}/raw")


VIEW_NAMES = [
    "stg_movements",
    "stg_operating_companies",
    "fct_movements",
    "top_late_company",
    "top_on_time_company",
    "top_off_route_train",
    "peak_late_hour",
    "never_late_trains",
]


def model_frames(movements: DataFrame, companies: DataFrame, as_of=REPORT_DATE, days=REPORT_DAYS) -> dict:
    """The staging, fact and report models as lazy DataFrames, by view name."""
    fact = facts.fact_movements(movements, companies)
    return {
        "stg_movements": facts.stage_movements(movements),
        "stg_operating_companies": facts.stage_companies(companies),
        "fct_movements": fact,
        "top_late_company": marts.top_late_company(fact, as_of, days),
        "top_on_time_company": marts.top_on_time_company(fact, as_of, days),
        "top_off_route_train": marts.top_off_route_train(fact),
        "peak_late_hour": marts.peak_late_hour(fact),
        "never_late_trains": marts.never_late_trains(fact),
    }


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the eight model views and report how many rows each returns.

    The views are temporary views over lazy plans; no data is copied, and
    publishing twice replaces each view with an identical one.
    """
    use_utc(spark)
    frames = model_frames(tables.movements(spark, data_dir), tables.operating_companies(spark, data_dir))
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name in VIEW_NAMES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


REPORTS = ["top_late_company", "top_on_time_company", "top_off_route_train", "peak_late_hour", "never_late_trains"]


def build_models(spark: SparkSession, movements: DataFrame, companies: DataFrame, out_root: str,
                 as_of=REPORT_DATE, days=REPORT_DAYS, loaded: bool = False) -> DataFrame:
    """One model run: write the fact once, then the five reports computed from the written fact.

    Writing the fact cuts the lineage, so the reports read a compact
    seven-column table instead of joining the movements five times. With
    ``loaded`` (a table filled by the hourly load), the recent-window reports
    also prune old hour partitions of the movements table.
    Returns (model_name, row_count) for the tables written.
    """
    hourly.prepare_writes(spark)
    fact_path = f"{out_root}/fct_movements"
    facts.fact_movements(movements, companies).write.mode("overwrite").parquet(fact_path)
    fact = spark.read.parquet(fact_path)
    recent_fact = (
        facts.fact_movements(facts.loaded_since(movements, as_of, days), companies) if loaded else fact
    )
    built = {
        "top_late_company": marts.top_late_company(recent_fact, as_of, days),
        "top_on_time_company": marts.top_on_time_company(recent_fact, as_of, days),
        "top_off_route_train": marts.top_off_route_train(fact),
        "peak_late_hour": marts.peak_late_hour(fact),
        "never_late_trains": marts.never_late_trains(fact),
    }
    for name, df in built.items():
        df.write.mode("overwrite").parquet(f"{out_root}/{name}")
    counts = [
        spark.read.parquet(f"{out_root}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("model_name"), "row_count")
        for name in ["fct_movements"] + REPORTS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return build_models(
        spark,
        tables.movements(spark, data_dir),
        tables.operating_companies(spark, data_dir),
        workspace(spark, "models"),
    )


def frames_as_topic(frames: DataFrame, trace: str | None = None) -> DataFrame:
    """Feed frames as topic records: one keyless message per movement, stamped with the frame's receipt.

    With ``trace``, each message has a key of that name that holds its frame and its place in it.
    """
    return feed.feed_to_topic(frames, keep=("received_at",), trace=trace).select(
        F.lit("movements").alias("topic"),
        F.lit(0).alias("partition"),
        (F.shiftleft(F.col("frame_id").cast("long"), 24) + F.col("msg_index")).cast("long").alias("offset"),
        F.col("received_at").alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )


def frames_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain: frames to topic messages, landed, loaded hour by hour, then the reports built."""
    use_utc(spark)
    work = workspace(spark, "chain")
    # The topic is a real boundary: publish once, then land what was
    # published, instead of re-deriving every message for each use of it.
    frames_as_topic(tables.feed_frames(spark, data_dir)).write.mode("overwrite").parquet(f"{work}/topic")
    land_raw(spark.read.parquet(f"{work}/topic"), f"{work}/raw", f"{work}/rejects")
    table = f"movements_{work.rsplit('-', 1)[-1]}"
    hourly.run_hours(spark, f"{work}/raw", f"{work}/processed", table, f"{work}/table")
    movements = spark.table(table)
    return build_models(spark, movements, tables.operating_companies(spark, data_dir), f"{work}/models", loaded=True)
