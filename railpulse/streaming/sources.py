"""Streaming sources: the movement topic on a broker, or files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def topic_stream(spark: SparkSession, servers: str, topic: str, max_offsets: int | None = None) -> DataFrame:
    """The movement topic as a stream of broker records.

    Without saved progress the stream starts at the earliest offset.
    ``max_offsets`` caps a micro-batch; it is unset by default, since a cap
    only slows ingest and never starts a batch early.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if max_offsets is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets))
    return reader.load()


def parquet_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in ``path`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)
