"""Readers for the Parquet tables of a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded movements table: 29 movement fields, then its ``dt`` and ``hour`` partition."""
    return read_table(spark, data_dir, "movements")


def operating_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operating-company lookup: ``toc_id`` and ``company_name``."""
    return read_table(spark, data_dir, "operating_companies")


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement-topic records as a broker source delivers them."""
    return read_table(spark, data_dir, "topic_records")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed raw zone as a table: one row per NDJSON line with its folder and file."""
    return read_table(spark, data_dir, "raw_lines")


def feed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured frames of the movement feed, each a JSON array of messages."""
    return read_table(spark, data_dir, "feed_frames")


def station_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of trains that call at stations, in the columns of the movements table."""
    return read_table(spark, data_dir, "station_calls")
