"""railpulse: train-movement analytics on Spark.

The library turns a live feed of train-movement messages into hour-partitioned
raw files, typed Parquet and a partitioned movements table, then answers
punctuality questions and data-quality checks over that table. Every job is a
function of DataFrames (or of paths and a SparkSession) that builds one lazy
plan; Spark picks the physical strategy.
"""

from railpulse.session import use_utc, workspace

__all__ = ["use_utc", "workspace"]
