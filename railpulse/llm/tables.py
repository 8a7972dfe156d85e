"""Reading, writing and grouping helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from railpulse.session import workspace


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    folder = workspace(df.sparkSession, name)
    for own in _noted:
        own.append(folder)
    df.write.parquet(f"{folder}/table")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")


_noted: list[list[str]] = []


@contextmanager
def noted_tables() -> Iterator[list[str]]:
    """Collect the folders of all work tables that are stored meanwhile."""
    folders: list[str] = []
    _noted.append(folders)
    try:
        yield folders
    finally:
        _noted.remove(folders)


def remove_tables(spark: SparkSession, folders: list[str]) -> None:
    """Remove work tables that this run stored."""
    for folder in folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup rows sorted by an integer key so that no key's rows are split between tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            held.append(batch.slice(0, cut))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, and the end of the last."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]) if len(keys) else np.zeros(1, int)
