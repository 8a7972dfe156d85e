"""Repairs of the processed and the raw zone, also when they are stopped part way. All rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from railpulse.plans import hourly, repair
from railpulse.schemas import MOVEMENT_PARTITIONED
from railpulse.session import workspace

#: Train, actual time, and the hour the row is filed under; hour 07 of the second day loses all its rows.
ROWS = [
    ("right", "2024-08-25 05:10:00", "2024-08-25", "05"), ("late", "2024-08-25 05:59:59", "2024-08-25", "06"),
    ("late", "2024-08-25 05:59:59", "2024-08-25", "06"), ("untimed", None, "2024-08-25", "06"),
    ("next day", "2024-08-25 23:30:00", "2024-08-26", "07"), ("quiet", "2024-08-27 01:00:00", "2024-08-27", "01"),
]
REPAIRED = Counter({
    ("right", "2024-08-25", "05"): 1, ("late", "2024-08-25", "05"): 2, ("untimed", "2024-08-25", "06"): 1,
    ("next day", "2024-08-25", "23"): 1, ("quiet", "2024-08-27", "01"): 1,
})


class Stopped(Exception):
    pass


def stop(*_):
    raise Stopped


@pytest.fixture
def processed(spark):
    root = f"{workspace(spark, 'refile')}/processed"
    rows = spark.createDataFrame(ROWS, "train_id string, at string, dt string, hour string").withColumn("actual_timestamp", F.col("at").cast("timestamp"))
    given = {"train_id", "actual_timestamp", "dt", "hour"}
    hourly.overwrite_hours(spark, rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in MOVEMENT_PARTITIONED if f.name not in given}), root)
    return root


def filed(spark, root):
    return Counter((r.train_id, r.dt, r.hour) for r in hourly.read_processed(spark, root).collect())


def files_of(spark, root):
    return {r.path for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path").collect()}


def test_rows_move_to_their_own_hour(spark, processed):
    quiet = {f for f in files_of(spark, processed) if "dt=2024-08-27" in f}
    assert repair.refile_misplaced(spark, processed) == 4
    assert filed(spark, processed) == REPAIRED
    after = files_of(spark, processed)
    assert quiet and quiet <= after
    assert repair.refile_misplaced(spark, processed) == 0
    assert files_of(spark, processed) == after


@pytest.mark.parametrize("step", ["_replace_hours", "_mark"])
def test_a_stopped_repair_loses_nothing(spark, processed, monkeypatch, step):
    before = filed(spark, processed)
    with monkeypatch.context() as broken:
        broken.setattr(repair, step, stop)
        with pytest.raises(Stopped):
            repair.refile_misplaced(spark, processed)
    assert filed(spark, processed) == before
    repair.refile_misplaced(spark, processed)
    assert filed(spark, processed) == REPAIRED


def test_a_repair_stopped_between_hours_is_finished_first(spark, processed, monkeypatch):
    # The hours are replaced, but the one that lost all its rows isn't emptied yet: its row is there twice.
    with monkeypatch.context() as broken:
        broken.setattr(repair, "hour_path", stop)
        with pytest.raises(Stopped):
            repair.refile_misplaced(spark, processed)
    assert sum(filed(spark, processed).values()) == len(ROWS) + 1
    assert repair.finish_repairs(spark, processed) == 1
    assert filed(spark, processed) == REPAIRED
    assert repair.finish_repairs(spark, processed) == 0


@pytest.fixture
def raw(spark, tmp_path):
    lines = {
        "dt=2024-08-25/hour=05": ['{"a":1}\n{"a":1}\n', '{"cut\n\n', "with\rreturn\r\n", "tür \n"],
        "dt=2024-08-25/hour=06": ["x" * 700 + "\n", "y" * 700 + "\n", "z" * 700 + "\n"],
        "dt=2024-08-26/hour=00": ["alone\n"],
    }
    for folder, files in lines.items():
        (tmp_path / "raw" / folder).mkdir(parents=True)
        for i, text in enumerate(files):
            (tmp_path / "raw" / folder / f"batch-{i}.json").write_bytes(text.encode())
    return str(tmp_path / "raw"), Counter((f, line) for f, files in lines.items() for line in "".join(files).split("\n")[:-1])
