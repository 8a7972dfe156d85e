"""Sharding documents into shards of near-equal bytes by sampled splitters.

Records are ordered by a hash of their text, then by id, so equal texts lie
together. A sample in proportion to size gives splitters that cut this order
into many ranges of similar weight; ranges that turn out overfull get more
splitters from a denser sample. Exact sums per range then place every record,
and the shards are equal stretches of the order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.tables import stored

SHARDS = 16
#: Records of a range; one with over twice as many is split again.
RANGE_ROWS = 20_000
#: Sampled records for each splitter.
OVERSAMPLING = 8
#: Equal texts stay in one shard if together they have no more than this part of a shard.
WHOLE_GROUP = 0.05


class Splitters:
    """Cut points ``(key, id)`` in rising order; a record's range is the number of cuts up to it."""

    def __init__(self, cuts: set[tuple[int, int]]) -> None:
        ordered = sorted(cuts)
        self.keys = np.array([k for k, _ in ordered], dtype=np.int64)
        self.ids = np.array([i for _, i in ordered], dtype=np.int64)

    def ranges(self, keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        low, high = np.searchsorted(self.keys, keys, side="left"), np.searchsorted(self.keys, keys, side="right")
        out = low.copy()
        tied = np.flatnonzero(low < high)
        for first in np.unique(low[tied]):
            own = tied[low[tied] == first]
            out[own] += np.searchsorted(self.ids[first : high[own[0]]], ids[own], side="right")
        return out


def _ranged(rows: DataFrame, splitters: Splitters) -> DataFrame:
    @F.pandas_udf("long")
    def range_of(keys: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series(splitters.ranges(keys.to_numpy(), ids.to_numpy()))

    return rows.withColumn("range", range_of("key", "id"))


def _splitters(rows: DataFrame, n_rows: int, n_bytes: int) -> Splitters:
    """Cut points from size-weighted samples, refined until no range is overfull."""
    cuts: set[tuple[int, int]] = set()
    wanted = max(SHARDS, -(-n_rows // RANGE_ROWS))
    chance = F.col("size") * (wanted * OVERSAMPLING / max(n_bytes, 1))
    pool = rows
    for seed in range(1, 9):
        draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
        sample = sorted((r.key, r.id) for r in pool.where(draw < chance).select("key", "id").collect())
        picked = sample[OVERSAMPLING // 2 :: OVERSAMPLING]
        repeated = {k for (k, _), (other, _) in zip(picked, picked[1:], strict=False) if k == other}
        # A text with one cut only is not cut at all: the range begins with its first copy.
        cuts |= {(k, i if k in repeated else -(1 << 63)) for k, i in picked}
        splitters = Splitters(cuts)
        counts = _ranged(rows, splitters).groupBy("range").count()
        overfull = counts.where(F.col("count") > 2 * RANGE_ROWS)
        if overfull.isEmpty():
            break
        pool = _ranged(rows, splitters).join(overfull, "range")
        chance = F.lit(OVERSAMPLING / RANGE_ROWS * 2)
    return splitters


def sharded(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """The shard of every document: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one, and shards differ in total
    size by little more than a document or a small group of copies. Slots
    number a shard's documents from 0 without gaps. Null texts have size 1.
    Ids must be unique and not null; other columns are ignored, and an empty
    table gives an empty result. The sampled keys, one for some thousand
    documents, pass through the driver.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = documents.select(
        F.col(id_col).cast("long").alias("id"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    rows = stored(rows, "sizes")
    n_rows, n_bytes = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranged = _ranged(rows, _splitters(rows, n_rows, n_bytes))

    # Ranges are few: their running sums pass through one small task.
    sums = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    sums = sums.selectExpr(
        "range", "sum(bytes) over (order by range) - bytes as bytes_before", "sum(n) over (order by range) - n as rows_before"
    )
    placed = ranged.selectExpr(
        "*",
        "sum(size) over (partition by range order by key, id rows unbounded preceding) - size as inside",
        "row_number() over (partition by range order by key, id) - 1 as row_inside",
    ).selectExpr(
        "*",
        "min(inside) over (partition by range, key) as group_inside",
        "sum(size) over (partition by range, key) as group_size",
    )
    placed = placed.join(sums, "range")
    whole = F.col("group_size") <= WHOLE_GROUP * n_bytes / shards
    middle = F.col("bytes_before") + F.when(whole, F.col("group_inside") + F.col("group_size") / 2).otherwise(
        F.col("inside") + F.col("size") / 2
    )
    shard = F.least(F.floor(middle * shards / max(n_bytes, 1)), F.lit(shards - 1)).cast("int")
    placed = placed.select(
        "id", "size", "text_crc32", shard.alias("shard"), (F.col("rows_before") + F.col("row_inside")).alias("position")
    )
    placed = stored(placed, "shards")
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))  # one row for each shard
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )
