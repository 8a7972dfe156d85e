"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents are dealt into blocks of equal size. A source whose
target weight is ``w`` releases its block ``k`` at slot ``k / w`` and owes it by
slot ``(k + 1) / w``. Filling each slot with the released block of the earliest
deadline keeps every source less than one block away from its target share at
every point, for as long as its documents last. No document is dropped or
repeated: when a source runs out, the others go on in proportion.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.tables import stored

#: UTF-8 bytes of a block.
BLOCK_BYTES = 1 << 16
#: Documents whose running total one task adds up.
BUCKET_ROWS = 50_000


def whole_parts(weights: list[float]) -> list[int]:
    """Whole numbers in exactly the proportions of the weights as written, so that no rounding adds up."""
    exact = [Fraction(repr(w)) for w in weights]
    common = lcm(*(w.denominator for w in exact))
    return [int(w * common) for w in exact]


def schedule(parts: list[int], blocks: list[int]) -> Iterator[tuple[int, int]]:
    """Each source's blocks as ``(source, block)`` in slot order, earliest deadline first."""
    whole = sum(parts)
    waiting = [(0, i, 0) for i, n in enumerate(blocks) if n]
    ready: list[tuple[int, int, int]] = []
    now = 0
    while waiting or ready:
        if not ready:  # sources that ran out leave gaps, which are skipped
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            _, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * whole // parts[i]), i, k))
        _, i, k = heapq.heappop(ready)
        yield i, k
        now += 1
        if k + 1 < blocks[i]:
            heapq.heappush(waiting, ((k + 1) * whole // parts[i], i, k + 1))


def mixed(
    documents: DataFrame,
    weights: dict[str | None, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Where each document comes in the mix.

    Returns the id, the source, ``size`` (UTF-8 bytes of the text and one),
    ``weight`` (the source's target share), ``block`` (of its source), ``slot``
    and ``place`` (bytes before it in its block). Reading by ``slot``, then ``place``, gives the mix.
    ``weights`` are relative; a source that they leave out, and every source if
    there are none, weighs the square root of its bytes. Null is a source of its
    own and null texts have size 1. Ids must be unique and not null. Other columns are
    ignored, and an empty table gives an empty result. One row for each source
    passes through the driver; a task makes the schedule, one row for each block, and writes it as it goes.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    rows = documents.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size"))
    totals = rows.groupBy("source").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r.source is not None, r.source))
    given = weights or {}
    wanted = [max(float(given.get(r.source, r.bytes**0.5)), 1e-12) for r in totals]
    parts = whole_parts(wanted) if totals else []
    sources = spark.createDataFrame(
        [(i, r.source, p / sum(parts)) for i, (r, p) in enumerate(zip(totals, parts, strict=True))],
        "number int, source string, weight double",
    )
    blocks = [-(-r.bytes // BLOCK_BYTES) for r in totals]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            turns, slot = schedule(parts, blocks), 0
            while some := list(islice(turns, 100_000)):
                numbers, own = zip(*some, strict=True)
                slots = pa.array(range(slot, slot + len(some)), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(own, pa.int64()), slots], ["number", "block", "slot"])
                slot += len(some)

    slots = stored(spark.range(0, 1, 1, 1).mapInArrow(deal, "number int, block long, slot long"), "slots")

    buckets = max(1, -(-sum(r.n for r in totals) // BUCKET_ROWS))
    known = F.broadcast(sources.withColumnRenamed("source", "name"))
    rows = rows.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
    sums = rows.groupBy("number", "bucket").agg(F.sum("size").alias("held"))
    sums = sums.select(
        "number", "bucket", F.expr("sum(held) over (partition by number order by bucket) - held").alias("earlier")
    )
    inside = F.expr("sum(size) over (partition by number, bucket order by xxhash64(id, 1), id rows unbounded preceding)")
    before = F.col("earlier") + F.col("inside") - F.col("size")
    rows = rows.withColumn("inside", inside).join(sums, ["number", "bucket"])
    rows = rows.withColumn("block", F.floor(before / BLOCK_BYTES)).withColumn("place", before % BLOCK_BYTES)
    rows = rows.join(slots, ["number", "block"])
    return rows.select(F.col("id").alias(id_col), "source", "size", "weight", "block", "slot", "place")


def in_mixed_order(documents: DataFrame, order: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents with all their columns, in partitions that follow each other in the mix."""
    last = order.agg(F.max("slot")).first()[0] or 0
    n = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = order.select(F.col(id_col).alias("_id"), F.col("slot").alias("_slot"), F.col("place").alias("_place"))
    joined = documents.join(places, F.col(id_col) == F.col("_id"))
    part = F.floor(F.col("_slot") * n / (last + 1)).cast("int")
    return joined.repartitionById(n, part).sortWithinPartitions("_slot", "_place").select(*documents.columns)
