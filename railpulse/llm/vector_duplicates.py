"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

1. *Learn.* On a bounded sample, a rotation is learned that makes the signs of
   a vector's components a balanced binary code. Further rotations follow until
   pairs exactly at the threshold are found as often as wanted.
2. *Retrieve.* The code is cut into substrings, each the key of one table.
   Vectors that agree in a whole substring meet there and are compared on
   components rounded to single bytes. Each list yields at most one link per vector.
3. *Rerank.* The groups that those links form are gathered with their original
   vectors, and each pair in a group is decided once, in double precision.

Equal vectors are compared as one. Lists and groups over a size limit are dealt
out in blocks, and every pair of blocks is compared in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.components import connected_components, forest
from railpulse.llm.tables import run_bounds, stored, whole_runs

#: Vectors that the rotations are learned on, and bits that one rotation gives at most.
SAMPLE = 4096
BITS = 64
#: Vectors that a list of a table holds on average, and those that one task compares with each other.
LIST = 8
BLOCK = 2048


def _rotation(centred: np.ndarray, directions: np.ndarray, rng: np.random.Generator, rounds: int = 30) -> np.ndarray:
    """A rotation of the main directions under which signs lose little of the sample."""
    reduced = centred @ directions
    turn = np.linalg.qr(rng.standard_normal((directions.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, vt = np.linalg.svd(np.where(reduced @ turn > 0, 1.0, -1.0).T @ reduced)
        turn = vt.T @ u.T
    return directions @ turn


class HammingTables:
    """Binary codes of unit vectors and the tables they are looked up in."""

    def __init__(self, sample: np.ndarray, rows: int, threshold: float, recall: float) -> None:
        rng = np.random.default_rng(0)
        self.width = max(8, math.ceil(math.log2(max(1, rows / LIST))))
        self.centre = sample.mean(axis=0)
        centred = sample - self.centre
        directions = np.linalg.svd(centred.T @ centred)[0][:, :BITS]
        # A partner exactly at the threshold for each sample vector, in a random direction.
        aside = rng.standard_normal(sample.shape)
        aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        partners = threshold * sample + math.sqrt(1 - threshold**2) * aside
        self.planes = np.zeros((sample.shape[1], 0))
        while True:
            self.planes = np.hstack([self.planes, _rotation(centred, directions, rng)])
            if self.planes.shape[1] >= self.width:
                met = (self.keys(sample) == self.keys(partners)).any(axis=1)
                if met.mean() >= recall:
                    break

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's key in every table: the table's number and its substring of the code."""
        bits = (vectors - self.centre) @ self.planes > 0
        n = bits.shape[1] // self.width
        parts = bits[:, : n * self.width].reshape(len(bits), n, self.width)
        return (np.arange(n) << self.width) + parts @ (1 << np.arange(self.width))


def _unit(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _in_blocks(rows: DataFrame, blocks: F.Column) -> DataFrame:
    """Deal each key's rows out in blocks, and give a row one ``part`` for each block that its own is compared with.

    ``side`` tells the two blocks of a part apart; it is -1 where a block is compared with itself.
    """
    dealt = rows.withColumn("blocks", F.greatest(blocks.cast("int"), F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    side = F.when(F.col("own") == F.col("other"), -1).otherwise((F.col("own") > F.col("other")).cast("int"))
    return dealt.withColumn("part", part).withColumn("side", side)


def _compared(own: np.ndarray, sides: np.ndarray, least: float) -> np.ndarray:
    """Which vectors of a part are linked, counting pairs of one side only where a block is compared with itself."""
    linked = own @ own.T >= least
    if sides[0] >= 0:
        linked &= sides[:, None] != sides[None, :]
    np.fill_diagonal(linked, False)
    return linked


def _candidates(least: float):
    """Links within each list of a table, at most one for each vector."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "part"):
            nodes, parts = table.column("node").to_numpy(), table.column("part").to_numpy()
            sides = table.column("side").to_numpy()
            rounded = np.frombuffer(b"".join(table.column("rounded").to_pylist()), dtype=np.int8).reshape(len(nodes), -1)
            a, b = [], []
            bounds = run_bounds(parts)
            sizes = np.diff(bounds)
            # Short lists are compared together: each vector with the next one, the one after that, and so on.
            short = np.repeat(sizes <= 64, sizes)
            for step in range(1, 64):
                at = np.flatnonzero(short[step:] & (parts[step:] == parts[:-step]) & ((sides[step:] < 0) | (sides[step:] != sides[:-step])))
                if not len(at) and not (sizes[sizes <= 64] > step).any():
                    break
                for i in range(0, len(at), 1 << 16):
                    one = at[i : i + (1 << 16)]
                    u, v = rounded[one].astype(np.float32), rounded[one + step].astype(np.float32)
                    near = (u * v).sum(axis=1) >= least * np.sqrt((u * u).sum(axis=1) * (v * v).sum(axis=1))
                    a.append(nodes[one[near]])
                    b.append(nodes[one[near] + step])
            for start, size in zip(bounds[:-1][sizes > 64].tolist(), sizes[sizes > 64].tolist(), strict=True):
                own = rounded[start : start + size].astype(np.float32)
                own /= np.linalg.norm(own, axis=1, keepdims=True)
                linked = _compared(own, sides[start : start + size], least)
                pairs = np.array(list(forest(size, lambda i, rest, linked=linked: linked[i, rest])), dtype=int).reshape(-1, 2)
                a.append(nodes[start + pairs[:, 0]])
                b.append(nodes[start + pairs[:, 1]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return find


def _decided(threshold: float):
    """For each vector of a part, the rows it is linked with there, and one linked vector where there is any."""

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "part"):
            nodes, sides = table.column("node").to_numpy(), table.column("side").to_numpy()
            copies = table.column("copies").to_numpy()
            bounds = run_bounds(table.column("part").to_numpy()).tolist()
            links, peers = np.zeros(len(nodes), dtype=np.int64), nodes.copy()
            for start, end in zip(bounds, bounds[1:], strict=False):
                linked = _compared(_unit(table.column("vector").slice(start, end - start)), sides[start:end], threshold)
                links[start:end] = linked @ copies[start:end]
                for i, j in forest(end - start, lambda i, rest, linked=linked: linked[i, rest]):
                    peers[start + j] = nodes[start + i]
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links), pa.array(peers)], names=["a", "links", "b"])

    return decide


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9, recall: float = 0.98
) -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine is at least ``threshold``, which is
    checked for each link. ``recall`` is the share of pairs exactly at the
    threshold that must share a list; closer ones share more. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id
    that links lead to, and ``kept`` says whether it is the row's own.

    Vectors that are null, empty or zero, that hold a null or non-finite
    component, or that are not as long as most link with nothing. Ids may be
    null or repeated: every row is returned, and a null id is never the
    smallest unless all are null. An empty table gives an empty result.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    classes = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("least_id"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    usual = classes.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if usual is None:
        return vectors.select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"), F.lit(True).alias("kept"))
    compared = classes.where(F.size("vector") == usual["length"])
    sample = compared.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()
    tables = HammingTables(_unit(sample.column(0)), usual["count"], threshold, recall)
    # Rounding moves a component by half a step of 1/127 of the largest one at most.
    least = threshold - 0.02

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                own = batch.slice(i, 1024)
                unit = _unit(own.column(1))
                keys = tables.keys(unit)
                rounded = np.rint(127 * unit / np.abs(unit).max(axis=1, keepdims=True)).astype(np.int8)
                repeat = pa.array(np.repeat(np.arange(len(unit)), keys.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys.ravel()),
                        own.column(0).take(repeat),
                        pa.array([r.tobytes() for r in rounded], pa.binary()).take(repeat),
                    ],
                    names=["key", "node", "rounded"],
                )

    postings = compared.select("node", "vector").mapInArrow(post, "key long, node long, rounded binary")
    sized = postings.repartition("key").withColumn("n", F.expr("count(*) over (partition by key)")).where("n > 1")
    lists = _in_blocks(sized, F.ceil(F.col("n") / BLOCK)).select("part", "side", "node", "rounded")
    found = lists.repartition("part").sortWithinPartitions("part").mapInArrow(_candidates(least), "a long, b long")

    groups = connected_components(found).select("node", F.col("component").alias("key"))
    sized = groups.join(groups.groupBy("key").agg(F.count("*").alias("n")), "key")
    members = _in_blocks(sized, F.ceil(F.col("n") / BLOCK)).select("part", "side", "node")
    members = members.join(compared.select("node", "vector", "copies"), "node").repartition("part").sortWithinPartitions("part")
    links = stored(members.mapInArrow(_decided(threshold), "a long, links long, b long"), "vector-links")

    components = connected_components(links.select("a", "b"))
    linked = classes.join(links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
    linked = linked.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least_ids = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    linked = linked.join(least_ids, "component").select(
        "vector",
        "component_id",
        F.when(F.size("vector") == usual["length"], F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    whole = F.col("n_links").isNotNull()
    component = F.when(whole, F.col("component_id")).otherwise(F.col("id"))
    return rows.join(linked, "vector", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
