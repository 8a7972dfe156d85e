"""Near-duplicate documents by an inverted join over MinHash signatures.

1. *Sketch.* Each document's distinct word shingles are hashed, and 80 minimum
   hashes are paired into 40 signature coordinates. Documents with equal
   shingle sets form one class, and only its smallest id goes on.
2. *Inverted join.* A document is posted under each of its first 29
   (coordinate, value) pairs. Two documents that agree in at least 12 of 40
   coordinates must share one of those lists (prefix filter). Within a list,
   agreements are counted on one-byte marks, and documents already joined are
   skipped, so a list yields at most one link per document, never all pairs.
   At a similarity of 0.8 a pair agrees in 25.6 coordinates on average, and
   misses the threshold about twice in a million.
3. *Confirmation.* The components of those candidate links are gathered with
   their full shingle sets, and exact set similarity decides every link.

Lists and components over a size limit are cut into blocks, and every pair of
blocks is compared in a task of its own, so no task has to hold a large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.components import connected_components, forest
from railpulse.llm.hashing import U64, chunks, mix, shingles
from railpulse.llm.tables import run_bounds, stored, whole_runs

COORDINATES = 40
MATCHES = 12
PREFIX = COORDINATES - MATCHES + 1
#: Documents of a posting list, and shingles of a candidate component, that one task compares.
LIST_BLOCK = 4096
SET_BLOCK = 2_000_000

_SEEDS = mix(np.arange(1, 4 * COORDINATES + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS, _SHIFTS = (_SEEDS[: 2 * COORDINATES] | np.uint32(1))[:, None], _SEEDS[2 * COORDINATES :][:, None]


def _signature(shingle_set: np.ndarray) -> np.ndarray:
    """The signature coordinates of a set: pairs of minimum hashes as 64-bit values."""
    low = np.full(2 * COORDINATES, 0xFFFFFFFF, dtype=np.uint32)
    narrow = (shingle_set >> U64(32)).astype(np.uint32)
    for i in range(0, len(narrow), 4096):
        np.minimum(low, (_FACTORS * narrow[None, i : i + 4096] + _SHIFTS).min(axis=1), out=low)
    pairs = low.astype(np.uint64)
    return mix((pairs[::2] << U64(32)) | pairs[1::2])


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's number and its distinct shingle hashes, sorted."""
    for first, _, words in chunks(texts):
        hashes, bounds = shingles(words, size)
        for i in range(len(bounds) - 1):
            yield first + i, np.unique(hashes[bounds[i] : bounds[i + 1]])


def _sketches(documents: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, high, low, marks = [], [], [], []
            for _, found in _shingle_sets(batch.column(1), size):
                counts.append(len(found))
                high.append(int(mix(found).sum(dtype=np.uint64).view(np.int64)))
                low.append(int(mix(found ^ U64(0x5BD1E995)).sum(dtype=np.uint64).view(np.int64)))
                marks.append(_signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(high, pa.int64()),
                    pa.array(low, pa.int64()),
                    pa.array(marks, pa.binary()),
                ],
                names=["id", "n_shingles", "high", "low", "signature"],
            )

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(sketch, "id long, n_shingles long, high long, low long, signature binary")


def _postings(representatives: DataFrame) -> DataFrame:
    """Each document under its first coordinates, with one byte of every coordinate."""
    salt = mix(np.arange(PREFIX, dtype=np.uint64))[None, :]

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                values = np.frombuffer(b"".join(part.column(1).to_pylist()), dtype=np.uint64).reshape(-1, COORDINATES)
                keys = mix(values[:, :PREFIX] ^ salt).view(np.int64).ravel()
                marks = [m.tobytes() for m in values.astype(np.uint8)]
                repeat = np.repeat(np.arange(len(marks)), PREFIX)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), part.column(0).take(pa.array(repeat)), pa.array(marks, pa.binary()).take(repeat)],
                    names=["key", "id", "marks"],
                )

    return representatives.select("id", "signature").mapInArrow(post, "key long, id long, marks binary")


def _in_blocks(rows: DataFrame, blocks: F.Column) -> DataFrame:
    """Give each row a ``part`` for every pair of its group's blocks that it belongs to."""
    n, own = F.greatest(blocks.cast("int"), F.lit(1)), F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = rows.withColumn("blocks", n).withColumn("own", own).withColumn("other", other)
    label = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    # A group of several blocks needs no task of one block alone: pairs with others hold it.
    paired = paired.where("blocks = 1 or own != other")
    return paired.withColumn("part", F.when(F.col("blocks") == 1, F.col("key")).otherwise(label))


def _links(batch_ids: np.ndarray, pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    at = np.array(pairs, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(batch_ids[at[:, 0]]), pa.array(batch_ids[at[:, 1]])], names=["a", "b"])


def _candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_runs(batches, "part"):
        ids = table.column("id").to_numpy()
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), dtype=np.uint8).reshape(-1, COORDINATES)
        bounds = run_bounds(table.column("part").to_numpy())
        sizes = np.diff(bounds)
        first = bounds[:-1][sizes == 2]
        agree = (marks[first] == marks[first + 1]).sum(axis=1) >= MATCHES
        pairs = [(i, i + 1) for i in first[agree].tolist()]
        for start, size in zip(bounds[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            own = marks[start : start + size]
            found = forest(size, lambda i, rest, own=own: (own[rest] == own[i]).sum(axis=1) >= MATCHES)
            pairs += [(start + i, start + j) for i, j in found]
        yield _links(ids, pairs)


def _similar_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """A forest of the links between sets whose exact similarity is high enough."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        if 100 * shared >= percent * (sizes.sum() - shared):
            yield 0, 1
        return
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, term = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(term, kind="stable")
    holders, begin = owner[order], np.concatenate([[0], np.cumsum(np.bincount(term))])
    first = np.cumsum(sizes) - sizes

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        terms = term[first[i] : first[i] + sizes[i]]
        length = begin[terms + 1] - begin[terms]
        at = np.arange(length.sum()) + np.repeat(begin[terms] - (np.cumsum(length) - length), length)
        shared = np.bincount(holders[at], minlength=len(sets))[rest]
        return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)

    yield from forest(len(sets), linked)


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the shared part of their word-shingle sets is at
    least ``percent`` per cent of their union (80 or more, which the signature
    is made for). ``component_id`` is the smallest id that links lead to, and
    the document of that id is the one kept. A text with fewer words than a
    shingle is one shingle as a whole; a null text or one without words has
    none and stays alone. Ids must be unique and not null. Other columns are
    ignored, and an empty table gives an empty result.
    """
    sketches = stored(_sketches(documents, id_col, text_col, shingle_words), "sketches")
    sets = (
        sketches.where("n_shingles > 0")
        .groupBy("high", "low", "n_shingles")
        .agg(F.min("id").alias("id"), F.first("signature").alias("signature"))
    )
    sets = stored(sets, "classes")

    sized = _postings(sets).repartition("key").withColumn("n", F.expr("count(*) over (partition by key)"))
    lists = stored(sized.where("n > 1"), "lists")
    lists = _in_blocks(lists, F.ceil(2 * F.col("n") / LIST_BLOCK)).select("part", "id", "marks")
    candidates = lists.repartition("part").sortWithinPartitions("part").mapInArrow(_candidate_links, "a long, b long")

    members = connected_components(candidates).select(F.col("node").alias("id"), F.col("component").alias("key"))
    members = members.join(sets.select("id", "n_shingles"), "id")
    weights = members.groupBy("key").agg(F.sum("n_shingles").alias("weight"))
    members = _in_blocks(members.join(weights, "key"), F.ceil(2 * F.col("weight") / SET_BLOCK))
    parts = members.groupBy("id").agg(F.collect_list("part").alias("parts"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, found in _shingle_sets(batch.column(1), shingle_words):
                own = batch.column(2)[i].as_py()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(own, pa.int64()),
                        pa.array([batch.column(0)[i].as_py()] * len(own), pa.int64()),
                        pa.array([found.tobytes()] * len(own), pa.binary()),
                    ],
                    names=["part", "id", "shingles"],
                )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "part"):
            ids = table.column("id").to_numpy()
            found = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in table.column("shingles")]
            bounds = run_bounds(table.column("part").to_numpy()).tolist()
            pairs = []
            for start, end in zip(bounds, bounds[1:], strict=False):
                pairs += [(start + i, start + j) for i, j in _similar_sets(found[start:end], percent)]
            yield _links(ids, pairs)

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    gathered = texts.join(parts, "id").select("id", "text", "parts")
    gathered = gathered.mapInArrow(gather, "part long, id long, shingles binary")
    links = gathered.repartition("part").sortWithinPartitions("part").mapInArrow(confirm, "a long, b long")

    found = connected_components(links).withColumnRenamed("node", "id")
    classes = sets.join(found, "id", "left").select(
        "high", "low", "n_shingles", F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", "id")
    return sketches.join(classes, ["high", "low", "n_shingles"], "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
