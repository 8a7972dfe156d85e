"""Exact top-k inner-product search over an impact-ordered index.

Vectors are indexed in blocks. A component's impact is its size, quantised to
powers of two, and all components of one impact form a posting segment. A block
of queries takes the segments score at a time, highest impact first, and adds
them to one accumulator for each query and vector. What is still unread of a
vector can add no more than its length times the query's, so vectors that can't
reach the k-th best score any more are out. The search stops on that proof,
once few possible members are left, and rescores those exactly as integers.

A task holds one index block and a few groups of queries. Neither side is copied
for the other or collected in one place, so memory stays the same however many
vectors there are, and only k candidates for each query and index block go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.tables import stored

SCALE = 256
INDEX_BLOCK = 8192
#: Queries scored at a time, in one row, and rows in a task.
QUERY_BLOCK = 512
QUERY_ROW = 8192
TASK_ROWS = 4


class ImpactIndex:
    """Posting segments of a block of integer vectors, by falling impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        impacts = np.frexp(np.abs(vectors).astype(np.float64))[1]
        self.segments = [np.where(impacts == level, vectors, 0).astype(np.float64) for level in np.unique(impacts)[::-1]]

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of the ``k`` best vectors but its own, ties to smaller ids."""
        n = len(self.ids)
        asked = queries.astype(np.float64)
        lengths = np.sqrt((asked**2).sum(axis=1))[:, None]
        unread = (self.vectors.astype(np.float64) ** 2).sum(axis=1)
        reached = np.where(query_ids[:, None] == self.ids[None, :], -np.inf, 0.0)
        possible = np.isfinite(reached)
        for segment in self.segments if n > k else []:
            reached += asked @ segment.T
            unread = np.maximum(unread - (segment**2).sum(axis=1), 0)
            slack = lengths * np.sqrt(unread) * (1 + 1e-9) + 1
            proven = np.partition(reached - slack, n - k, axis=1)[:, n - k, None]
            possible = np.isfinite(reached) & (reached + slack >= proven)
            if possible.sum() <= len(queries) * (k + n // 64):
                break
        out = []
        for query, members in zip(queries, possible, strict=True):
            own = np.flatnonzero(members)
            scores = self.vectors[own] @ query
            order = np.lexsort((self.ids[own], -scores))[:k]
            out.append((self.ids[own][order], scores[order]))
        return out


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows of ``id`` and ``vector`` packed into one row for each block of about ``size``."""
    n = max(1, -(-rows.count() // size))

    def pack(own: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "block": [own["block"].iloc[0]],
                "ids": [own["id"].to_numpy().tobytes()],
                "vectors": [np.stack(own["vector"].to_list()).astype(np.int64).tobytes()],
            }
        )

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
    return stored(dealt.groupBy("block").applyInPandas(pack, "block int, ids binary, vectors binary"), name)


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query: ``query_id``, ``rank``, id and ``score``.

    Components become the integers ``floor(256 * x)``. Queries are the rows
    where ``is_query`` holds; candidates are all rows but the query's own, and
    ties go to the smaller id. Vectors that are null or empty or hold a null or
    non-finite component take no part. Ids must be unique, and all vectors
    must have as many components. An empty table gives an empty result.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    rows = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), is_query.alias("asks"))
    index = _blocks(rows.drop("asks"), INDEX_BLOCK, "index")
    queries = _blocks(rows.where("asks").drop("asks"), QUERY_ROW, "queries")
    n_index, n_queries = index.count(), queries.count()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = lambda data: np.frombuffer(data, dtype=np.int64)
        for batch in batches:
            for row in batch.itertuples():
                ids, query_ids = read(row.ids), read(row.query_ids)
                block = ImpactIndex(ids, read(row.vectors).reshape(len(ids), -1))
                asked = read(row.query_vectors).reshape(len(query_ids), -1)
                for at in range(0, len(query_ids), QUERY_BLOCK):
                    own = query_ids[at : at + QUERY_BLOCK]
                    found = block.top(own, asked[at : at + QUERY_BLOCK], k)
                    yield pd.DataFrame(
                        {
                            "query_id": np.repeat(own, [len(best) for best, _ in found]),
                            "id": np.concatenate([best for best, _ in found]),
                            "score": np.concatenate([scores for _, scores in found]),
                        }
                    )

    # Every row of queries meets every block of the index once. A broadcast would put all queries in the driver's memory.
    asked = queries.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    asked = asked.repartition(max(1, -(-n_queries // TASK_ROWS))).hint("shuffle_replicate_nl")
    pairs = index.select("ids", "vectors").repartition(max(1, n_index)).crossJoin(asked)
    best = pairs.mapInPandas(search, "query_id long, id long, score long")
    rank = F.expr("row_number() over (partition by query_id order by score desc, id)")
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
