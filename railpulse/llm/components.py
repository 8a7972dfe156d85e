"""Connected components of a graph held as a DataFrame of links, and of a small one within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.tables import stored


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach, as ``(node, component)``.

    ``links`` has two orderable columns of node ids; nulls, repeated links and
    links of a node with itself are ignored. Every round hooks each node's
    larger neighbours to its smallest one, then its smaller neighbours
    likewise, which leaves one star per component after about log(n) rounds.
    Links stay in Spark tables throughout; a node with very many links is
    pre-aggregated, and adaptive execution splits its joins.
    """
    x, y = links.columns[:2]
    pairs = links.where(F.col(x) != F.col(y)).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    now = stored(pairs.distinct(), "links")
    before = _state(now)
    while before[0]:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        hooked = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = hooked.groupBy("a").agg(F.min("b").alias("m"))
        pulled = hooked.join(least, "a")
        now = stored(
            pulled.select("a", F.col("m").alias("b")).union(pulled.where("b > m").select("b", "m")).distinct(), "links"
        )
        after = _state(now)
        if after == before:
            break
        before = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())


def forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join what is connected among ``n`` items, at most one for each item.

    ``linked(i, rest)`` says which of ``rest`` have a link with item ``i``. Each
    item is looked at once, against those that nothing has reached yet.
    """
    rest = np.arange(n)
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = linked(i, rest)
            for j in rest[hit].tolist():
                queue.append(j)
                yield i, j
            rest = rest[~hit]
