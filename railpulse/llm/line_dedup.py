"""Removing lines that repeat, also with small changes, across a corpus.

All steps are DataFrame expressions.

1. *Signature.* A line's character shingles are hashed, and 16 orderings of the
   hashes each give a minimum.
2. *Banding.* The 16 minima are points of the affine plane of order 4. Its 20
   lines of four points each are the bands, so lines of text with a similarity
   of 0.8 share a band unless their few differing minima block all 20.
3. *Verification.* In every band, lines are compared with the band's first one,
   in an order that differs from band to band, by the exact similarity of their
   shingle sets. A large band thus gives one pair per line, never all pairs.
4. *Rest.* Bands of three or more lines that these pairs leave unconnected can
   hold more similar pairs. Their lines are joined by their rarest shingles:
   similar sets must share one so early in that order that enough can follow.
   This finds every similar pair among them that isn't connected yet.
5. *Union.* Connected components of the verified pairs keep their first line.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.components import connected_components
from railpulse.llm.tables import stored

SIMILARITY = 0.8
#: Up to nine characters from each word's beginning, and from every character of longer words that eight more follow.
#: Text without spaces thus has a shingle at nearly every character, and an insertion changes only those around it.
#: Nine single dots, and looking for a word's end only once, save time on each shingle.
SHINGLE = r"(?s)(?=(.........|.+))\S(?:\S{0,7}+(?:\s+|(?!.))|)"
ORDERINGS = 16
WHITE_SPACE = " \t\r\f\v"
#: Values of a first, coarse filter on keys, which bound what is broadcast.
FILTER_VALUES = 1 << 21


def _plane_lines() -> list[list[int]]:
    """The 20 lines of the affine plane over the field of four elements, as point numbers."""
    times = lambda a, b: (a + b - 2) % 3 + 1 if a and b else 0
    sloped = [[4 * x + (times(m, x) ^ c) for x in range(4)] for m in range(4) for c in range(4)]
    return sloped + [[4 * x + y for y in range(4)] for x in range(4)]


def _shingles(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(SHINGLE), F.lit(1))


def _lines(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line that holds more than white space, with a hash of its trimmed text."""
    rows = documents.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))
    # Trimming spaces alone is far cheaper, and nearly always enough.
    trimmed = F.trim("line")
    odd_end = reduce(or_, (test(c) for c in WHITE_SPACE[1:] for test in (trimmed.startswith, trimmed.endswith)))
    line = F.when(odd_end, F.trim("line", F.lit(WHITE_SPACE))).otherwise(trimmed)
    return rows.select("id", "line_no", line.alias("line")).where("line != ''").withColumn("key", F.xxhash64("line"))


def _shared_bands(banded: DataFrame) -> DataFrame:
    """The rows of bands that hold more than one line, with the band's ``size``; ``banded`` is partitioned by band.

    Most bands hold one line, and counting them first leaves few rows to sort. Both uses read the same shuffle as long
    as they take the same columns, so the smallest and largest key tell such bands: a count alone would not read keys.
    """
    sizes = banded.groupBy("band").agg(F.count("key").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
    return banded.join(sizes.where("low < high").select("band", "size").hint("shuffle_hash"), "band")


def _similar_pairs(lines: DataFrame) -> DataFrame:
    """Verified pairs of similar but different lines, by their keys."""
    hashes = lines.select("key", F.explode(_shingles(F.col("line"))).alias("s")).select("key", F.hash("s").alias("h"))
    # XOR with a constant puts the hashes in another order.
    salts = [(0x9E3779B1 * (i + 1) & 0xFFFFFFFF) - (1 << 31) for i in range(ORDERINGS)]
    minima = hashes.groupBy("key").agg(*(F.min(F.col("h").bitwiseXOR(F.lit(s))).alias(f"m{i}") for i, s in enumerate(salts)))
    bands = F.array(*(F.xxhash64(F.lit(b), *(f"m{i}" for i in points)) for b, points in enumerate(_plane_lines())))
    banded = minima.select("key", F.explode(bands).alias("band")).repartition("band")
    first = F.expr("first_value(key) over (partition by band order by hash(key, band), key)")
    banded = stored(_shared_bands(banded).withColumn("first", first), "bands")
    pairs = banded.where("key != first").select(F.greatest("key", "first").alias("a"), F.least("key", "first").alias("b")).distinct()
    pairs = stored(pairs, "pairs")
    sets = _sets(lines, pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct())
    links = stored(_verified(pairs, sets), "similar")
    # Every line of a band is in a pair or the first of one, so all have their sets.
    return links.union(_verified(_unconnected_pairs(banded.where("size > 2"), links, sets), sets))


def _sets(lines: DataFrame, needed: DataFrame) -> DataFrame:
    """The shingle sets of the lines with the keys in ``needed``."""
    # The coarse filter leaves most other lines out before their text is shuffled.
    coarse = F.pmod("key", F.lit(FILTER_VALUES))
    near = F.broadcast(needed.select(coarse.alias("coarse")).distinct())
    likely = lines.select("key", "line", coarse.alias("coarse")).join(near, "coarse", "left_semi")
    texts = likely.select("key", "line").join(needed, "key").groupBy("key").agg(F.first("line").alias("line"))
    return stored(texts.select("key", F.array_distinct(_shingles(F.col("line"))).alias("set")), "line-sets")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar enough."""
    both = pairs.join(sets.select(F.col("key").alias("a"), F.col("set").alias("x")), "a")
    both = both.join(sets.select(F.col("key").alias("b"), F.col("set").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(shared >= SIMILARITY * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _unconnected_pairs(bands: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs that may be similar among lines of bands that ``links`` leave unconnected."""
    groups = connected_components(links).withColumnRenamed("node", "key")
    placed = bands.select("band", "key").join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    apart = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    rest = stored(placed.join(apart, "band", "left_semi").select("key", "component").distinct(), "unconnected")

    shingles = rest.join(sets, "key").select("key", "component", F.size("set").alias("n"), F.explode("set").alias("s"))
    shingles = shingles.withColumn("h", F.xxhash64("s")).drop("s")
    counts = shingles.groupBy("h").agg(F.count("*").alias("held"))
    rarest = shingles.join(counts, "h").groupBy("key", "component", "n").agg(F.sort_array(F.collect_list(F.struct("held", "h"))).alias("order"))
    # Even a set inside this one has one of these, if it is similar.
    early = F.slice("order", F.lit(1), (F.col("n") - F.ceil(SIMILARITY * F.col("n") - 1e-6) + 1).cast("int"))
    posted = rarest.select("key", "component", "n", F.posexplode(early).alias("at", "e")).where("e.held > 1")
    posted = stored(posted.select("key", "component", F.col("n"), (F.col("n") - F.col("at")).alias("left"), F.col("e.h").alias("h")), "rare-shingles")
    x, y = posted.alias("x"), posted.alias("y")
    # If this is the first shared shingle, no more than those left can be shared.
    enough = F.least("x.left", "y.left") >= SIMILARITY / (1 + SIMILARITY) * (F.col("x.n") + F.col("y.n")) - 1e-6
    found = x.join(y, (F.col("x.h") == F.col("y.h")) & (F.col("x.component") < F.col("y.component")) & enough)
    return found.select(F.greatest("x.key", "y.key").alias("a"), F.least("x.key", "y.key").alias("b")).distinct()


def repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every line of the corpus and whether it stays: id, ``line_no``, ``component`` and ``kept``.

    Lines are what line feeds separate, numbered from 0. Lines belong together
    if they are equal but for white space around them, or if a chain of lines
    with a shingle similarity of 0.8 or more joins them. Of each component the
    first line stays: that of the smallest id, then line number. Lines of white
    space alone are left out, and so always stay, as are null and empty texts.
    Ids must be unique and not null; other columns are ignored.
    """
    lines = _lines(documents, id_col, text_col)
    groups = connected_components(_similar_pairs(lines)).withColumnRenamed("node", "key")
    places = lines.select("id", "line_no", "key").join(groups, "key", "left")
    places = stored(places.select("id", "line_no", F.coalesce("component", "key").alias("component")), "lines")
    firsts = places.groupBy("component").agg(F.min(F.struct("id", "line_no")).alias("first"), F.count("*").alias("copies"))
    kept = F.coalesce(F.struct("id", "line_no") == F.col("first"), F.lit(True))
    found = places.join(firsts.where("copies > 1"), "component", "left")
    return found.select(F.col("id").alias(id_col), "line_no", "component", kept.alias("kept"))


def without_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with all their columns, and texts without lines that repeat an earlier one.

    No document is dropped: one whose lines all repeat keeps its row and an empty text.
    """
    gone = repeated_lines(documents, id_col, text_col).where("not kept")
    gone = gone.groupBy(F.col(id_col).alias("_id")).agg(F.collect_list("line_no").alias("_gone"))
    joined = documents.join(gone, F.col(id_col) == F.col("_id"), "left")
    rest = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(rest, "\n"))
    return joined.withColumn(text_col, text).select(*documents.columns)
