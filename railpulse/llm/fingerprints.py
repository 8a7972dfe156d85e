"""Document fingerprints that can be updated paragraph by paragraph.

Each paragraph hashes to a wide vector, and a document's fingerprint is the sum
of its paragraphs' vectors modulo a power of two. The order of the paragraphs
doesn't matter, and adding or removing one is an addition or a subtraction.

A vector has two sections. Four 64-bit lanes, hashed from the whole paragraph,
tell whether two documents have the same paragraphs. 256 lanes of 32 bits hold
+1 or -1 for each run of three words inside the paragraph, and the angle
between two such sums estimates how much text the documents share. No text that
Spark can hold has enough words to overflow a lane.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.hashing import U64, mix, shingles, text_bytes, words_of

IDENTITY_LANES = 4
LIKENESS_LANES = 256
RUN_WORDS = 3
#: Rows of one range of ids, which one task reads in order.
RANGE_ROWS = 5000
#: Where rows without an id stand in the order of ids.
LOWEST = -(1 << 63)


def fingerprint(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The identity and likeness sections of a text's fingerprint."""
    paragraphs = text.split("\n")
    digests = b"".join(hashlib.blake2b(p.encode(), digest_size=8 * IDENTITY_LANES).digest() for p in paragraphs)
    identity = np.frombuffer(digests, dtype="<u8").reshape(-1, IDENTITY_LANES).sum(axis=0, dtype=np.uint64)
    raw, _ = text_bytes(pa.array([text]))
    bounds = np.concatenate([[0], np.flatnonzero(raw == 10) + 1, [len(raw)]])
    runs, _ = shingles(words_of(raw, bounds), RUN_WORDS)
    runs = mix(runs ^ U64(RUN_WORDS))
    signs = 1 - 2 * ((runs >> U64(32)) & U64(1)).astype(np.int64)
    likeness = np.bincount((runs % U64(LIKENESS_LANES)).astype(np.int64), signs, LIKENESS_LANES).astype(np.int64)
    return identity, likeness.astype(np.uint32)


def combine(*parts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint of all paragraphs that the parts cover together."""
    return sum(p[0] for p in parts), sum(p[1] for p in parts)


def remove(whole: tuple[np.ndarray, np.ndarray], part: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint without the paragraphs of ``part``."""
    return whole[0] - part[0], whole[1] - part[1]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """How much text two documents share, from 0 to 1; 1 only for equal fingerprints."""
    if (a[0] == b[0]).all() and (a[1] == b[1]).all():
        return 1.0
    x, y = (v[1].view(np.int32).astype(np.float64) for v in (a, b))
    size = np.sqrt((x @ x) * (y @ y))
    return float(min(max(x @ y / size, 0.0), 0.999999)) if size else 0.0


def as_text(value: tuple[np.ndarray, np.ndarray]) -> str:
    """Hexadecimal identity lanes, a colon, then the likeness lanes in base 64."""
    return f"{value[0].astype('>u8').tobytes().hex()}:{base64.b64encode(value[1].astype('<u4').tobytes()).decode()}"


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the beginning of another."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


def _following_ranges(rows: DataFrame) -> np.ndarray:
    """The highest id of each range of about ``RANGE_ROWS`` documents, falling."""
    total, high = rows.agg(F.count("*"), F.max("place")).first()
    n = -(-total // RANGE_ROWS)
    if n < 2:
        return np.array([high or 0], dtype=np.int64)
    cuts = rows.agg(F.percentile_approx("place", [i / n for i in range(1, n)], 20 * n)).first()[0]
    return np.array(sorted({*cuts, high}, reverse=True), dtype=np.int64)


def edited_fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of its text after an edit, and how alike they are.

    The edit replaces the last third of a text by the beginning of the next
    document in descending id order (after the last comes the first). Returns
    the id, ``n_chars``, the edited text's SHA-256, both fingerprints, and
    ``near_edited`` and ``near_next``, the likeness of the document's
    fingerprint to those of its edited text and of the next document. Null
    texts count as empty. Every row has its own result: rows that share an id
    follow each other in the order of their texts, and null ids come last. Other
    columns are ignored, and an empty table gives an empty result.

    Documents are dealt out in ranges of ids. Each range also gets the first
    document of the range after it.
    """
    key = F.col(id_col).cast("long")
    rows = documents.select(
        F.coalesce(key, F.lit(LOWEST)).alias("place"), key.alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    tops = _following_ranges(rows)

    @F.pandas_udf("array<long>")
    def ranges_of(ids: pd.Series) -> pd.Series:
        own = len(tops) - 1 - np.searchsorted(tops[::-1], ids.to_numpy(), side="left")
        leads = tops[own] == ids.to_numpy()
        return pd.Series([[r, (r - 1) % len(tops)] if lead else [r] for r, lead in zip(own, leads, strict=True)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out: list[list] = [[] for _ in names]
            for own, guest, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                value = fingerprint(text)
                if held and held[0] == own:
                    _, last_key, last_text, last_value = held
                    changed = edited(last_text, text)
                    after = fingerprint(changed)
                    row = (
                        last_key,
                        len(last_text),
                        hashlib.sha256(changed.encode()).hexdigest(),
                        as_text(last_value),
                        as_text(after),
                        likeness(last_value, after),
                        likeness(last_value, value),
                    )
                    for column, cell in zip(out, row, strict=True):
                        column.append(cell)
                held = None if guest else (own, key, text, value)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, kinds, strict=True)], names=names)

    names = [id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    spark_kinds = ["long", "long", "string", "string", "string", "double", "double"]
    dealt = rows.withColumn("ranges", ranges_of("place")).select(F.posexplode("ranges").alias("guest", "range"), "place", "id", "text")
    ordered = dealt.repartition("range").sortWithinPartitions("range", "guest", F.desc("place"), "text")
    schema = ", ".join(f"`{n}` {t}" for n, t in zip(names, spark_kinds, strict=True))
    return ordered.select("range", "guest", "id", "text").mapInArrow(compare, schema)
