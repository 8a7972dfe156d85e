"""Groups of spelling variants: words that differ by one letter, and the form that each is led back to.

One inserted, deleted or replaced letter changes a word's letter multiset, seen
as a binary vector of (letter, occurrence), in at most two places. Each vector
is partitioned into three parts, so one part at least is the same in both words,
and for an inserted letter, one of any two. Those parts are the signatures, and
an equi-join on them finds every pair. As a single change also leaves the first
or the last half of a word alone, that half belongs to the signature, which
keeps common ones short. An edit distance check decides each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.hashing import U64, Words, lower_ascii, mix, text_bytes, words_of
from railpulse.llm.tables import stored

PARTS = 3
#: Text bytes whose words are counted at once within a task.
COUNTED_BYTES = 2_000_000

#: First byte of the two that encode U+00C0 to U+00FF.
_LATIN_LEAD = 0xC3
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), _LATIN_LEAD]] = True


def _letters(raw: np.ndarray) -> np.ndarray:
    """Which bytes encode A-Z, a-z or U+00C0 to U+00FF."""
    found = _IS_LETTER[raw]
    found[1:] |= raw[:-1] == _LATIN_LEAD
    return found


def letter_runs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, Words]]:
    """The maximal letter runs of texts, some megabytes at a time.

    Yields where a piece starts among all bytes and the number of its first
    text, then its lower-cased bytes and its runs. A long text goes on in the
    next piece, but no run is cut.
    """
    raw, bounds = text_bytes(texts)
    start = 0
    while start < len(raw):
        end = min(start + COUNTED_BYTES, len(raw))
        step = COUNTED_BYTES
        while end < len(raw):
            # End the piece after its last byte that belongs to no run, or take more.
            gaps = np.flatnonzero(~_letters(raw[start:end]))
            if len(gaps):
                end = start + int(gaps[-1]) + 1
                break
            step *= 2
            end = min(start + step, len(raw))
        first = int(np.searchsorted(bounds, start, side="right")) - 1
        last = int(np.searchsorted(bounds, end, side="left"))
        own = np.clip(bounds[first : last + 1], start, end) - start
        piece = raw[start:end]
        yield start, first, lower_ascii(piece), words_of(piece, own, _letters(piece))
        start = end


def word_counts(documents: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """How often each word occurs in all texts: ``word`` and ``n``.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased.
    Only those of at least ``min_length`` letters and ``min_count`` occurrences
    are returned. Null texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, low, runs in letter_runs(batch.column(0)):
                leads = np.concatenate([[0], np.cumsum(low == _LATIN_LEAD)])
                long = np.flatnonzero(runs.ends - runs.starts - (leads[runs.ends] - leads[runs.starts]) >= min_length)
                _, at, n = np.unique(runs.hashes[long], return_index=True, return_counts=True)
                data, own = low.tobytes(), long[at]
                words = [data[a:b] for a, b in zip(runs.starts[own].tolist(), runs.ends[own].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n, pa.int64())], names=["word", "n"])

    texts = documents.select(F.col(text_col).cast("string").alias("text"))
    counts = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _signatures(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each word, signatures shared with words of its length, and those shared with a word of one letter less."""
    length = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    ends = np.cumsum(length)
    begins = ends - length
    word = np.repeat(np.arange(len(words)), length)

    # Each letter's occurrence number within its word makes it an element of the vector.
    order = np.lexsort((letters, word))
    sorted_letters, sorted_word = letters[order], word[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (sorted_letters[1:] != sorted_letters[:-1]) | (sorted_word[1:] != sorted_word[:-1])
    runs = np.flatnonzero(new)
    occurrence = np.arange(len(order)) - runs[np.cumsum(new) - 1]
    element = mix((sorted_letters << U64(32)) | occurrence.astype(np.uint64))
    vectors = np.zeros((PARTS, len(words)), dtype=np.uint64)
    np.add.at(vectors, ((element % U64(PARTS)).astype(int), sorted_word), mix(element))
    vectors = mix(vectors + np.arange(1, PARTS + 1, dtype=np.uint64)[:, None])

    # Halves are hashed from running sums, each letter weighted by its distance from the beginning or the end.
    odd = U64(0x9E3779B97F4A7C15)
    powers = np.multiply.accumulate(np.concatenate([[U64(1)], np.full(int(length.max()), odd)]))
    at = np.arange(len(letters)) - begins[word]
    from_start = np.concatenate([[U64(0)], np.cumsum(mix(letters) * powers[at])])
    from_end = np.concatenate([[U64(0)], np.cumsum(mix(letters) * powers[length[word] - 1 - at])])

    def keyed(shorter: np.ndarray, parts: int) -> np.ndarray:
        """Signatures for pairs whose shorter word has that many letters."""
        half = shorter // 2
        head = from_start[begins + half] - from_start[begins]
        tail = from_end[ends] - from_end[ends - (shorter - half)]
        halves = mix(np.stack([mix(head), ~mix(tail)]) + shorter.astype(np.uint64))
        return mix(halves[:, None, :] ^ vectors[None, :parts, :]).reshape(2 * parts, len(words)).T

    # Of the parts, an inserted letter changes one, so two are enough.
    return keyed(length, PARTS), keyed(length - 1, PARTS - 1)


def _signed(words: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            same, longer = (
                pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(keys).view(np.int64).ravel()), keys.shape[1])
                for keys in _signatures(batch.column(0).to_pylist())
            )
            plain = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), same.cast(plain), longer.cast(plain)], names=["word", "n", "same", "longer"]
            )

    return words.mapInArrow(sign, "word string, n long, same array<long>, longer array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one letter inserted, deleted or replaced, in both directions.

    ``words`` has distinct, non-empty ``word`` values and their counts ``n``.
    Returns ``word``, ``n``, ``other`` and ``other_n``.
    """
    signed = stored(_signed(words.where("length(word) > 0").select("word", F.col("n").cast("long"))), "signed-words")
    left = signed.select(F.explode("same").alias("key"), "word", "n")
    right = signed.select(F.explode("same").alias("key"), F.col("word").alias("other"), F.col("n").alias("other_n"), F.lit(False).alias("longer"))
    right = right.union(signed.select(F.explode("longer"), "word", "n", F.lit(True)))
    near = (F.col("longer") | (F.col("word") < F.col("other"))) & (F.levenshtein("word", "other", 1) == 1)
    pairs = stored(left.join(right, "key").where(near).select("word", "n", "other", "other_n").distinct(), "near-words")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def spelling_variants(words: DataFrame, ratio: float = 2) -> DataFrame:
    """Each word's more common form: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the near word with the largest count (ties: the first in
    code-point order) if that is at least ``ratio`` times the word's own, else
    null. ``root`` is where forms lead in the end, the word itself if it has
    none. ``n_near`` counts the near words. Input as for ``near_words``; null
    words are left out, and an empty table gives an empty result.
    """
    if ratio <= 1:
        raise ValueError("forms must be more common than the words that lead to them")
    words = stored(words.where("word is not null"), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    fits = -F.col("best.rank") >= ratio * F.col("n")
    found = words.select("word", F.col("n").cast("long")).join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, F.col("best.other")).alias("form"), F.when(fits, -F.col("best.rank")).alias("form_n"),
    )
    found = stored(found, "forms")
    # Every round doubles the steps taken. Counts grow along the way, so it ends.
    roots, moving = stored(found.where("form is not null").select("word", F.col("form").alias("root")), "roots"), True
    while moving:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        roots = stored(roots, "roots")
        moving = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    found = found.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
