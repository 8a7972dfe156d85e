"""Packing tokenised documents into training sequences of fixed length.

Each task tokenises its documents and packs them best-fit, longest first. Its
emptiest sequences go on to the next round, where they are packed as items
together with those of other tasks; the rest are done. Rounds form a tree, so
the last one sees what no earlier one could fill.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.tables import stored

LENGTH = 4096
END_ID = 1
#: Pieces that are packed at once within a task.
PACKED_AT_ONCE = 100_000
#: Tasks whose open sequences meet in one group of the next round, and how many each hands on.
FAN_IN = 8
HANDED_ON = 256
#: Distinct words whose ids a worker keeps; it forgets all and starts again beyond that.
CACHED_WORDS = 1_000_000

#: Python splits at these control characters, the tokenizer doesn't.
_ODD_SPACES = frozenset("\x1c\x1d\x1e\x1f")
#: ASCII punctuation that the tokenizer always splits from a letter before it; an apostrophe may join what follows.
_CLOSING = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

_PIECE = pa.struct(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
)
_SEQUENCE = "part long, fill long, pieces array<struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long>>"


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that never joins text across white space.

    Ids are little-endian unsigned 32-bit numbers. Words repeat, so each one's ids are kept.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}

    def _encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word; one call for all is far cheaper than one for each."""
        found = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        data = np.array(found.ids, dtype="<u4").tobytes()
        starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
        first = np.cumsum([0, *(len(w) + 1 for w in words)])
        cuts = (4 * np.searchsorted(starts, first)).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def ids(self, text: str) -> bytes:
        if not _ODD_SPACES.isdisjoint(text):
            return self._encode([text])[0]
        # The tokenizer composes letters and accents, then lowers case. Where the order matters, that is left to it, as
        # are capital sigmas: it lowers case letter by letter, Python those by their place in the word.
        lower = text.lower()
        same = "\u03a3" not in text and is_normalized("NFC", text) and is_normalized("NFC", lower)
        words, known = (lower if same else text).split(), self._known
        missing = set(words).difference(known)
        if missing:
            if len(known) > CACHED_WORDS:
                known.clear()
                missing = set(words)
            self._learn(missing)
        return b"".join(map(known.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        """Keep the ids of new words.

        A word with closing punctuation is put together from its two parts, unless it may name a special token.
        """
        known, new, joined = self._known, set(), []
        for word in words:
            stem = word.rstrip(_CLOSING)
            if len(stem) < len(word) and stem[-1:].lower().isalpha() and "<|" not in word:
                parts = stem, word[len(stem) :]
                joined.append((word, *parts))
                new.update(parts)
            else:
                new.add(word)
        missing = list(new.difference(known))
        if missing:
            known.update(zip(missing, self._encode(missing), strict=True))
        known.update((word, known[stem] + known[tail]) for word, stem, tail in joined)


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def best_fit(sizes: list[int], capacity: int = LENGTH) -> list[list[int]]:
    """Item numbers of each bin: longest items first, each into the fullest bin that can take it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, len(bins)
            bins.append([])
        bins[target].append(item)
        if room > size:
            by_room[room - size].append(target)
            rooms |= 1 << (room - size)
    return bins


def _packed(part: int, items: list[tuple[int, list]]) -> pa.RecordBatch:
    """Sequences from items of a fill and its pieces; ``part`` is -1 for those that are done."""
    found = [(sum(items[i][0] for i in own), own) for own in best_fit([fill for fill, _ in items])]
    found.sort()
    open_ones = sum(fill < LENGTH for fill, _ in found[:HANDED_ON])
    return pa.RecordBatch.from_arrays(
        [
            pa.array([part] * open_ones + [-1] * (len(found) - open_ones), pa.int64()),
            pa.array([fill for fill, _ in found], pa.int64()),
            pa.array([list(chain.from_iterable(items[i][1] for i in own)) for _, own in found], pa.list_(_PIECE)),
        ],
        names=["part", "fill", "pieces"],
    )


def packed(
    documents: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Sequences of at most 4096 tokens that together hold every document.

    A document is its token ids and a closing id 1. Only a longer one is cut,
    into pieces of 4096 tokens and a rest. Returns one row per piece: the id,
    ``piece``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset`` in that sequence. Null texts count as empty
    and take one token. Ids must be unique and not null; other columns are
    ignored, and an empty table gives an empty result. ``tokenizer`` is the
    path of a tokenizer file that every worker can read, ``word_bpe_49k.json``
    in ``$TOKENIZER_DIR`` unless given.
    """

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        part, items, end = TaskContext.get().partitionId(), [], np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = own.ids(text.as_py() or "") + end
                for n, start in enumerate(range(0, len(ids), 4 * LENGTH)):
                    piece = ids[start : start + 4 * LENGTH]
                    items.append((len(piece) // 4, [(key, n, start // 4, len(piece) // 4, zlib.crc32(piece))]))
            if len(items) >= PACKED_AT_ONCE:
                yield _packed(part, items)
                items = []
        yield _packed(part, items)

    def merge(table: pa.Table) -> pa.Table:
        pieces = [[tuple(p.values()) for p in own] for own in table.column("pieces").to_pylist()]
        items = list(zip(table.column("fill").to_pylist(), pieces, strict=True))
        return pa.Table.from_batches([_packed(table.column("part")[0].as_py(), items)])

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = stored(rows.mapInArrow(tokenise, _SEQUENCE), "sequences")
    done = found.where("part < 0")
    last = found.agg(F.max("part")).first()[0] or 0
    while last > 0:
        waiting = found.where("part >= 0").withColumn("part", F.floor(F.col("part") / FAN_IN))
        found = stored(waiting.groupBy("part").applyInArrow(merge, _SEQUENCE), "sequences")
        done, last = done.union(found.where("part < 0")), last // FAN_IN
    whole = done.union(found.where("part >= 0")).select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
    before = "aggregate(slice(pieces, 1, at), 0L, (sum, p) -> sum + p.length)"
    whole = whole.selectExpr("sequence_id", "pieces", "posexplode(pieces) as (at, p)")
    return whole.selectExpr(
        f"p.doc_id as `{id_col}`", "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", f"{before} as offset"
    )
