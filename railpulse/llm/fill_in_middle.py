"""Fill-in-middle training examples: a text's middle moved behind its prefix and suffix.

Cuts are drawn in lines or code points, texts are cut as bytes, and lengths
are reported in code points. Most bytes are ASCII, where all of these agree, so
``ByteIndex`` records only the exceptions: where a character of several bytes
begins, and how many bytes the exceptions before it have in excess. A cut is
converted by a binary search among the exceptions and one subtraction.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.hashing import text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class ByteIndex:
    """Converts between byte and code-point positions of UTF-8 bytes, both counted from 0."""

    def __init__(self, raw: np.ndarray) -> None:
        self._bytes = np.flatnonzero(raw >= 0xC0)
        lead = raw[self._bytes]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self._excess = np.concatenate([[0], np.cumsum(excess)])
        self._points = self._bytes - self._excess[:-1]

    def points(self, at_bytes: np.ndarray) -> np.ndarray:
        """Code points before byte positions at which characters begin."""
        return at_bytes - self._excess[np.searchsorted(self._bytes, at_bytes)]

    def bytes(self, at_points: np.ndarray) -> np.ndarray:
        """Bytes before code-point positions."""
        return at_points + self._excess[np.searchsorted(self._points, at_points)]


def _cuts(raw: np.ndarray, bounds: np.ndarray, low: np.ndarray, high: np.ndarray, unit: str) -> tuple[np.ndarray, ...]:
    """Units of each text, and the byte and code-point positions at which its prefix and middle end."""
    index = ByteIndex(raw)
    first, last = bounds[:-1], bounds[1:]
    starts = index.points(bounds)
    if unit == "character":
        n = np.diff(starts)
    else:
        breaks = np.flatnonzero(raw == 0x0A) + 1
        before = np.searchsorted(breaks, bounds, side="right")
        closed = np.diff(before)
        open_end = (last > first) & (raw[np.maximum(last, 1) - 1] != 0x0A) if len(raw) else np.zeros(len(first), bool)
        n = closed + open_end
    drawn = np.sort(np.stack([low % (n + 1), high % (n + 1)]), axis=0)
    if unit == "character":
        cuts = [index.bytes(starts[:-1] + d) for d in drawn]
    else:
        ends = np.concatenate([breaks, [0]])
        cuts = [
            np.where(d == 0, first, np.where(d > closed, last, ends[np.minimum(before[:-1] + d - 1, len(breaks))]))
            for d in drawn
        ]
    return n, cuts[0], cuts[1], starts[:-1], index.points(cuts[0]), index.points(cuts[1])


def _arranged(texts: pa.Array, draws: list[np.ndarray], unit: str, rate: int, suffix_first: int, marks: list[bytes]) -> pa.Array:
    raw, bounds = text_bytes(texts)
    n, a, b, start, a_points, b_points = _cuts(raw, bounds, draws[0], draws[1], unit)
    data, (p, s, m) = raw.tobytes(), marks
    chosen, spm = draws[2] % 100 < rate, draws[3] % 100 < suffix_first
    forms, out = [], []
    rows = zip(bounds.tolist(), a.tolist(), b.tolist(), bounds[1:].tolist(), chosen.tolist(), spm.tolist(), strict=False)
    for begin, i, j, end, take, first in rows:
        text = data[begin:end]
        if not take or not text or any(mark in text for mark in marks):
            forms.append("plain")
            out.append(text)
        elif first:
            forms.append("spm")
            out.append(b"".join([s, data[j:end], p, data[begin:i], m, data[i:j]]))
        else:
            forms.append("psm")
            out.append(b"".join([p, data[begin:i], s, data[j:end], m, data[i:j]]))
    plain = np.array([form == "plain" for form in forms], dtype=bool)
    return pa.StructArray.from_arrays(
        [
            pa.array(n, pa.int64()),
            pa.array(forms, pa.string()),
            pa.array(a_points - start, pa.int64(), mask=plain),
            pa.array(b_points - a_points, pa.int64(), mask=plain),
            pa.array(out, pa.string()),
        ],
        names=["n", "form", "prefix_chars", "middle_chars", "output"],
    )


def fill_in_middle(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    name: str = "example",
    unit: str = "line",
    rate: int = 100,
    suffix_first: int = 50,
    seed: int = 7,
    marks: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE),
) -> DataFrame:
    """Add a struct column ``name`` with each text's training example.

    Its fields are ``n`` (lines or characters of the text, by ``unit``),
    ``form``, ``prefix_chars`` and ``middle_chars`` (code points) and
    ``output``. The form is 'psm' (prefix, suffix, middle), 'spm' (suffix,
    prefix, middle) for ``suffix_first`` per cent of the examples, or 'plain':
    the unchanged text, where it is empty or null, holds a mark already, or
    isn't among the ``rate`` per cent chosen. Draws depend only on the seed
    and the id, so equal ids are cut alike and a null id counts as an empty
    one. All other columns and rows stay as they are.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unknown unit: {unit!r}")
    if len({*marks, ""}) < 4 or any(mark[i:] == mark[:-i] for mark in marks for i in range(1, len(mark))):
        raise ValueError("marks must differ and not be empty, and none may begin as it ends, or texts can't be restored")
    encoded = [mark.encode() for mark in marks]

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def arrange(texts: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        return _arranged(texts, [x.to_numpy() for x in (a, b, c, d)], unit, rate, suffix_first, encoded)

    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    return documents.withColumn(name, arrange(F.col(text_col).cast("string"), *draws))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> Column:
    """The original text of an example, from its output and form alone."""
    p, s, m = marks

    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        """What stands behind each mark, in the order of the output."""
        rest = F.substring(output, len(first) + 1, 2**31 - 1)
        one = F.substring_index(rest, second, 1)
        rest = F.substring(rest, F.char_length(one) + len(second) + 1, F.lit(2**31 - 1))
        two = F.substring_index(rest, m, 1)
        return one, two, F.substring(rest, F.char_length(two) + len(m) + 1, F.lit(2**31 - 1))

    prefix, suffix, middle = parts(p, s)
    late_suffix, late_prefix, late_middle = parts(s, p)
    return (
        F.when(form == "psm", F.concat(prefix, middle, suffix))
        .when(form == "spm", F.concat(late_prefix, late_middle, late_suffix))
        .otherwise(output)
    )
