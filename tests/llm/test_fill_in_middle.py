"""Fill-in-middle examples against a character-by-character version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railpulse.llm.fill_in_middle import ByteIndex, fill_in_middle, restored

TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "one\ntwo\nthree", "närmare\n日本語の行\n😀 emoji\n", "a\r\nb\rc\n", "has <S> in it\nand more",
    "ends in <\nP>\n<", "é" * 5000 + "\n" + "x\n" * 3000, " not a line end\u0085\nend", "same\ntext\n", "same\ntext\n",
]


def expected(key, text, unit, seed=7):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["line", "character"])
def test_examples_match_a_plain_version_and_restore_the_text(spark, unit):
    rows = [(None if i == 5 else i % 40, TEXTS[i % len(TEXTS)], "kept", i) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n long").repartition(3)
    found = fill_in_middle(docs, unit=unit).withColumn("back", restored(F.col("example.output"), F.col("example.form"))).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row.example) == expected(row.doc_id, row.text, unit)
        assert row.back == (row.text or "") and row.form == "kept"


def test_rates_and_marks(spark):
    docs = spark.createDataFrame([(i, f"text {i}\nmore") for i in range(400)], "doc_id long, text string")
    forms = [r.example.form for r in fill_in_middle(docs, rate=50, suffix_first=0).collect()]
    assert set(forms) == {"plain", "psm"} and 150 < forms.count("plain") < 250
    assert fill_in_middle(docs.limit(0)).count() == 0
    for marks in (("<P>", "<P>", "<M>"), ("aa", "b", "c"), ("", "b", "c")):
        with pytest.raises(ValueError):
            fill_in_middle(docs, marks=marks)


@given(st.text(alphabet=st.characters(exclude_categories=["Cs"])))
def test_positions_convert_both_ways(text):
    index = ByteIndex(np.frombuffer(text.encode(), dtype=np.uint8))
    points = np.arange(len(text) + 1)
    at_bytes = np.array([len(text[:i].encode()) for i in points])
    assert (index.bytes(points) == at_bytes).all() and (index.points(at_bytes) == points).all()
