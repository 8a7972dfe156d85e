"""Spelling variants against all pairs of words. All words and texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from railpulse.llm import spelling
from railpulse.llm.spelling import near_words, spelling_variants, word_counts


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def words() -> dict[str, int]:
    rng = random.Random(3)
    found = {"a": 9, "ab": 4, "b": 1, "abcdef" * 50: 3, "abcdef" * 49 + "abcde": 8, "éèéèé": 5, "éèéè": 2, "élan": 7, "elan": 1}
    while len(found) < 700:
        word = "".join(rng.choices("abcé", k=rng.randint(3, 7)))
        found[word] = rng.randint(1, 300)
    return found


def test_variants_match_all_pairs(spark, words):
    near = {w: [o for o in words if one_apart(w, o)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        if best is not None and words[best] >= 2 * words[word]:
            form[word] = best
    expected = {}
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        expected[word] = (form.get(word), root, n, len(near[word]), words[form[word]] if word in form else None)
    table = spark.createDataFrame([*words.items(), (None, 4)], "word string, n long")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(table).collect()}
    assert found == expected
    assert near_words(table.where("word is not null")).count() == sum(map(len, near.values()))


def test_no_words_and_impossible_ratios(spark):
    nothing = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(nothing).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(nothing, ratio=1)


def test_counts_of_whole_texts(spark, monkeypatch):
    # Small pieces, so that runs and texts lie across their ends.
    monkeypatch.setattr(spelling, "COUNTED_BYTES", 16)
    texts = [None, "", "Über ÜBER über", "façade façade FAÇADE façade-façades", "x" * 100, "日本façade語 naïve×naïve", "étude étude", "Wort1Wort Wort", "ab " * 50]
    expected = Counter()
    for text in texts * 2:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            expected[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    docs = spark.createDataFrame([(t, "n") for t in texts * 2], "text string, n string").coalesce(1)
    found = {r.word: r.n for r in word_counts(docs, min_length=4, min_count=3).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 4 and n >= 3}
