"""The corpus jobs with their production settings over small folders of tables, against plain versions.

All documents and pages are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railpulse.llm import fingerprints, language_model, main_text, queries
from railpulse.llm.hashing import text_bytes, words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {ord(c): c.lower() for c in string.ascii_uppercase}


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(11)
    kinds = [[f"{stem}{i}" for i in range(60)] for stem in ("no", "ve", "ad")]
    found = {i: "\n".join(" ".join(rng.choice(k) for _ in range(30) for k in kinds) for _ in range(rng.randint(1, 4))) for i in range(80)}
    return found | {80: None, 81: "", 82: " \n", 83: "NO1 ve1  new", 84: "ŤTé Σ. x" * 900, 85: "x " * 50000}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "s") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{root}/documents.parquet")
    return root


def test_fingerprints_of_edited_texts(spark, folder, texts):
    found = {r.doc_id: r for r in queries.edited_document_fingerprints(spark, folder).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(found) == sorted(texts)
    for key, after in zip(order, [*order[1:], order[0]], strict=True):
        text, following = texts[key] or "", texts[after] or ""
        cut = len(text) // 3
        changed = text[: len(text) - cut] + following[:cut]
        own, new, other = map(fingerprints.fingerprint, (text, changed, following))
        row = found[key]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (fingerprints.as_text(own), fingerprints.as_text(new))
        assert (row.near_edited, row.near_next) == (fingerprints.likeness(own, new), fingerprints.likeness(own, other))
    assert found[85].near_edited > 0.9 and found[79].near_edited > found[79].near_next


def test_fingerprints_of_rows_without_ids_of_their_own(spark):
    rows = [(None, "a"), (None, "b"), (4, "c"), (4, "c"), (9, "d")]
    found = fingerprints.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.fingerprint) for r in found) == sorted(
        (str(i), fingerprints.as_text(fingerprints.fingerprint(t))) for i, t in rows
    )


def test_packed_pieces_have_the_tokenizers_ids(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = set()
    for key, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            expected.add((key, n, start, len(piece), zlib.crc32(np.array(piece, "<u4").tobytes())))
    found = queries.packed_sequences(spark, folder).collect()
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found} == expected and len(found) == len(expected)
    fewest = math.ceil(sum(length for *_, length, _ in expected) / 4096)
    assert len({r.sequence_id for r in found}) <= fewest + 1


def test_random_texts_have_the_tokenizers_ids():
    from railpulse.llm.packing import WordTokenizer

    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(2)
    letters = [chr(c) for c in (*range(32, 0x250), *range(0x300, 0x400), *range(0x1E00, 0x2000))] + list("JHTWY̱̌̈̊ ") * 40
    for _ in range(5000):
        text = "".join(rng.choices(letters, k=rng.randint(1, 14)))
        whole = tokenizer._tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokenizer.ids(text), "<u4").tolist() == whole, ascii(text)


def hash_of(word: str) -> int:
    raw, bounds = text_bytes(pa.array([word]))
    return int(words_of(raw, bounds).hashes.view(np.int64)[0])


@pytest.mark.parametrize("held", [5, 1 << 18])
def test_scores_match_a_plain_class_model(spark, folder, texts, monkeypatch, held):
    """Also where workers hold only a few words, so that most pairs of words are looked up by joins."""
    monkeypatch.setattr(language_model, "HELD_WORDS", held)
    monkeypatch.setattr(language_model, "OWN_UNITS", 40)
    end = int(language_model.END)
    tokens = {i: [hash_of(w) for w in WORD.findall((t or "").translate(LOWER))] + [end] for i, t in texts.items()}
    learned = [i for i in texts if zlib.crc32(str(i).encode()) % 5 != 1]
    counts = Counter(w for i in learned for w in tokens[i])
    rows = spark.createDataFrame([(texts[i],) for i in learned], "text string")
    classes = {r.word: (r.n, r["class"]) for r in language_model.word_classes(rows).collect()}
    assert {w: n for w, (n, _) in classes.items()} == counts
    total, distinct = sum(counts.values()), len(counts)
    plain, pairs, before = Counter(), Counter(), Counter()
    for word, n in counts.items():
        plain[classes[word][1]] += (n + 0.5) / (total + 0.5 * distinct)
    for i in learned:
        for a, b in zip([end, *tokens[i]], tokens[i], strict=False):
            pairs[classes[a][1], classes[b][1]] += 1
            before[classes[a][1]] += 1
    found = {r.doc_id: r for r in queries.document_log_probabilities(spark, folder).collect()}
    assert sorted(found) == sorted(texts)
    for i, own in tokens.items():
        base = score = 0.0
        for a, b in zip([end, *own], own, strict=False):
            chance = math.log10((counts[b] + 0.5) / (total + 0.5 * (distinct + 1)))
            base, score = base + chance, score + chance
            if a in counts and b in counts:
                a, b = classes[a][1], classes[b][1]
                after = (pairs[a, b] + language_model.SMOOTHING * plain[b]) / (before[a] + language_model.SMOOTHING)
                score += math.log10(language_model.CLASS_SHARE * after / plain[b] + 1 - language_model.CLASS_SHARE)
        row = found[i]
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in counts for w in own))
        assert row.base_score == pytest.approx(base) and row.score == pytest.approx(score)
        assert row.held_out == (i not in learned) and row.train_tokens == total
    # The made-up sentences go round three kinds of words, which only the classes tell.
    assert all(found[i].score > found[i].base_score + 20 for i in range(80))


def test_scores_of_rows_without_ids_of_their_own(spark):
    rows = [(None, "a b"), (None, "a b"), (None, "c"), (3, "a"), (3, "b b"), (3, "b b")]
    found = language_model.log_probabilities(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in found) == sorted((str(i), len(t.split()) + 1) for i, t in rows)


def test_shards_have_near_equal_sizes(spark, folder, texts):
    found = queries.document_shards(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in found} == {i: len((t or "").encode()) + 1 for i, t in texts.items()}
    sizes = Counter()
    for r in found:
        sizes[r.shard] += r["size"]
    largest = max(r["size"] for r in found)
    assert max(sizes.values()) <= sum(sizes.values()) / 16 + largest


PAGE = "<body><div class='top'><a href=x>Home</a></div>{}<div class='ad'>Buy this, now.</div></body>"
LONG = ("A paragraph of the article, with much text in it. " * 8).strip()


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("name", ["post-comments", "commentlist", "comments", "newsletter-signup-inline"])
def test_comments_and_sign_ups_are_left_out(tag, name):
    other = f"<div class='{name}'>" + "<p>Nice article, thank you! I read it twice, and then again.</p>" * 12 + "</div>"
    page = PAGE.format(f"<{tag}><h1>A title</h1><p>{LONG}</p><p>Short end.</p>{other}</{tag}>")
    assert main_text.main_text(page) == f"A title\n\n{LONG}\n\nShort end."


def test_path_scores_decide(monkeypatch):
    page = PAGE.format(f"<div><h1>A title</h1><p>{LONG}</p><p>{LONG}</p></div>")
    whole, scores = main_text.main_text(page), main_text._path_scores
    assert whole == f"A title\n\n{LONG}\n\n{LONG}"
    for altered in (lambda s: [1.0] * len(s), lambda s: s[-2:] + s[:-2], lambda s: [1 / (x + 1e-9) for x in s]):
        monkeypatch.setattr(main_text, "_path_scores", lambda *page, altered=altered: altered(scores(*page)))
        assert main_text.main_text(page) != whole
