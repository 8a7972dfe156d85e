"""The corpus jobs on small tables that the tests build, against brute-force versions.

All documents, pages and labels are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from railpulse.llm import fingerprints, mixing
from railpulse.llm.language_model import log_probabilities
from railpulse.llm.line_dedup import SHINGLE, _shared_bands, without_repeated_lines
from railpulse.llm.main_text import main_text, main_texts
from railpulse.llm.near_duplicates import near_duplicates
from railpulse.llm.packing import WordTokenizer, best_fit, packed
from railpulse.llm.sharding import sharded
from railpulse.llm.topk_search import top_k
from railpulse.llm.toxicity import label_model, toxicity

SCHEMA = "doc_id long, text string, source string, key string, id long, range int"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    found: dict[int, str | None] = {i: " ".join(rng.choices(words, k=rng.randint(1, 120))) for i in range(60)}
    for i in range(60, 90):  # copies with a few changed words
        copy = found[i % 7].split()
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        found[i] = " ".join(copy)
    return found | {90: None, 91: "", 92: " \n\t", 93: "One two", 94: "one  TWO", 95: "x " * 20000}


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Documents with nulls, odd texts and columns whose names the jobs use themselves."""
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 3}", "k", -i, 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(documents, nothing, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and component[b] < component[a]:
                    component[a], changed = component[b], True
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents).collect()}
    assert found == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert near_duplicates(nothing).count() == 0


def test_lines_keep_their_first_copy(spark, nothing):
    long = "the quick brown fox jumps over the lazy dog while seven other animals watch from the far side of a river"
    rows = [(1, f"{long}\nonly here"), (2, f"new\n  {long}\n"), (3, long.replace("seven", "eight")), (4, None), (5, "")]
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: rows[0][1], 2: "new\n", 3: "", 4: None, 5: ""}
    assert without_repeated_lines(nothing).columns == nothing.columns
    assert without_repeated_lines(nothing).count() == 0


def test_lines_without_spaces_repeat_after_an_insertion(spark):
    line = "".join(chr(random.Random(i).randint(0x4E00, 0x9FA5)) for i in range(200))
    rows = [(1, line), (2, "\u4e00" + line), (3, line[:90] + "\u4e00" + line[90:]), (4, line[::-1])]
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: line, 2: "", 3: "", 4: line[::-1]}


def test_bands_are_shuffled_once_to_find_those_of_several_lines(spark):
    banded = spark.range(9).selectExpr("id as key", "xxhash64(least(id, 6)) as band").repartition("band")
    found = _shared_bands(banded)
    assert sorted((r.key, r.size) for r in found.collect()) == [(6, 3), (7, 3), (8, 3)]
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_near_copies_among_lines_of_one_template(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))
    template = [word() for _ in range(24)]
    lines = []
    for _ in range(400):  # two words of their own leave lines with a similarity of about 0.7
        lines.append(template.copy())
        lines[-1][5], lines[-1][15] = word(), word()
    for line in lines[:100]:  # one more changed word: about 0.85
        lines.append(line.copy())
        lines[-1][rng.choice([1, 9, 20])] = word()
    rows = [(i, " ".join(line)) for i, line in enumerate(lines)]
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = [set(re.findall(SHINGLE, text)) for _, text in rows]
    first = list(range(len(sets)))
    for b in first[:]:
        for a in range(b):
            if first[a] != first[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((first[a], first[b]))
                first = [low if f == high else f for f in first]
    gone = [i for i, f in enumerate(first) if f != i]
    assert len(gone) >= 100 and sorted(r.doc_id for r in found.collect() if not r.text) == gone


def test_mix_stays_within_a_block_of_its_weights(documents, nothing, texts):
    for weights in ([5, 3, 1.5, 0.1], [0.33, 0.04, *[0.035] * 18], [0.5, *[0.0005] * 1000]):
        share, done = np.array(weights) / sum(weights), np.zeros(len(weights))
        blocks = mixing.schedule(mixing.whole_parts(weights), [10**9] * len(weights))
        for slot, (i, block) in enumerate(islice(blocks, 20_000)):
            assert block == done[i]
            done[i] += 1
            assert (np.abs(done - (slot + 1) * share) < 1).all()
    assert sorted(mixing.schedule(mixing.whole_parts([1, 1e-30]), [2, 3])) == [(0, 0), (0, 1), (1, 0), (1, 1), (1, 2)]
    order = mixing.mixed(documents)
    assert sorted(r.doc_id for r in order.collect()) == sorted(texts)
    assert mixing.in_mixed_order(documents, order).columns == documents.columns
    assert mixing.mixed(nothing).count() == 0
    given = {None: 0.2, "s0": 0.33, "s1": 0.47, "s2": 1.0}
    assert {r.source: r.weight for r in mixing.mixed(documents, given).collect()} == pytest.approx({k: v / 2 for k, v in given.items()})


def test_shards_are_even_and_gapless(documents, nothing, texts):
    found = sharded(documents, shards=4).toPandas()
    assert sorted(found.doc_id) == sorted(texts)
    for row in found.itertuples():
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
    for _, slots in found.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert sharded(nothing).count() == 0


def test_fingerprints_add_up_and_ignore_order():
    whole = fingerprints.fingerprint("a b c d\ne f g h\ni")
    parts = [fingerprints.fingerprint(p) for p in ("i", "a b c d", "e f g h")]
    assert fingerprints.as_text(fingerprints.combine(*parts)) == fingerprints.as_text(whole)
    assert fingerprints.likeness(fingerprints.remove(whole, parts[0]), fingerprints.combine(*parts[1:])) == 1


def test_edited_fingerprints_take_the_next_document(documents, nothing, texts):
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(documents).collect()}
    assert sorted(found) == sorted(texts) and found[93].n_chars == 7
    assert found[91].fingerprint == found[90].fingerprint and found[91].near_next == 1
    assert fingerprints.edited_fingerprints(nothing).count() == 0


def test_packing_keeps_every_token(documents, nothing, texts):
    sizes = [random.Random(i).randint(1, 4096) for i in range(500)]
    bins = best_fit(sizes)
    assert sorted(i for b in bins for i in b) == list(range(500)) and max(sum(sizes[i] for i in b) for b in bins) <= 4096
    found = packed(documents).toPandas()
    assert set(found.doc_id) == set(texts) and found.groupby("sequence_id").length.sum().max() <= 4096
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
    assert packed(nothing).count() == 0


def test_remembered_words_have_the_tokenizers_ids():
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["a's, b'll.' 'tis' x'.", "\u0130. \u00df! \u03a3. \u00c9%%% e\u0301, ,\u0301", "7. \u00b2; don't... ---'s", "<|endoftext|>, x."]
    for text in [*texts, *texts]:
        whole = tokenizer._tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokenizer.ids(text), "<u4").tolist() == whole


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=(150, 8)), np.ones((10, 8))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8)]
    found = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0).collect()
    whole = np.floor(256 * vectors).astype(int)
    for query in range(0, 160, 10):
        scores = sorted((-int(whole[query] @ v), i) for i, v in enumerate(whole) if i != query)[:5]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert own == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]


def test_main_text_leaves_the_rest_of_the_page_out(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><a href=x>Home</a></nav>"
        "<div class='cookie-notice'><p>We use cookies, and so on.</p></div><div id=content><h1>A title</h1>"
        "<p>First &amp; longest paragraph,\n with <b>bold</b> text. And more.<p>Second.</div>"
        "<section class=comments><p>Nice article, thank you!</p></section><footer>&copy; X</footer></body></html>"
    )
    assert main_text(page) == "A title\n\nFirst & longest paragraph, with bold text. And more.\n\nSecond."
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "plain")], "page_id long, html string")
    assert {r.page_id: r.text for r in main_texts(pages).collect()} == {1: "", 2: "", 3: "plain"}


def test_main_text_survives_misleading_names_and_unclosed_notices():
    first, second = "The first paragraph has some text, and more of it. " * 4, "The second one, too, goes on for a while. " * 4
    article, whole = f"<h1>A title</h1><p>{first}</p><p>{second}</p>", f"A title\n\n{first.strip()}\n\n{second.strip()}"
    for page in (
        f"<body class='has-sidebar'>{article}</body>",
        f"<body><div class='content-sidebar-wrap'>{article}</div><div class='sidebar'><p>Other pages.</p></div></body>",
        f"<body><article class='comments-open comments'>{article}</article></body>",
        f"<body><form id='search'><div class='widget'>{article}</div></form><div class='ad'>Buy this, now.</div></body>",
        f"<body><h1>A title</h1><p class='notice'>We use cookies.<p>{first}<p>{second}</body>",
        f"<body><h1>A title</h1><p>{first}<span class='ad'>Buy <span>this</span>.</span></p><p>{second}</p></body>",
    ):
        assert main_text(page) == whole
    cells = f"<table><tr><td class='notice'>We use cookies.<td><p>{first}</p><p>{second}</p></table>"
    items = f"<ul><li class='notice'><div>We use cookies.<li>{first}<li>{second}</ul>"
    assert main_text(cells) == main_text(items) == whole.removeprefix("A title\n\n")
    assert main_text("<div class='ad'>Buy this, and that, and more.</div><article><p>Short.</p></article>") == "Short."


def test_main_text_keeps_every_block_of_the_article():
    long = ("A paragraph of the article, with much text in it. " * 10).strip()
    body = f"<div class='body'><p>{long}</p><p>{long}</p><ul><li><a href=a>One source</a></li><li><a href=b>Another</a></li></ul></div>"
    title = "A title of about fifty characters, as many have"
    whole = f"{title}\n\nBy A. Writer\n\n{long}\n\n{long}\n\nOne source\n\nAnother"
    menu = "<ul><li><a href=x>Home</a></li><li><a href=y>Contact</a></li></ul>"
    for name in ("article", "main", "div"):
        post = f"<{name}><header><h1>{title}</h1></header><div>By A. Writer</div>{body}</{name}>"
        if name == "div":
            post = post.replace("<header>", "").replace("</header>", "")
        assert main_text(f"<html><body>{menu}{post}{menu}</body></html>") == whole
    flat = f"<h1>{title}</h1><p>{long}</p>{menu}<p>{long}</p><blockquote>The end.</blockquote>"
    assert main_text(f"<body>{menu}{flat}{menu}</body>") == f"{title}\n\n{long}\n\nHome\n\nContact\n\n{long}\n\nThe end."


def test_toxicity_learns_from_confirmed_documents(spark, documents, nothing):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices([f"w{j}" for j in range(300)], k=40)) + " vilest" * (i % 8 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(400)] + [(3, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity(docs, label_model(docs, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i % 8 == 0) for i in range(400, 800))
    model = label_model(nothing, labels.where("false"))
    assert all(0 <= r.score < 0.5 for r in toxicity(documents, model).collect())


def test_base_scores_follow_word_counts(documents, nothing, texts):
    found = {r.doc_id: r for r in log_probabilities(documents, F.col("doc_id") < 60).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t in texts.items()}
    learned = [w for i in range(60) for w in tokens[i]]
    divisor = len(learned) + 0.5 * (len(set(learned)) + 1)
    for i in (5, 70, 90, 93):
        expected = sum(np.log10((learned.count(w) + 0.5) / divisor) for w in tokens[i])
        assert found[i].base_score == pytest.approx(expected) and found[i].n_tokens == len(tokens[i])
    assert log_probabilities(nothing, F.lit(True)).count() == 0


def test_all_stages_keep_rows_with_null_and_repeated_ids(spark, tmp_path):
    words = [f"w{i}" for i in range(3000)]
    text = lambda seed: " ".join(random.Random(seed).choices(words, k=60))
    rows = [(None, text(1), "a"), (None, text(2), "a"), (3, text(3), "b"), (3, text(4), None), (3, text(5), "b"), (4, text(6), "b")]
    spark.createDataFrame([(4, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    # The last two rows are equal: one keeps its text, and the other has none left and so no copy in any stage.
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, source string")
    kept = sorted([*rows, (4, "", "b")], key=str)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert sorted(map(tuple, docs.collect()), key=str) == (sorted([*rows, rows[-1]], key=str) if name == "toxicity" else kept), name
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert sorted(str(r.doc_id) for r in pieces) == sorted(str(r[0]) for r in kept)
    # Without line dedup before it, near-duplicate detection keeps one of the two equal rows.
    equal = spark.createDataFrame([rows[0], rows[-1], rows[-1]], docs.schema)
    assert sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, equal, "").collect()), key=str) == [rows[-1], rows[0]]


def test_top_k_keeps_vectors_out_of_broadcasts(spark):
    rows = [(i, [float(i % 7), float(i % 5)]) for i in range(200)]
    found = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 20 * 5
