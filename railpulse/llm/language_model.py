"""Log-probabilities of texts under a Brown class-based bigram model.

Every word of the learning texts belongs to a class, and a word's probability
is that of its class after the class of the word before, times its own within
the class. Classes come from exchange clustering: each word in turn moves to
the class where the likelihood of the class bigrams is highest.

That clustering starts with the most frequent words on their own and all others
in groups of one ending, so its table has a fixed size for any vocabulary. Then
every other word moves to its own best class, by how often each class stands
before and after it in all learning texts. These contexts, the words' counts
and the class bigrams are aggregated in Spark, and the words and their classes
stay a table there. Workers hold the most frequent ones, which saves looking up
most words by a join and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.hashing import U64, Words, chunks
from railpulse.llm.tables import noted_tables, remove_tables, run_bounds, stored

CLASSES = 64
#: Words that start on their own, and groups of endings in which the others start.
OWN_UNITS = 1024
ENDING_UNITS = 256
ENDING_BYTES = 3
#: Frequent words whose counts and classes every worker holds; the others' are joined.
HELD_WORDS = 1 << 18
#: Share of the class model in the mixture with plain word frequencies.
CLASS_SHARE = 0.98
SMOOTHING = 5.0
MAX_SWEEPS = 12
#: Bytes of text whose words' contexts are counted together before they are sent on.
CONTEXT_BYTES = 1 << 22

#: Stands for the end of a text, which counts as a word.
END = np.uint64(0xE0D0F7E87)
UNITS = OWN_UNITS + ENDING_UNITS
#: In place of the class of a word that workers don't hold. A word without a class has ``CLASSES``.
NOT_HELD = -1


def _places(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and hash of every word and text end in order, and where the words stand among them.

    As an end is last, the token before the first one is an end too if the tokens are taken as a circle.
    """
    n_texts = len(words.counts)
    place = np.arange(len(words.text)) + words.text
    ends = np.cumsum(words.counts) + np.arange(n_texts)
    text, hashes = np.empty(len(place) + n_texts, np.int64), np.full(len(place) + n_texts, END)
    text[place], text[ends], hashes[place] = words.text, np.arange(n_texts), words.hashes
    return text, hashes, place


@dataclass(frozen=True)
class Lexicon:
    """Some words in rising order of their hash, the end among them, with counts and units or classes."""

    words: np.ndarray
    counts: np.ndarray
    groups: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, counts: np.ndarray, groups: np.ndarray) -> Lexicon:
        order = np.argsort(words)
        return cls(words[order], counts[order], groups[order])

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes

    def units(self, words: Words, hashes: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The unit in which each token starts: its own, or that of its ending."""
        by_ending = np.zeros(len(hashes), np.int64)
        by_ending[place] = OWN_UNITS + (words.endings(ENDING_BYTES) % U64(ENDING_UNITS)).astype(np.int64)
        at, own = self.look_up(hashes)
        return np.where(own, self.groups[at], by_ending)


def _word_counts(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words.hashes for _, _, words in chunks(batch.column(0))]
            words, counts = np.unique(np.concatenate([*found, np.full(batch.num_rows, END)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _most_frequent(vocabulary: DataFrame, limit: int) -> pa.Table:
    """The text end and the words with the highest counts."""
    end = F.col("word") == int(END)
    return vocabulary.orderBy(F.desc(end), F.desc("n"), "word").limit(limit).toArrow()


def _unit_bigrams(texts: DataFrame, start: Lexicon) -> np.ndarray:
    """How often each unit follows each other one, a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(UNITS * UNITS, dtype=np.int64)
        for batch in batches:
            for _, _, words in chunks(batch.column(0)):
                _, hashes, place = _places(words)
                units = start.units(words, hashes, place)
                pairs, counts = np.unique(np.roll(units, 1) * UNITS + units, return_counts=True)
                total[pairs] += counts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["pair", "n"])

    found = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(UNITS * UNITS)
    table[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return table.reshape(UNITS, UNITS)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange_clusters(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = MAX_SWEEPS) -> np.ndarray:
    """The class of each unit after exchange clustering of a table of bigram counts."""
    weight = bigrams.sum(axis=0) + bigrams.sum(axis=1)
    order = np.argsort(-weight, kind="stable")
    found = np.empty(len(bigrams), dtype=np.int64)
    found[order] = np.arange(len(bigrams)) % classes
    member = np.eye(classes)[found]
    after, before = bigrams @ member, bigrams.T @ member  # unit counts with the class that follows or precedes
    between = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for unit in order[weight[order] > 0]:
            old, self_pair = found[unit], bigrams[unit, unit]
            # Take the unit out of its class.
            right, left = after[unit].copy(), before[unit].copy()
            right[old] -= self_pair
            left[old] -= self_pair
            between[old] -= right
            between[:, old] -= left
            between[old, old] -= self_pair
            rows, columns = between.sum(axis=1), between.sum(axis=0)
            own = np.diagonal(between)
            gain = (_xlogx(between + right) - _xlogx(between)).sum(axis=1)
            gain += (_xlogx(between.T + left) - _xlogx(between.T)).sum(axis=1)
            gain += _xlogx(own + right + left + self_pair) - _xlogx(own + right) - _xlogx(own + left) + _xlogx(own)
            gain -= _xlogx(rows + right.sum() + self_pair) - _xlogx(rows)
            gain -= _xlogx(columns + left.sum() + self_pair) - _xlogx(columns)
            new = int(np.argmax(gain))
            between[new] += right
            between[:, new] += left
            between[new, new] += self_pair
            if new != old:
                moved += 1
                found[unit] = new
                for table, counts in ((after, bigrams[:, unit]), (before, bigrams[unit])):
                    table[:, old] -= counts
                    table[:, new] += counts
        if moved <= len(bigrams) // 200:
            break
    return found


def _contexts(texts: DataFrame, start: Lexicon, classes: np.ndarray) -> DataFrame:
    """For each word, how often each class stands before and after it.

    A row holds what one batch of texts has of a word. Each item is a count times twice the number of classes, plus
    the class before, or the class after and the number of classes.
    """
    sides = 2 * CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in chunks(batch.column(0), limit=CONTEXT_BYTES):
                _, hashes, place = _places(words)
                own = classes[start.units(words, hashes, place)]
                found, word = np.unique(hashes, return_inverse=True)
                keys = np.concatenate([word * sides + np.roll(own, 1), word * sides + CLASSES + np.roll(own, -1)])
                keys, counts = np.unique(keys, return_counts=True)
                bounds = np.searchsorted(keys, np.arange(len(found) + 1) * sides).astype(np.int32)
                items = pa.ListArray.from_arrays(pa.array(bounds), pa.array(counts * sides + keys % sides))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), items], names=["word", "contexts"])

    return texts.mapInArrow(count, "word long, contexts array<long>")


def word_classes(texts: DataFrame) -> DataFrame:
    """Every word of the texts as its hash, with its count ``n`` and its ``class``."""
    vocabulary = stored(_word_counts(texts), "vocabulary")
    top = _most_frequent(vocabulary, OWN_UNITS)
    if not top.num_rows:
        return vocabulary.withColumn("class", F.lit(0))
    start = Lexicon.of(top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy(), np.arange(top.num_rows))
    bigrams = _unit_bigrams(texts, start)
    classes = exchange_clusters(bigrams)
    member = np.eye(CLASSES)[classes]
    between = member.T @ bigrams @ member
    # How likely each class is to stand before and after a word of each class.
    before = between + between.sum(axis=1, keepdims=True) / between.sum()
    after = between.T + between.sum(axis=0)[:, None] / between.sum()
    fit = np.log(np.concatenate([before / before.sum(axis=0), after / after.sum(axis=0)]) + 1e-12)

    def assigned(words: np.ndarray, contexts: np.ndarray) -> pa.RecordBatch:
        at, own = start.look_up(words.view(np.uint64))
        best = np.where(own, classes[start.groups[at]], np.argmax(contexts @ fit, axis=1))
        counts = contexts[:, :CLASSES].sum(axis=1).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts), pa.array(best, pa.int32())], names=["word", "n", "class"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = 2 * CLASSES
        last, held = np.zeros(0, np.int64), np.zeros((0, sides))  # the last word so far, whose contexts may go on
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, lists = batch.column(0).to_numpy(), batch.column(1)
            bounds = run_bounds(keys)
            words = keys[bounds[:-1]]
            items = lists.flatten().to_numpy()
            word = np.repeat(np.repeat(np.arange(len(words)), np.diff(bounds)), lists.value_lengths().to_numpy())
            found = np.bincount(word * sides + items % sides, items // sides, len(words) * sides).reshape(-1, sides)
            if len(last) and last[0] == words[0]:
                found[0] += held[0]
            elif len(last):
                yield assigned(last, held)
            yield assigned(words[:-1], found[:-1])
            last, held = words[-1:], found[-1:]
        yield assigned(last, held)

    dealt = _contexts(texts, start, classes).repartition("word").sortWithinPartitions("word")
    return stored(dealt.mapInArrow(assign, "word long, n long, class int"), "classes")


def class_gains(transitions: np.ndarray, plain: np.ndarray) -> np.ndarray:
    """log10 of what the class before does to the plain probability of a word, by both classes.

    ``plain`` is the share of each class by word frequencies. The last row and column, of words without a class, are 0.
    """
    chance = (transitions + SMOOTHING * plain) / (transitions.sum(axis=1, keepdims=True) + SMOOTHING)
    found = np.zeros((CLASSES + 1, CLASSES + 1))
    found[:-1, :-1] = np.log10(CLASS_SHARE * chance / np.maximum(plain, 1e-300) + 1 - CLASS_SHARE)
    return found


def _pairs(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Each token with the one before it if a worker lacks either, and counts of all other pairs of classes.

    The counts are of learning texts only and have ``times``. A word that workers
    hold has its class; its hash is replaced by a running number, as the join with
    the vocabulary needn't find it and would gather frequent words in one task.
    """
    names = ["id", "same", "learns", "before", "word", "before_class", "class", "times"]
    kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + 1) ** 2, np.int64)
        for batch in batches:
            for first, last, words in chunks(batch.column("text")):
                text, hashes, _ = _places(words)
                at, held = lexicon.look_up(hashes)
                own = np.where(held, lexicon.groups[at], NOT_HELD)
                before, both = np.roll(own, 1), held & np.roll(held, 1)
                learns = batch.column("learns")[first:last].to_numpy(zero_copy_only=False)
                counted = both & learns[text]
                total += np.bincount(before[counted] % (CLASSES + 1) * (CLASSES + 1) + own[counted] % (CLASSES + 1), minlength=len(total))
                rest = np.flatnonzero(~both)
                spread = np.where(held, np.arange(len(hashes), dtype=np.uint64), hashes)
                taken = pa.array(first + text[rest])
                columns = [batch.column("id").take(taken), batch.column("same").take(taken), learns[text[rest]]]
                columns += [np.roll(spread, 1)[rest].view(np.int64), spread[rest].view(np.int64), before[rest], own[rest]]
                columns.append(pa.nulls(len(rest), pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names
                )
        seen = np.flatnonzero(total)
        empty = [pa.nulls(len(seen), t) for t in kinds[:5]]
        classes = [pa.array(c, pa.int32()) for c in np.divmod(seen, CLASSES + 1)]
        yield pa.RecordBatch.from_arrays([*empty, *classes, pa.array(total[seen])], names=names)

    schema = "id long, same long, learns boolean, before long, word long, before_class int, class int, times long"
    return rows.mapInArrow(pair, schema)


def log_probabilities(documents: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text, learning from those where ``learns`` holds.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    the learning texts have), ``train_tokens``, ``base_score`` (by word
    frequencies with half a count added) and ``score`` (by the class model).
    A word that the learning texts lack counts as one unknown word in both, and
    tells nothing about the word after it. Null texts count as empty. Every row
    has its own result, also where ids are null or repeated; other columns are
    ignored, and an empty table gives an empty result. If nothing is there to
    learn from, all words are unknown and both scores are equal.
    """
    text = F.col(text_col).cast("string").alias("text")
    learns = F.coalesce(learns, F.lit(False)).alias("learns")
    vocabulary = word_classes(documents.where(learns).select(text))
    sums = vocabulary.groupBy("class").agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    total, n_words = sum(r.n for r in sums), sum(r.words for r in sums)
    divisor = total + 0.5 * (n_words + 1)
    plain = np.zeros(CLASSES)
    plain[[r["class"] for r in sums]] = [(r.n + 0.5 * r.words) / (total + 0.5 * n_words) for r in sums]

    top = _most_frequent(vocabulary, HELD_WORDS)
    if top.num_rows:
        lexicon = Lexicon.of(*(top.column(c).to_numpy().view(t) for c, t in (("word", np.uint64), ("n", np.int64), ("class", np.int32))))
    else:
        lexicon = Lexicon(np.array([END]), np.zeros(1, np.int64), np.array([CLASSES], np.int32))

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("same"), learns, text)
    with noted_tables() as folders:
        pairs = stored(_pairs(rows, lexicon), "pairs")
    own = vocabulary.select("word", "n", F.col("class").alias("joined_class"))
    former = vocabulary.select(F.col("word").alias("before"), F.col("class").alias("joined_before"))
    looked_up = pairs.where("times is null").join(own, "word", "left").join(former, "before", "left")
    class_of = lambda held, joined: F.when(F.col(held) == NOT_HELD, F.coalesce(joined, F.lit(CLASSES))).otherwise(F.col(held))
    rare = looked_up.select(
        "id",
        "same",
        "learns",
        (F.col("class") == NOT_HELD).alias("rare"),
        "n",
        class_of("before_class", "joined_before").alias("before_class"),
        class_of("class", "joined_class").alias("class"),
    )
    rare = stored(rare, "rare_pairs")

    counted = pairs.where("times is not null").select("before_class", "class", "times")
    counted = counted.union(rare.where("learns").select("before_class", "class", F.lit(1).cast("long")))
    transitions = np.zeros((CLASSES + 1, CLASSES + 1))
    for r in counted.groupBy("before_class", "class").agg(F.sum("times").alias("times")).collect():
        transitions[r.before_class, r["class"]] = r.times
    remove_tables(documents.sparkSession, folders)
    gains = class_gains(transitions[:-1, :-1], plain)
    logs = np.log10((lexicon.counts + 0.5) / divisor)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the words of each text that workers hold."""
        for batch in batches:
            for first, last, words in chunks(batch.column("text")):
                text, hashes, _ = _places(words)
                at, held = lexicon.look_up(hashes)
                group, both = lexicon.groups[at], held & np.roll(held, 1)
                add = lambda which, weights=None, text=text, n=last - first: np.bincount(
                    text[which], None if weights is None else weights[which], n
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id")[first:last],
                        batch.column("same")[first:last],
                        pa.array(np.ones(last - first, np.int64)),
                        pa.array(add(held)),
                        pa.array(add(held & (lexicon.counts[at] > 0))),
                        pa.array(add(held, logs[at]).astype(float)),
                        pa.array(add(both, gains[np.roll(group, 1), group]).astype(float)),
                    ],
                    names=["id", "same", "copies", "tokens", "known", "base", "gain"],
                )

    held = rows.select("id", "same", "text").mapInArrow(
        score, "id long, same long, copies long, tokens long, known long, base double, gain double"
    )
    table = [(i, j, float(gains[i, j])) for i in range(CLASSES + 1) for j in range(CLASSES + 1)]
    by_classes = documents.sparkSession.createDataFrame(table, "before_class int, class int, gain double")
    is_rare = F.col("rare").cast("long")
    others = rare.join(F.broadcast(by_classes), ["before_class", "class"]).select(
        "id",
        "same",
        F.lit(0).cast("long").alias("copies"),
        is_rare.alias("tokens"),
        (is_rare * F.col("n").isNotNull().cast("long")).alias("known"),
        (is_rare * F.log10((F.coalesce("n", F.lit(0)) + 0.5) / divisor)).alias("base"),
        "gain",
    )
    # Rows of one id and text are added up together, then told apart again.
    sums = held.union(others).groupBy("id", "same").agg(
        *(F.sum(c).alias(c) for c in ("copies", "tokens", "known", "base", "gain"))
    )
    each = sums.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return each.select(
        F.col("id").alias(id_col),
        F.expr("tokens div copies").alias("n_tokens"),
        F.expr("known div copies").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("copies")).alias("base_score"),
        ((F.col("base") + F.col("gain")) / F.col("copies")).alias("score"),
    )
