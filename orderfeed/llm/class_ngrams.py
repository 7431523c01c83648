"""A class-based bigram model of a corpus: word classes by exchange clustering, smoothed counts, perplexity."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderfeed.llm.common import BATCH_BYTES, stored
from orderfeed.llm.exchange import exchange, information, nearest_class
from orderfeed.llm.words import bytes_of, runs, spans

#: The most frequent words, whose classes are learned together. Their numbers fit in two bytes.
FREQUENT = 1 << 15
#: Of all others, at most so many are sent to every task with count and class; the rest are only in a table.
COMMON = 1 << 20
SEEDS, CLASSES = 500, 32
#: Class of words without training text, and a mark for words whose class is looked up in the table.
UNSEEN, ELSEWHERE = CLASSES, CLASSES + 1
#: Words choose their classes anew until that adds less than this share to what classes tell about their neighbours.
LEAST_GAIN = 0.01
END = b""
SMOOTHING = 0.1
BLOCKS = 256


#: What each byte of a text is written as: A-Z in lower case, white space as a space.
WRITTEN = np.array([b + 32 if 65 <= b < 91 else 32 if 9 <= b < 14 else b for b in range(256)], np.uint8)
#: Marks the end of a text among its words; no word holds it, as it is white space.
MARK = b"\n"


@dataclass
class Tokens:
    """Words between ASCII white space with A-Z lower-cased, and an end after those of each text.

    ``codes`` has the place of each token in ``words``, ``sizes`` the number of tokens of
    each text.
    """

    codes: np.ndarray
    words: pa.LargeBinaryArray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.LargeBinaryArray) -> Tokens:
        value = lambda v: pa.scalar(v, texts.type)
        data, at = bytes_of(pc.binary_join_element_wise(texts, value(b""), value(b"   ")))
        data = WRITTEN[data]
        data[at[1:] - 2] = MARK[0]
        word = data != 32
        kept = word | np.append(False, word[:-1])  # one space after each word
        data, in_word = data[kept], word[kept]
        coded = spans(data, np.append(0, np.flatnonzero(~in_word)[:-1] + 1)[: int((~in_word).sum())]).dictionary_encode()
        words = pc.binary_slice(coded.dictionary, 0, -1)
        codes = coded.indices.to_numpy().astype(np.int64)
        ends = np.flatnonzero(codes == pc.index(words, value(MARK)).as_py())
        return cls(codes, pc.if_else(pc.equal(words, value(MARK)), value(END), words), np.diff(ends, prepend=-1))

    def taken(self, places: np.ndarray) -> pa.Array:
        """The words at some places among all tokens."""
        return self.words.take(pa.array(self.codes[places])).cast(pa.binary())

    def ids(self, places: np.ndarray) -> np.ndarray:
        """What ``word_id`` gives for the words at some places; each different word is hashed once."""
        codes, at = np.unique(self.codes[places], return_inverse=True)
        words = self.words.take(pa.array(codes)).to_pylist()
        return np.fromiter((xxh64_intdigest(word, 42) for word in words), np.uint64, len(words)).view(np.int64)[at]


@dataclass
class Vocabulary:
    """Numbers of the frequent words: the end, then by descending count. All other words have the next number."""

    index: dict[bytes, int]

    def numbers(self, tokens: Tokens) -> np.ndarray:
        known = pc.index_in(tokens.words, value_set=pa.array(list(self.index), pa.large_binary()))
        return known.fill_null(len(self.index)).to_numpy().astype(np.int64)[tokens.codes]


@dataclass
class CommonWords:
    """Ids in ascending order, counts and classes of the most frequent words that have no number."""

    ids: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    @classmethod
    def of(cls, rare: DataFrame) -> CommonWords:
        """Those of the table ``rare``, from some frequency on, that are at most COMMON."""
        level = F.floor(8 * F.log2("n"))
        held, least = 0, None
        for row in sorted(rare.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect(), reverse=True):
            held += row["words"]
            if held > COMMON:
                break
            least = row["level"]
        found = rare.where(level >= F.lit(least)).select("word", "n", F.col("class").cast("byte")).toArrow().sort_by("word")
        return cls(*(column.to_numpy() for column in found.columns))

    def places(self, ids: np.ndarray) -> np.ndarray:
        """The place of each id among these words; -1 for all others."""
        if not len(self.ids):
            return np.full(len(ids), -1)
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return np.where(self.ids[at] == ids, at, -1)


def before(now: np.ndarray) -> np.ndarray:
    """Number of the token before each, in whole texts one after another; a text starts after an end."""
    return np.concatenate([now[-1:], now[:-1]])


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """How often each token occurs in all texts; a task adds up what it reads before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in runs(batches, "text"):
            tokens = Tokens.of(texts)
            yield pa.RecordBatch.from_arrays([tokens.words.cast(pa.binary()), pa.array(np.bincount(tokens.codes))], ["word", "n"])

    rows = docs.select(F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_id(word: str) -> Column:
    """64 bits that stand for a word; null for null."""
    return F.when(F.col(word).isNotNull(), F.xxhash64(word))


def numbered_tokens(docs: DataFrame, text: str, vocabulary: Vocabulary) -> DataFrame:
    """Tokens of all texts, a run of whole texts in a row: two-byte ``numbers``, and ids of the ``rare`` words among them."""
    send = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in runs(batches, "text", BATCH_BYTES):
            tokens = Tokens.of(texts)
            now = send.value.numbers(tokens)
            rare = tokens.taken(np.flatnonzero(now == len(send.value.index)))
            yield pa.RecordBatch.from_arrays([pa.array([now.astype("<u2").tobytes()], pa.binary()),
                                              pa.ListArray.from_arrays(pa.array([0, len(rare)], pa.int32()), rare)], ["numbers", "words"])

    coded = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(number, "numbers binary, words array<binary>")
    return coded.select("numbers", F.transform("words", lambda word: F.xxhash64(word)).alias("rare"))


def _summed(rows: DataFrame, shape: tuple[int, ...], cells: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """How often each cell of an array of fixed size occurs; ``cells`` gives those of a batch.

    A task counts what it reads; the counts are added up in blocks.
    """
    size = int(np.prod(shape))
    width = -(-size // BLOCKS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BLOCKS * width, np.int64)
        for batch in batches:
            for found in cells(batch):
                np.add.at(seen, found, 1)
        yield from blocks({i: part for i, part in enumerate(seen.reshape(BLOCKS, width)) if part.any()})

    def blocks(held: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays(
            [pa.array(held.keys(), pa.int32()), pa.array([part.tobytes() for part in held.values()], pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                held[block] = held.get(block, 0) + np.frombuffer(counts.as_py(), np.int64)
        yield from blocks(held)

    schema, out = "block int, counts binary", np.zeros((BLOCKS, width), np.int64)
    for row in rows.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        out[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return out.ravel()[:size].reshape(shape)


def _runs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for run in batch.column("numbers"):
        yield np.frombuffer(run.as_py(), "<u2").astype(np.int64)


def rare_words(coded: DataFrame, classes: np.ndarray, joint: np.ndarray) -> DataFrame:
    """A row for each training word that is not frequent: its id, count ``n`` and ``class``, and where it stands.

    ``places`` counts the pairs of classes before and after it; words that are not
    frequent either are one class there. A word takes the class that fits these best.
    """
    frequent, wide = len(classes) - 1, CLASSES + 1
    send = coded.sparkSession.sparkContext.broadcast((classes, joint))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = send.value[0]
        for batch in batches:
            for now, rare in zip(_runs(batch), batch.column("rare")):
                at = np.flatnonzero(now == frequent)  # an end is frequent and comes last
                place = of[now[at - 1]] * wide + of[now[at + 1]]
                yield pa.RecordBatch.from_arrays([rare.values, pa.array(place, pa.int32())], ["word", "place"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("places")
            row, each = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten()
            place, n = each.field("place").to_numpy(), each.field("n").to_numpy()
            near = lambda side: np.bincount(row * wide + side, n, batch.num_rows * wide).reshape(-1, wide)
            chosen = nearest_class(near(place % wide), near(place // wide), send.value[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, pa.int32())], [*batch.schema.names, "class"])

    # dealt by word, both counts need no further shuffle; no word here is frequent enough to fill a task
    places = coded.mapInArrow(occurrences, "word long, place int").repartition("word").groupBy("word", "place").agg(F.count("*").alias("n"))
    # a word has at most as many places as there are pairs of classes
    words = places.groupBy("word").agg(F.sum("n").alias("n"), F.collect_list(F.struct("place", "n")).alias("places"))
    return words.mapInArrow(choose, "word long, n long, places array<struct<place: int, n: long>>, class int")


def _rare_pairs(batch: pa.RecordBatch, frequent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of the first and of the second word wherever two that are not frequent follow each other."""
    for now, rare in zip(_runs(batch), batch.column("rare")):
        at, ids = np.flatnonzero(now == frequent), rare.values.to_numpy(zero_copy_only=False)
        first = np.flatnonzero(np.diff(at) == 1)
        yield ids[first], ids[first + 1]


def rare_follow(coded: DataFrame, frequent: int, rare: DataFrame, common: CommonWords) -> np.ndarray:
    """How often a class follows another where both words are not frequent.

    Pairs of common words are counted where they are read; only the others are joined with their classes.
    """
    send = coded.sparkSession.sparkContext.broadcast(common)

    def counted(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for left, right in _rare_pairs(batch, frequent):
            a, b = send.value.places(left), send.value.places(right)
            both = (a >= 0) & (b >= 0)
            yield send.value.classes[a[both]].astype(np.int64) * CLASSES + send.value.classes[b[both]]

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in _rare_pairs(batch, frequent):
                left_out = (send.value.places(left) < 0) | (send.value.places(right) < 0)
                yield pa.RecordBatch.from_arrays([pa.array(left[left_out]), pa.array(right[left_out])], ["left", "right"])

    follow = _summed(coded, (CLASSES, CLASSES), counted)
    of = lambda side: rare.select(F.col("word").alias(side), F.col("class").alias(f"{side}_class"))
    pairs = coded.mapInArrow(others, "left long, right long").join(of("left"), "left").join(of("right"), "right")
    for row in pairs.groupBy("left_class", "right_class").count().collect():
        follow[row["left_class"], row["right_class"]] += row["count"]
    return follow


def learn_classes(coded: DataFrame, frequent: int) -> tuple[np.ndarray, DataFrame, CommonWords, np.ndarray]:
    """Classes of the frequent words, a table with those of all others, the common ones of these, and how often a class follows another.

    The SEEDS most frequent words are clustered by exchange. Then the frequent words
    choose the class that fits their neighbours best, in rounds, and at last all others.
    """
    seeds, wide = min(SEEDS, frequent), CLASSES + 1

    def seed_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for now in _runs(batch):
            yield np.minimum(before(now), seeds) * (seeds + 1) + np.minimum(now, seeds)

    of_seed = exchange(_summed(coded.select("numbers"), (seeds + 1, seeds + 1), seed_pairs).astype(float), CLASSES)
    classes = np.full(frequent + 1, CLASSES)  # all words without a class are one
    classes[:seeds] = of_seed[:-1]
    best, settled = 0.0, None
    for turn in count():
        def neighbours(batch: pa.RecordBatch, of: np.ndarray = classes) -> Iterator[np.ndarray]:
            for now in _runs(batch):
                last = before(now)
                yield 2 * last * wide + of[now]
                yield (2 * now + 1) * wide + of[last]

        context = _summed(coded.select("numbers"), (frequent + 1, 2, wide), neighbours)
        joint = np.eye(wide, dtype=np.int64)[classes].T @ context[:, 0]
        told = information(joint)
        # at first only the seeds have classes, so there is nothing to compare with before the third turn
        if turn > 1 and told <= best + LEAST_GAIN * abs(best):
            classes, joint = (classes, joint) if told > best else settled
            break
        best, settled = told, (classes, joint)
        classes = np.append(nearest_class(context[:-1, 0], context[:-1, 1], joint), CLASSES)

    rare = stored(rare_words(coded, classes, joint), "rare-words")
    between = joint[:CLASSES, :CLASSES].copy()
    for row in rare.select("class", F.inline("places")).groupBy("class", "place").agg(F.sum("n").alias("n")).collect():
        left, right = divmod(row["place"], wide)
        if left < CLASSES:
            between[left, row["class"]] += row["n"]
        if right < CLASSES:
            between[row["class"], right] += row["n"]
    common = CommonWords.of(rare)
    return np.append(classes[:-1], ELSEWHERE), rare, common, between + rare_follow(coded, frequent, rare, common)


@dataclass
class ClassModel:
    """Parameters of the model; all arrays have a fixed size."""

    vocabulary: Vocabulary
    common: CommonWords
    counts: np.ndarray
    classes: np.ndarray
    follow: np.ndarray
    sizes: np.ndarray
    tokens: int
    distinct: int


def fit(docs: DataFrame, text: str) -> tuple[ClassModel, DataFrame]:
    """Fit the model to all texts of ``docs``; the table has id, count and class of each word that is not frequent."""
    counts = stored(word_counts(docs, text), "word-counts")
    total, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    top = counts.orderBy(F.length("word") > 0, F.desc("n"), "word").limit(FREQUENT).collect()
    found = {bytes(r["word"]): r["n"] for r in top} or {END: 0}
    vocabulary = Vocabulary({word: i for i, word in enumerate(found)})
    coded = stored(numbered_tokens(docs, text, vocabulary), "token-numbers")
    classes, rare, common, between = learn_classes(coded, len(found))
    frequent, sizes = np.array(list(found.values()), float), between.sum(0)
    share = (sizes + SMOOTHING) / (sizes + SMOOTHING).sum()
    follow = (between + CLASSES * share) / (between.sum(1, keepdims=True) + CLASSES)
    # a word without training text is as likely as in the unigram model, after any class
    unseen = SMOOTHING / ((total or 0) + SMOOTHING * (distinct + 1))
    follow = np.column_stack([np.vstack([follow, share]) * (1 - unseen), np.full(CLASSES + 1, unseen)])
    classes = np.append(np.where(frequent > 0, classes[:-1], UNSEEN), ELSEWHERE)
    model = ClassModel(vocabulary, common, frequent, classes, np.log10(np.maximum(follow, 1e-300)), np.append(sizes, 0), total or 0, distinct)
    return model, rare.select("word", F.col("n").alias("seen"), "class")


def _scored(docs: DataFrame, model: ClassModel) -> DataFrame:
    """For each text a row with what its frequent and common words give, and a row for each other word in it.

    The latter has the classes of the words before and after, and the id of the word
    after if that is neither frequent nor common.
    """
    send = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: ClassModel = send.value
        frequent = len(m.counts)
        share = lambda n: np.log10((n + SMOOTHING) / (m.tokens + SMOOTHING * (m.distinct + 1)))
        in_class = lambda n, of: np.log10(np.where(n > 0, n / np.maximum(m.sizes[of], 1), 1))
        base, emit = np.append(share(m.counts), 0), np.append(in_class(m.counts, m.classes[:-1]), 0)
        known, follow = np.append(m.counts > 0, False).astype(np.int64), np.pad(m.follow, (0, 1))
        for batch, texts in runs(batches, "text", BATCH_BYTES):
            words = Tokens.of(texts)
            sizes, data, at = words.sizes, *bytes_of(texts)
            now, starts, row = m.vocabulary.numbers(words), np.cumsum(sizes) - sizes, np.arange(len(texts))
            of_class, bases, emits, knowns = m.classes[now], base[now], emit[now], known[now]
            rare = np.flatnonzero(now == frequent)
            place = m.common.places(words.ids(rare))
            common, place, rare = rare[place >= 0], place[place >= 0], rare[place < 0]
            n, of_class[common], knowns[common] = m.common.counts[place], m.common.classes[place], 1
            bases[common], emits[common] = share(n), in_class(n, of_class[common])
            of, none = np.append(row, np.repeat(row, sizes)[rare]), pa.nulls(len(texts), pa.binary())
            sums = lambda values: np.append(np.add.reduceat(values, starts), np.zeros(len(rare), values.dtype))
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(of)),
                pa.array(np.array([crc32(data[a:b]) for a, b in zip(at, at[1:])], np.int64)[of]),
                pa.concat_arrays([none, words.taken(rare)]),
                pa.concat_arrays([none, pc.if_else(pa.array(of_class[rare + 1] == ELSEWHERE), words.taken(rare + 1), None)]),
                pa.array(np.append(row * 0, of_class[rare - 1]), pa.int32()),
                pa.array(np.append(row * 0, of_class[rare + 1]), pa.int32()),
                pa.array(np.append(sizes, np.zeros(len(rare), int))),
                pa.array(sums(knowns)),
                pa.array(sums(bases)),
                pa.array(sums(follow[before(of_class), of_class] + emits)),
            ], ["key", "mark", "word", "next", "left", "right", "n", "known", "base", "score"])

    key = docs.schema["key"].dataType.simpleString()
    rows = docs.mapInArrow(
        score, f"key {key}, mark long, word binary, next binary, left int, right int, n long, known long, base double, score double")
    return rows.withColumns({"word": word_id("word"), "next": word_id("next")})


def _lookup(values: np.ndarray, place: Column) -> Column:
    """The value at a place, counted from 0, of a small array."""
    return F.element_at(F.expr(f"array({', '.join(f'{v!r}D' for v in values.ravel().tolist())})"), place + 1)


def score_documents(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under a class bigram model of the texts in ``training``.

    Returns ``key``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (a smoothed unigram model) and ``score``; the
    perplexity is 10 ** (-score / n_tokens). A null or empty text has only its end.
    Rows repeated in key and text give one row. Without training texts every token
    is unseen.

    Frequent and common words are scored where the text is read. Each other word is
    joined with its count and class.
    """
    model, others = fit(training, text)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    scored = stored(_scored(rows, model), "scored")
    wide = ELSEWHERE + 1
    follow = np.pad(model.follow, (0, 1))  # a pair with a word that is neither frequent nor common is looked up below
    first = others.select(F.col("word").alias("of_word"), "seen", F.col("class").alias("found"))
    second = others.select(F.col("word").alias("of_next"), F.col("class").alias("next_found"))
    seen, own, after = F.coalesce("seen", F.lit(0)), F.coalesce("found", F.lit(UNSEEN)), F.coalesce("next_found", F.lit(UNSEEN))
    whole = model.tokens + SMOOTHING * (model.distinct + 1)
    rare = scored.where("word is not null").join(first, F.col("word") == F.col("of_word"), "left")
    emitted = F.when(seen > 0, F.log10(seen / _lookup(np.maximum(model.sizes, 1), own))).otherwise(0.0)
    none = F.lit(0)
    parts = rare.select(
        "key", "mark", none.alias("rows"), none.alias("n"), (seen > 0).cast("int").alias("known"), F.log10((seen + SMOOTHING) / whole).alias("base"),
        (emitted + _lookup(follow, F.col("left") * wide + own) + _lookup(follow, own * wide + F.col("right"))).alias("score"),
    ).unionByName(
        scored.where("next is not null").join(first, F.col("word") == F.col("of_word"), "left")
        .join(second, F.col("next") == F.col("of_next"), "left")
        .select("key", "mark", none.alias("rows"), none.alias("n"), none.alias("known"), F.lit(0.0).alias("base"),
                _lookup(follow, own * wide + after).alias("score"))
    ).unionByName(scored.where("word is null").select("key", "mark", F.lit(1).alias("rows"), "n", "known", "base", "score"))
    # a repeated row has added its share as often as it occurs
    once = lambda c: F.sum(c) / F.sum("rows")
    return parts.groupBy("key", "mark").agg(
        once("n").cast("long").alias("n_tokens"), once("known").cast("long").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), once("base").alias("base_score"), once("score").alias("score"),
    ).drop("mark").withColumnRenamed("key", key)
