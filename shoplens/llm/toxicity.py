"""Toxicity of texts by compression distance.

Two zstandard dictionaries are learned: one from ordinary text, and one that
also holds the words and parts of words that set toxic text apart.  A window of
text that the second compresses to fewer bytes than the first shares that
wording.  The largest differences over all windows of a text are added up and
turned into a probability by a monotone calibration.

Tasks count the wording of the training texts and score them for calibration;
the driver sees only the wording that may enter a dictionary, and histograms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import words
from ..workspace import in_small_batches, saved

#: Bound of the training sample: different labelled texts of each class.
TEXTS = 3000
#: Bytes of toxic wording, and sizes of the ordinary one from which training picks.
#: Too little leaves rarer languages out, too much also holds most toxic wording.
TOXIC_BYTES, ORDINARY_BYTES = 2048, (2048, 4096, 6144, 8192)
#: The most telling parts and most frequent words from which dictionaries are filled.
PARTS, FREQUENT_WORDS = 5000, 20_000
#: Characters of a word's beginning or ending, with the space at the word's edge.
SHORTEST, LONGEST = 4, 16
#: Standard deviations by which a part must be more frequent in toxic texts.
TELLING = 6.0
#: Texts in which a part must stand; fewer are chance.
SUPPORT = 3
#: zstandard level; the faster ones below it miss matches by chance.
LEVEL = 6
#: A text's evidence is the sum of its largest differences, this many of them.
LARGEST = 3
#: Evidence from which all texts are judged alike.
MOST = 32
#: Probability from which a text is called toxic.
THRESHOLD = 0.7
#: Words whose windows a worker remembers; beyond that it starts over.
KNOWN_WORDS = 1 << 19


class Model(NamedTuple):
    """Dictionary contents, and the probability for each difference in bytes."""

    ordinary: bytes
    toxic: bytes
    calibration: list[float]


class Differences:
    """Bytes that the toxic dictionary saves on a window of one word.

    The word stands between two stretches of ordinary text.  Both dictionaries
    hold those, so the frame compresses either way and its length moves by
    single bytes; zstandard leaves very short inputs as they are.
    """

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.before, self.after = ordinary[:64], ordinary[64:96]
        self.compressors = []
        for content in (ordinary, toxic + ordinary):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False))

    def __call__(self, word: bytes) -> int:
        window = b"%b %b %b" % (self.before, word, self.after)
        ordinary, toxic = (len(c.compress(window)) for c in self.compressors)
        return max(ordinary - toxic, 0)


class Evidence:
    """Evidence for toxicity in text columns; remembers the windows it has compressed."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.difference = Differences(ordinary, toxic)
        self.known: dict[int, int] = {}

    def __call__(self, column: pa.Array) -> np.ndarray:
        found = [self._sum(column.slice(a, b - a)) for a, b in words.pieces(column)]
        return np.minimum(np.concatenate([np.zeros(0, dtype=np.int64), *found]), MOST)

    def _sum(self, column: pa.Array) -> np.ndarray:
        data, offsets = words.text_bytes(column)
        found = words.words(data, offsets, words.ALPHANUMERIC)
        unique, first, back = np.unique(found.hash, return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        keys = unique.tolist()
        for key, i in zip(keys, first.tolist()):
            if key not in self.known:
                self.known[key] = self.difference(_spelled(data, found, i).encode())
        saved = np.array([self.known[key] for key in keys], dtype=np.int64)[back]
        at = np.flatnonzero(saved)
        at = at[np.lexsort((-saved[at], found.text[at]))]
        text = found.text[at]
        at = at[np.arange(len(at)) - np.searchsorted(text, text) < LARGEST]
        return np.bincount(found.text[at], saved[at], len(column)).astype(np.int64)


@lru_cache(maxsize=len(ORDINARY_BYTES))
def _evidence(ordinary: bytes, toxic: bytes) -> Evidence:
    """One for all tasks of a worker process."""
    return Evidence(ordinary, toxic)


def _spelled(data: np.ndarray, found: words.Words, i: int) -> str:
    return data[found.start[i] : found.end[i]].tobytes().decode("utf-8", "replace").lower()


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of up to TEXTS different texts a class, those with the smallest hashes.

    Of near copies among them, which share their smallest shingle as a rule, one stays.
    """
    hashed = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash"))
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = hashed.join(known, "doc_id").groupBy("toxic", "hash").agg(F.min("doc_id").alias("doc_id"))
    chosen = [texts.where(F.col("toxic") == toxic).orderBy("hash").limit(TEXTS).select("doc_id", "toxic") for toxic in (0, 1)]
    texts = saved(docs.select("text", "doc_id").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "toxic", "doc_id"))

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in words.pieces(batch.column(0)):
                part = batch.slice(a, b - a)
                text, shingle = words.shingles(words.words(*words.text_bytes(part.column(0)), words.ALPHANUMERIC), 5, len(part))
                least = np.full(len(part), np.iinfo(np.uint64).max)
                np.minimum.at(least, text, shingle)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(least.view(np.int64))], ["toxic", "doc_id", "shingle"])

    least = texts.transform(in_small_batches).mapInArrow(smallest, "toxic int, doc_id long, shingle long")
    different = least.groupBy("toxic", "shingle").agg(F.min("doc_id").alias("doc_id"))
    return texts.join(F.broadcast(different.select("toxic", "doc_id")), ["toxic", "doc_id"]).select("text", "toxic")


def _uses(texts: DataFrame) -> DataFrame:
    """``word, toxic, previous`` for the first use of every word in every text."""

    def first_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in words.pieces(batch.column(0)):
                part = batch.slice(a, b - a)
                data, offsets = words.text_bytes(part.column(0))
                found = words.words(data, offsets, words.ALPHANUMERIC)
                _, spelling, word = np.unique(found.hash, return_index=True, return_inverse=True)
                _, at = np.unique(found.text * len(spelling) + word, return_index=True)
                previous = np.where((at > 0) & (found.text[at - 1] == found.text[at]), found.hash[at - 1], np.uint64(0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_spelled(data, found, i) for i in spelling.tolist()], pa.string()).take(pa.array(word[at])),
                     part.column(1).take(pa.array(found.text[at])), pa.array(previous.view(np.int64))],
                    ["word", "toxic", "previous"])

    return texts.transform(in_small_batches).mapInArrow(first_uses, "word string, toxic int, previous long")


def _parts(word: Column) -> Column:
    """The word, its beginnings and its endings, with the spaces at the word's edges."""
    spaced = F.concat(F.lit(" "), word, F.lit(" "))
    sizes = F.filter(F.array(*map(F.lit, range(SHORTEST, LONGEST + 1))), lambda size: size < F.length(word) + 1)
    return F.array_distinct(F.concat(
        F.array(spaced), F.transform(sizes, lambda size: F.substr(spaced, F.lit(1), size)),
        F.transform(sizes, lambda size: F.substr(spaced, -size, size))))


def _telling(vocabulary: DataFrame, n: int, m: int) -> list[str]:
    """Parts of words that set ``n`` toxic texts apart from ``m`` others, the most telling first.

    Evidence for a part is the number of different words that stand before its
    words' first uses in texts: copies of a text count once.  A part that mostly
    stands in words with a more telling one adds nothing and is left out.
    """
    parts = vocabulary.select("*", F.explode(_parts(F.col("word"))).alias("part"))
    share = lambda toxic, size: F.least(F.sum(f"before_{toxic}") / size, F.lit(1.0))
    found = parts.groupBy("part").agg(share(1, n).alias("a"), share(0, m).alias("b"), F.sum("before_1").alias("support"),
                                      F.sum("texts_1").alias("texts"), F.sum("texts_0").alias("others"))
    both = (F.col("a") * n + F.col("b") * m) / (n + m)
    deviation = (F.col("a") - F.col("b")) / F.sqrt(F.greatest(both * (1 - both), F.lit(1e-9)) * (1 / n + 1 / m))
    found = (found.where((F.col("support") >= SUPPORT) & (F.col("texts") * m > 2 * F.col("others") * n))
             .withColumn("deviation", deviation).where(F.col("deviation") >= TELLING))
    rows = found.orderBy(F.desc("deviation"), F.desc(F.length("part")), "part").limit(PARTS).select("part", "texts").collect()
    if not rows:
        return []
    spark = found.sparkSession
    order = spark.createDataFrame([(r.part, i) for i, r in enumerate(rows)], "part string, place int")
    inside = saved(parts.where("texts_1 > 0").join(F.broadcast(order), "part").select("word", "place", F.col("texts_1").alias("uses")))
    kept, before = set(range(len(rows))), None
    while kept != before:  # whether a part stays depends on more telling ones alone, so this settles from the top
        stems = spark.createDataFrame([(i, i) for i in sorted(kept)], "place int, stem int")
        first = F.min("stem").over(Window.partitionBy("word"))
        explained = F.when(first < F.col("place"), F.col("uses")).otherwise(0)
        own = (inside.join(F.broadcast(stems), "place", "left").withColumn("explained", explained).groupBy("place")
               .agg(F.sum("uses").alias("uses"), F.sum("explained").alias("explained")).where("2 * explained <= uses"))
        before, kept = kept, {r.place for r in own.select("place").collect()}
    # the longest form that is as frequent: a longer match saves more bytes
    longest = lambda stem: max((r for r in rows if stem.part in r.part and r.texts >= 0.97 * stem.texts),
                               key=lambda r: (len(r.part), r.texts, r.part)).part
    return list(dict.fromkeys(longest(rows[i]) for i in sorted(kept)))


def _dictionaries(telling: list[str], frequent: list[str]) -> list[tuple[bytes, bytes]]:
    """Ordinary and toxic wording for each of ORDINARY_BYTES.

    The most telling stands last, where matches are cheapest.

    Ordinary words are taken by frequency if they bring three letters in a row
    that the ones before lack, so that every language in the texts has a share.
    """
    room, kept = TOXIC_BYTES, []
    for part in telling:
        if len(part.encode()) <= room:
            room -= len(part.encode())
            kept.append(part)
    toxic = "".join(reversed(kept)).encode()
    ordinary, covered, size = [], set(), 0
    for word in frequent:
        spaced = f" {word} "
        letters = {spaced[i : i + 3] for i in range(len(spaced) - 2)}
        if letters <= covered or any(part in spaced for part in kept):
            continue
        size += len(word.encode()) + 1
        if size > max(ORDINARY_BYTES):
            break
        covered |= letters
        ordinary.append((size, word))
    return [((" " + " ".join(word for size, word in reversed(ordinary) if size <= room) + " ").encode().ljust(96), toxic)
            for room in ORDINARY_BYTES]


def _monotone(found: np.ndarray) -> list[float]:
    """Share of toxic texts per evidence, smoothed and made non-decreasing.

    ``found`` counts the texts by evidence and class.
    """
    pools: list[list[float]] = []
    base = (found[:, 1].sum() + 1) / (found.sum() + 2)
    for ordinary, toxic in found.tolist():
        pools.append([toxic + 0.1 * base, ordinary + toxic + 0.1, 1])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return [hits / n for hits, n, width in pools for _ in range(int(width))]


def _surprise(found: np.ndarray, calibration: list[float]) -> float:
    """How badly the calibrated probabilities foretell the classes."""
    return -sum(n * math.log(max(chance, 1e-9)) for (ordinary, toxic), p in zip(found.tolist(), calibration)
                for n, chance in ((ordinary, 1 - p), (toxic, p)))


def _histograms(texts: DataFrame, dictionaries: list[tuple[bytes, bytes]]) -> np.ndarray:
    """Texts by dictionary pair, evidence and class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for i, pair in enumerate(dictionaries):
                cell, n = np.unique(_evidence(*pair)(batch.column(0)) * 2 + toxic, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(cell), i)), pa.array(cell.astype(np.int64)), pa.array(n.astype(np.int64))], ["pair", "cell", "n"])

    found = np.zeros((len(dictionaries), 2 * (MOST + 1)), dtype=np.int64)
    counts = texts.transform(in_small_batches).mapInArrow(count, "pair long, cell long, n long")
    for pair, cell, n in counts.groupBy("pair", "cell").agg(F.sum("n")).collect():
        found[pair, cell] = n
    return found.reshape(len(dictionaries), MOST + 1, 2)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on the documents that ``labels`` calls ``toxic`` (0 or 1) by ``doc_id``.

    At most TEXTS different texts a class are used, chosen by their hashes, so
    copies don't push others out.  Null texts and labels are left out; without
    any toxic text, every text gets the same low score.

    The same texts calibrate the dictionaries: lengths depend on every byte of
    a dictionary, so figures of another one, from other texts, would not hold.
    """
    texts = saved(_sample(docs, labels))
    sizes = dict(texts.groupBy("toxic").count().collect())
    uses = _uses(texts).groupBy("word", "toxic", "previous").count()
    # a column for each class: texts with the word, and different words before it
    per_class = [column for toxic in (0, 1) for column in (
        F.sum(F.when(F.col("toxic") == toxic, F.col("count")).otherwise(0)).alias(f"texts_{toxic}"),
        F.count(F.when(F.col("toxic") == toxic, 1)).alias(f"before_{toxic}"))]
    vocabulary = saved(uses.groupBy("word").agg(*per_class))
    telling = _telling(vocabulary, max(sizes.get(1, 0), 1), max(sizes.get(0, 0), 1))
    frequent = vocabulary.where("texts_0 > 0").orderBy(F.desc("texts_0"), "word").limit(FREQUENT_WORDS).select("word").collect()
    dictionaries = _dictionaries(telling, [r.word for r in frequent])
    found = _histograms(texts, dictionaries)
    models = [Model(*pair, _monotone(counts)) for pair, counts in zip(dictionaries, found)]
    return min(zip(models, found), key=lambda m: _surprise(m[1], m[0].calibration))[0]


def _scores(model: Model, column: pa.Array) -> np.ndarray:
    return np.array(model.calibration)[_evidence(model.ordinary, model.toxic)(column)]


def score_toxicity(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``, from ``text`` alone.

    ``score`` is the calibrated probability that the text is toxic and
    ``predicted`` is 1 from ``threshold`` on.  Null, empty and wordless texts
    get the score of a text without toxic wording.  Repeated rows give repeated
    results; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(model, batch.column(1)))], ["doc_id", "score"])

    ids = F.col("doc_id").cast("long").alias("doc_id")
    return (docs.select(ids, "text").transform(in_small_batches).mapInArrow(score, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def without_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose score stays below ``threshold``, with all columns.

    Null and empty texts stay, as they hold no toxic wording.
    """
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column(at)) < threshold))

    return docs.transform(in_small_batches).mapInArrow(keep, docs.schema)
