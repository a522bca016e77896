"""Word-level language labels in code-switched text by a linear-chain CRF.

Each word gets a score per language from its affixes, its character n-grams
and its place in the languages' lexicons; learned transitions say how likely
the language changes from one word to the next.  Forward-backward over the
whole text gives the probability of each language at each word.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import words
from ..workspace import in_small_batches, saved

#: Bounds of the training sample: passages a language, passages a text, words a passage.
PASSAGES, PER_TEXT, LENGTH = 800, 4, 32
FEATURES = 1 << 16
#: The chosen texts' hashes are broadcast up to this number of rows.
BROADCAST_ROWS = 100_000
LEXICON = 1000
#: Words whose scores a task remembers; beyond that it starts over.
KNOWN_WORDS = 1 << 19

#: Letters of a word; longer runs, as in scripts without spaces, make several words.
LONGEST = 64
#: A word once every other sign is a space.
_WORD = re.compile("[^ ]{1,%d}" % LONGEST)
#: Runs of letters, once signs beyond ASCII are gone; the bytes left there are letters.
_LETTERS = words.alphabet(bytes(i for i in range(128) if not chr(i).isalpha()), fold_case=False)


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: frozenset[bytes]


def features(word: bytes, lexicon: frozenset[bytes]) -> list[int]:
    """Slots of the features of a lower-case word in UTF-8.

    Affixes of up to three bytes hold the marks ^ and $ of the word's ends,
    so they differ from the same bytes inside a word.
    """
    marked = b"^%b$" % word
    crc = zlib.crc32
    found = [crc(marked[i : i + 3]) % FEATURES for i in range(len(marked) - 2)]
    found += [crc(marked[i : i + 2]) % FEATURES for i in range(len(marked) - 1)]
    found += [crc(marked[:5]) % FEATURES, crc(marked[-5:]) % FEATURES, crc(marked[:4]) % FEATURES, crc(marked[-4:]) % FEATURES]
    if word in lexicon:
        found.append(crc(word, 1) % FEATURES)
    return found


def forward_backward(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray):
    """Probability of each language at each word, and the expected transitions.

    ``scores`` is (texts, words, languages), padded on the right; padding is
    outside every sum.  Each step is rescaled, so texts can be of any length.
    """
    n, steps, states = scores.shape
    # word by word, so that each step works on one block of memory
    emission = np.exp(scores - scores.max(axis=2, keepdims=True)).transpose(1, 0, 2).copy()
    move, ones = np.exp(transitions), np.ones(states)
    ahead, back, scale = np.empty_like(emission), np.ones_like(emission), np.ones((steps, n, 1))
    for t in range(steps):
        now = emission[t] * (ahead[t - 1] @ move) if t else emission[0]
        scale[t, :, 0] = now @ ones
        np.divide(now, scale[t], out=ahead[t])
    emission /= scale
    inside = np.arange(1, steps)[:, None] < lengths
    for t in range(steps - 2, -1, -1):
        step = (emission[t + 1] * back[t + 1]) @ move.T
        back[t] = step if inside[t].all() else np.where(inside[t][:, None], step, 1)
    after = (emission[1:] * back[1:] * inside[:, :, None]).reshape(-1, states)
    return (ahead * back).transpose(1, 0, 2), move * (ahead[:-1].reshape(-1, states).T @ after)


def train(passages: list[tuple[str, str]], rounds: int = 40, penalty: float = 1e-3) -> Model:
    """Fit the CRF to ``(language, passage)`` pairs by gradient ascent on their likelihood.

    A fourth of the passages trade their ends in pairs first, so that the
    transitions also learn what a change of language inside a text looks like.
    """
    languages = sorted({lang for lang, _ in passages})
    split = [(languages.index(lang), text.lower().encode().split()) for lang, text in passages]
    split = [([lang] * len(line), line) for lang, line in split if line]
    if not split:
        return Model([], np.zeros((FEATURES, 0)), np.zeros((0, 0)), frozenset())
    seen = [Counter() for _ in languages]
    for langs, line in split:
        seen[langs[0]].update(line)
    lexicon = frozenset(w for c in seen for w, n in sorted(c.items(), key=lambda x: (-x[1], x[0]))[:LEXICON] if n > 1)
    size, states = len(split), len(languages)
    traders = np.random.default_rng(0).permutation(size)[: size // 8 * 2].reshape(-1, 2).tolist()
    for i, j in traders:
        (a, one), (b, other) = split[i], split[j]
        m, n = len(one) // 2, len(other) // 2
        split[i], split[j] = (a[:m] + b[n:], one[:m] + other[n:]), (b[:n] + a[m:], other[:n] + one[m:])
    lengths = np.array([len(line) for _, line in split])
    steps = int(lengths.max(initial=1))
    labels = np.full((size, steps), -1)
    for i, (langs, _) in enumerate(split):
        labels[i, : len(langs)] = langs
    place, slot = [], []
    for i, (_, line) in enumerate(split):
        for t, word in enumerate(line):
            found = features(word, lexicon)
            slot += found
            place += [i * steps + t] * len(found)
    place, slot = np.array(place, dtype=np.int64), np.array(slot, dtype=np.int64)
    weights, transitions = np.zeros((FEATURES, states)), np.zeros((states, states))
    inside = np.arange(steps) < lengths[:, None]
    truth = np.arange(states) == labels[:, :, None]
    moves = np.einsum("itk,itl->kl", truth[:, :-1].astype(float), truth[:, 1:].astype(float))
    squares = [np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)]
    for _ in range(rounds):
        scores = np.stack([np.bincount(place, weights[slot, k], size * steps) for k in range(states)], 1)
        scores = scores.reshape(size, steps, states)
        likely, expected = forward_backward(scores, transitions, lengths)
        wrong = ((truth - likely) * inside[:, :, None]).reshape(-1, states)
        up = np.stack([np.bincount(slot, wrong[place, k], FEATURES) for k in range(states)], 1)
        for held, square, change in ((weights, squares[0], up), (transitions, squares[1], moves - expected)):
            change = change / lengths.sum() - penalty / 10 * held
            square += change**2
            held += 0.5 * change / np.sqrt(square)
    return Model(languages, weights, transitions, lexicon)


def _words(column: pa.Array) -> tuple[np.ndarray, words.Words]:
    """Bytes of the letters of ``column``, and its words."""
    column = pc.replace_substring_regex(column, r"\P{L}+", " ")
    data, offsets = words.text_bytes(column)
    found = words.words(data, offsets, _LETTERS)
    if (found.end - found.start).max(initial=0) > LONGEST:
        column = pc.replace_substring_regex(column, r"(\p{L}{%d})" % LONGEST, r"\1 ")
        data, offsets = words.text_bytes(column)
        found = words.words(data, offsets, _LETTERS)
    return data, found


class Labeller:
    """Language probabilities of texts; remembers the scores of words."""

    def __init__(self, model: Model):
        self.model = model
        self.known: dict[int, int] = {}
        self.scores = np.zeros((1024, len(model.languages)))

    def word_scores(self, data: np.ndarray, found: words.Words) -> np.ndarray:
        unique, first, back = np.unique(found.hash, return_index=True, return_inverse=True)
        keys = unique.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = range(len(keys))
        while len(self.known) + len(new) > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        slots, first_slot = [], []
        for i in new:
            a, b = found.start[first[i]], found.end[first[i]]
            word = data[a:b].tobytes().decode("utf-8", "replace").lower().encode()
            self.known[keys[i]] = len(self.known)
            first_slot.append(len(slots))
            slots += features(word, self.model.lexicon)
        if slots:
            end = len(self.known)
            self.scores[end - len(first_slot) : end] = np.add.reduceat(self.model.weights[slots], first_slot)
        return self.scores[[self.known[key] for key in keys]][back]

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean probability of each language over a text's words, and its number of words."""
        likely, n = self.by_word(column)
        mean = np.zeros((len(column), likely.shape[1]))
        if len(likely):
            some, first = n > 0, np.cumsum(n) - n
            mean[some] = np.add.reduceat(likely, first[some]) / n[some][:, None]
        return mean, n

    def by_word(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language at each word, text after text, and each text's number of words."""
        data, found = _words(column)
        n = np.bincount(found.text, minlength=len(column))
        scores = self.word_scores(data, found) if len(found.hash) else self.scores[:0]
        first = np.cumsum(n) - n
        by_word = np.zeros_like(scores)
        order = np.argsort(-n, kind="stable")
        order = order[n[order] > 0]
        at = 0
        while at < len(order):
            # texts of similar length go together, so padding at most doubles the work
            steps = int(n[order[at]])
            some = order[at : at + max(1, 400_000 // steps)]
            some = some[n[some] * 2 > steps]
            at += len(some)
            inside = np.arange(steps) < n[some][:, None]
            place = (first[some][:, None] + np.arange(steps))[inside]
            block = np.zeros((*inside.shape, scores.shape[1]))
            block[inside] = scores[place]
            likely, _ = forward_backward(block, self.model.transitions, n[some])
            by_word[place] = likely[inside]
        return by_word, n


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i, text in enumerate(batch.column(1).to_pylist()):
            runs = "".join(c if c.isalpha() else " " for c in text).split()
            line = [run[k : k + LONGEST] for run in runs for k in range(0, len(run), LONGEST)]
            starts = range(0, max(len(line) - LENGTH, 0) + 1, max(1, len(line) // PER_TEXT))
            rows += [(i, nth, " ".join(line[s : s + LENGTH])) for nth, s in enumerate(starts) if line]
        where, nth, text = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(where, pa.int64())), pa.array(nth, pa.int64()), pa.array(text, pa.string())],
            ["lang", "nth", "passage"])


def learn_languages(labelled: DataFrame) -> Model:
    """Train on ``text`` and ``lang`` of at most PASSAGES passages a language.

    The sample takes up to PER_TEXT passages of LENGTH words, spread over the
    whole text; which texts are taken depends on their hashes alone.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    chosen = rows.select("lang", F.xxhash64("text").alias("mark")).distinct()
    # the first of each part hold the first of all, so no task ranks a whole language
    for within in (["lang", F.pmod("mark", F.lit(16))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*within).orderBy("mark"))
        chosen = chosen.withColumn("rank", rank).where(F.col("rank") <= PASSAGES // PER_TEXT).drop("rank")
    chosen = saved(chosen)
    few = chosen.count() <= BROADCAST_ROWS
    texts = rows.withColumn("mark", F.xxhash64("text")).join(
        F.broadcast(chosen) if few else chosen, ["lang", "mark"], "left_semi")
    sample = texts.dropDuplicates(["lang", "mark"]).select("lang", "text").transform(in_small_batches).mapInArrow(
        _passages, "lang string, nth long, passage string")
    return train(sorted((r.lang, r.passage) for r in sample.collect()))


def label_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, from ``text`` alone.

    ``lang_pred`` is the language with the highest mean probability over the
    text's words, ``score`` that mean.  Texts that are null or hold no letter
    get ``und`` and score 0, as does every text if the model knows no language.
    Repeated rows give repeated results, other columns are ignored.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(model)
        names = np.array([*model.languages, "und"], dtype=object)
        for batch in batches:
            for a, b in words.pieces(batch.column(1), 2 << 20):
                texts = batch.column(1).slice(a, b - a)
                if not model.languages:
                    best, score = np.zeros(b - a, dtype=np.int64), np.zeros(b - a)
                else:
                    mean, n = labeller(texts)
                    some = n > 0
                    best = np.where(some, mean.argmax(1), len(model.languages))
                    score = np.where(some, mean.max(1), 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))],
                    ["doc_id", "lang_pred", "score"])

    ids = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(ids, "text").transform(in_small_batches).mapInArrow(label, "doc_id long, lang_pred string, score double")


def label_words(docs: DataFrame, model: Model) -> DataFrame:
    """Stretches of one language within each text of ``docs``: ``doc_id, start,
    end, lang, score``.

    A stretch is a longest run of words whose likeliest language is the same.
    ``start`` and ``end`` (exclusive) count code points from the first letter of
    its first word to the last of its last one; ``score`` is the mean
    probability of ``lang`` over its words.  Texts that are null or hold no
    letter give no row, nor does any text if the model knows no language.
    Repeated rows give repeated results, other columns are ignored.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(model)
        for batch in batches:
            for a, b in words.pieces(batch.column(1), 2 << 20) if model.languages else []:
                texts = batch.column(1).slice(a, b - a)
                likely, n = labeller.by_word(texts)
                # one sign for another, so that places in the text stay
                letters = pc.replace_substring_regex(texts, r"\P{L}", " ").to_pylist()
                places = np.array([run.span() for text in letters if text for run in _WORD.finditer(text)]).reshape(-1, 2)
                if not len(places):
                    continue
                text, best = np.repeat(np.arange(b - a), n), likely.argmax(1)
                first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (best[1:] != best[:-1])])
                last = np.r_[first[1:], len(best)] - 1
                score = np.add.reduceat(likely[np.arange(len(best)), best], first) / (last - first + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[first] + a)), pa.array(places[first, 0]), pa.array(places[last, 1]),
                     pa.array(np.array(model.languages, dtype=object)[best[first]], pa.string()), pa.array(np.clip(score, 0, 1))],
                    ["doc_id", "start", "end", "lang", "score"])

    ids = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(ids, "text").transform(in_small_batches).mapInArrow(label, "doc_id long, start long, end long, lang string, score double")
