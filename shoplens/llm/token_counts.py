"""Token counts of whole texts by a compiled finite-state transducer.

A sub-word tokenizer that drops white space never joins characters across it.
So the transducer reads a text as symbols, each a run of non-space bytes, and
each transition carries the number of tokens that the tokenizer emits for its
symbol.  Transitions are compiled from the tokenizer when a symbol is first
seen.

A chunk counts the symbols that lie wholly inside it.  It may start and end
inside a symbol, so its state map also says which symbol part it completes and
which it leaves open; the tokens of a symbol cut in two are added where two maps
meet.  Such maps compose associatively, so all chunks of a batch are combined
in a parallel prefix scan with a logarithmic number of steps, and a very long
text costs no more memory than a short one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from . import words
from ..workspace import in_small_batches

#: Bytes of a text that one chunk map covers.
CHUNK = 1 << 16
#: Transitions kept by a task; beyond that it starts over and compiles anew.
TRANSITIONS = 1 << 20


class Transducer:
    """Counts tokens per symbol, with its transitions compiled on demand."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.emitted: dict[int, int] = {}

    def emit(self, symbols: np.ndarray, spelled) -> np.ndarray:
        """Tokens per symbol; ``spelled(i)`` gives the text of symbol ``i``."""
        unique, first, back = np.unique(symbols, return_index=True, return_inverse=True)
        keys = unique.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.emitted]
        if len(self.emitted) + len(new) > TRANSITIONS:
            self.emitted.clear()
            new = range(len(keys))
        for at in range(0, len(new), 4096):
            part = new[at : at + 4096]
            coded = self.tokenizer.encode_batch_fast([spelled(first[i]) for i in part], add_special_tokens=False)
            self.emitted.update((keys[i], len(c.ids)) for i, c in zip(part, coded))
        return np.array([self.emitted[key] for key in keys], dtype=np.int64)[back]


class ChunkMap(NamedTuple):
    """What chunks do to the transducer: where their first and last space lie
    and what they emit for the symbols between the two.

    ``first`` and ``last`` are byte positions, ``first`` = -1 without a space.
    """

    first: np.ndarray
    last: np.ndarray
    emitted: np.ndarray


@lru_cache(maxsize=2)
def _transducer(path: str) -> Transducer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return Transducer(tokenizer)


def compose(before: ChunkMap, after: ChunkMap, symbol) -> ChunkMap:
    """One map for chunks that follow each other.  ``symbol(a, b)`` gives the
    tokens of the one symbol, if any, that fills the place between the last
    space ``a`` of the first chunk and the first space ``b`` of the second."""
    both = (before.first >= 0) & (after.first >= 0)
    joined = np.zeros(len(both), dtype=np.int64)
    joined[both] = symbol(before.last[both], after.first[both])
    return ChunkMap(np.where(before.first >= 0, before.first, after.first),
                    np.where(after.first >= 0, after.last, before.last),
                    before.emitted + after.emitted + joined)


def count_tokens(column: pa.Array, machine: Transducer, chunk: int = CHUNK) -> np.ndarray:
    """Tokens of every text of a string column."""
    data, offsets = words.text_bytes(column)
    found = words.words(data, offsets, words.EXACT)
    spelled = lambda i: data[found.start[i] : found.end[i]].tobytes().decode("utf-8", "replace")
    sizes = np.diff(offsets)
    emitted = machine.emit(found.hash, spelled)
    if not len(sizes) or sizes.max() <= chunk:
        # every text is one chunk that starts and ends between symbols
        return np.bincount(found.text, emitted, len(sizes)).astype(np.int64)

    def cut_symbol(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        at = np.searchsorted(found.start, a)
        there = at < len(emitted)
        there[there] = found.start[at[there]] < b[there]
        return np.where(there, np.append(emitted, 0)[at], 0)

    parts = np.maximum(-(-sizes // chunk), 1)
    text = np.repeat(np.arange(len(sizes)), parts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = offsets[text] + nth * chunk
    end = np.minimum(start + chunk, offsets[text + 1])
    # a text's own edges count as spaces just outside it
    space = np.flatnonzero(~words.EXACT.is_word[data])
    low, high = np.searchsorted(space, start), np.searchsorted(space, end)
    inner = high > low
    first, last = np.full(len(text), -1), np.full(len(text), -1)
    first[inner], last[inner] = space[low[inner]], space[high[inner] - 1]
    opens, closes = nth == 0, nth == parts[text] - 1
    last = np.where(closes, end, np.where(opens & ~inner, start, last))
    first = np.where(opens, start, np.where(closes & ~inner, end, first))
    # every chunk counts the symbols between its own first and last space
    home = np.searchsorted(start, found.start, "right") - 1
    own = (first[home] >= 0) & (found.start >= first[home]) & (found.end <= last[home])
    maps = ChunkMap(first, last, np.bincount(home[own], emitted[own], len(text)).astype(np.int64))
    step = 1
    while step < parts.max():
        late = np.flatnonzero(nth >= step)
        joined = compose(ChunkMap(*(x[late - step] for x in maps)), ChunkMap(*(x[late] for x in maps)), cut_symbol)
        maps = ChunkMap(*(x.copy() for x in maps))
        for whole, part in zip(maps, joined):
            whole[late] = part
        step *= 2
    return maps.emitted[np.cumsum(parts) - 1]


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file, readable on every
    machine, whose pre-tokenizer drops white space.  No special tokens are
    added; those spelled out in a text count as the library counts them.  Null
    texts count as empty: no bytes, no tokens.  A null ``doc_id`` stays null,
    repeated rows give repeated results, other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _transducer(tokenizer)
        for batch in batches:
            for a, b in words.pieces(batch.column(1)):
                part = batch.slice(a, b - a)
                _, offsets = words.text_bytes(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(offsets)), pa.array(count_tokens(part.column(1), machine))],
                    ["doc_id", "n_bytes", "n_tokens"])

    ids = F.col("doc_id").cast("long").alias("doc_id")
    return (docs.select(ids, "text").transform(in_small_batches).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
