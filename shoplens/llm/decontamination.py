"""Finding short benchmark items inside long training documents.

MinHash compares sets of similar size, so items are partitioned by size and
each class searches document windows of its own length.  A window is at most
``GROWTH * (1 + 1 / STEPS)`` times as long as an item of its class, so an item
of which 80 % lies in a window has a Jaccard similarity of at least 0.36 with
it, and one of ``HASHES`` minimums agrees with a probability above 0.9999.
Exact shingle containment then decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words
from ..workspace import in_small_batches, saved
from .hash_filter import hash_filter, may_hold

HASHES = 24
GROWTH = 1.5
#: Windows of a class start this many times per length of its largest item.
STEPS = 4
_MASKS = words.mix(np.arange(1, HASHES + 1, dtype=np.uint64))


def size_class(shingles: np.ndarray) -> np.ndarray:
    return np.floor(np.log(np.maximum(shingles, 1)) / math.log(GROWTH) + 1e-9).astype(np.int64)


def window_shape(kind: int) -> tuple[int, int]:
    """Step between windows and steps per window, so that every run of
    shingles as long as the largest item of the class lies in one window."""
    largest = math.ceil(GROWTH ** (kind + 1))
    step = max(1, -(-largest // STEPS))
    return step, (largest if step == 1 else -(-largest // step) + 1)


def _sequences(column: pa.Array, shingle: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    column = pc.utf8_lower(column.cast(pa.large_string()))
    for a, b in words.pieces(column):
        found = words.words(*words.text_bytes(column.slice(a, b - a)), words.ALPHANUMERIC)
        yield a, b, *words.shingles(found, shingle, b - a)


def _keys(minimum: np.ndarray, kind: int, i: int) -> np.ndarray:
    return words.mix(minimum + np.uint64(kind * HASHES + i))


def item_keys(benchmark: DataFrame, shingle: int) -> DataFrame:
    """``item_id, kind, shingles, keys`` for every item that has words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, text, found in _sequences(batch.column(1), shingle):
                text, found = words.distinct(text, found)
                n = np.bincount(text, minlength=b - a)
                some = np.flatnonzero(n)
                if not len(some):
                    continue
                kind = size_class(n[some])
                first = (np.cumsum(n) - n)[some]
                keys = np.stack([words.mix(np.minimum.reduceat(found ^ mask, first) + (kind * HASHES + i).astype(np.uint64))
                                 for i, mask in enumerate(_MASKS)], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a).take(pa.array(some)), pa.array(kind),
                     words.lists(np.repeat(np.arange(len(some)), n[some]), found, len(some)),
                     words.lists(np.repeat(np.arange(len(some)), HASHES), keys.ravel(), len(some))],
                    ["item_id", "kind", "shingles", "keys"])

    ids = F.col("item_id").cast("long").alias("item_id")
    return benchmark.select(ids, "text").transform(in_small_batches).mapInArrow(
        sign, "item_id long, kind long, shingles array<long>, keys array<long>")


def _windows(kinds: list[int], held: np.ndarray, shingle: int):
    """Windows with at least one minimum that an item may share."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, text, found in _sequences(batch.column(1), shingle):
                n = np.bincount(text, minlength=b - a)
                begin = np.cumsum(n) - n
                for kind in kinds if len(found) else ():
                    step, steps = window_shape(kind)
                    blocks = -(-n // step)
                    owner = np.repeat(np.arange(b - a), blocks)
                    nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                    start = begin[owner] + nth * step
                    left = np.repeat(blocks, blocks) - nth
                    hit: list[np.ndarray] = []
                    keys: list[np.ndarray] = []
                    for i, mask in enumerate(_MASKS):
                        block = np.minimum.reduceat(found ^ mask, start)
                        low = block.copy()
                        for k in range(1, steps):
                            np.minimum(low[:-k], block[k:], out=low[:-k], where=left[:-k] > k)
                        key = _keys(low, kind, i)
                        at = np.flatnonzero(may_hold(held, key))
                        hit.append(at)
                        keys.append(key[at])
                    at, key = np.concatenate(hit), np.concatenate(keys)
                    if not len(at):
                        continue
                    order = np.argsort(at, kind="stable")
                    window, inverse = np.unique(at[order], return_inverse=True)
                    size = np.minimum(start[window] + step * steps, (begin + n)[owner[window]]) - start[window]
                    which = np.repeat(np.arange(len(window)), size)
                    inside = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + start[window][which]
                    rows = pa.array(owner[window] + a)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), batch.column(2).take(rows),
                         words.lists(which, found[inside], len(window)), words.lists(inverse, key[order], len(window))],
                        ["doc_id", "row", "passage", "keys"])

    return search


def row_hash():
    """Names a row by its id and text, also where ids are null or repeated."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")


def find_items(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, share: float = 0.8) -> DataFrame:
    """``doc_id, item_id, containment, row`` for every benchmark item found in a document.

    ``containment`` is the share of the item's different ``shingle``-word
    sequences (its whole text if it has fewer words) in the document window
    that holds most of them; pairs below ``share`` are left out.  Words are
    runs of letters and digits in lower case.  ``row`` is ``row_hash()``.

    Null, empty and wordless texts match nothing.  Repeated rows count once.
    Pairs keep a null ``doc_id`` or ``item_id``.  Other columns are ignored.
    """
    items = saved(item_keys(benchmark, shingle))
    kinds = sorted(r[0] for r in items.select("kind").distinct().collect())
    keys = items.select("item_id", "shingles", F.explode("keys").alias("key"))
    held = hash_filter(keys, F.col("key"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row_hash().alias("row"))
    windows = rows.transform(in_small_batches).mapInArrow(_windows(kinds, held, shingle),
                              "doc_id long, row long, passage array<long>, keys array<long>")
    shared = F.size(F.array_intersect("shingles", "passage")) / F.size("shingles")
    return (windows.withColumn("key", F.explode("keys")).join(keys, "key")
            .withColumn("containment", shared).where(F.col("containment") >= share)
            .groupBy("doc_id", "item_id", "row").agg(F.max("containment").alias("containment"))
            .select("doc_id", "item_id", "containment", "row"))


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay."""
    found = find_items(docs, benchmark).select(F.col("row").alias("_row")).distinct()
    return docs.withColumn("_row", row_hash()).join(found, "_row", "left_anti").select(*docs.columns)
