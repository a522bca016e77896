"""Words and shingles of whole Arrow batches as 64-bit hashes, in numpy.

Texts stay in Arrow's own byte buffer: a word is a run of word bytes inside
one text, its hash a polynomial over its bytes, and a shingle hash mixes the
hashes of consecutive words.  Hashes do not depend on the batch, the task or
the process, so tasks can compare them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Alphabet(NamedTuple):
    """Which bytes form words, and the number each of them stands for."""

    is_word: np.ndarray
    code: np.ndarray


class Words(NamedTuple):
    """Words of a batch in order: byte span, hash and index of their text."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers so that any of them can be compared."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def alphabet(separators: bytes, fold_case: bool = True) -> Alphabet:
    """Words are runs of bytes outside ``separators``; A-Z equals a-z if folded."""
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    code = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        code[65:91] = code[97:123]
    return Alphabet(is_word, code)


SPACED = alphabet(b" \t\n\x0b\x0c\r")
EXACT = alphabet(b" \t\n\x0b\x0c\r", fold_case=False)
#: Letters and digits; bytes beyond ASCII count as letters.
ALPHANUMERIC = alphabet(bytes(i for i in range(128) if not chr(i).isalnum()))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]
    return raw, bounds - bounds[0]


def _segments(is_word: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Spans of about SEGMENT bytes that cut no word."""
    at, size = 0, len(is_word)
    while at < size:
        end = min(at + SEGMENT, size)
        while end < size and is_word[end - 1] and is_word[end] and not breaks[end]:
            end += 1
        yield at, end
        at = end


_powers: list[np.ndarray] = []


def _power_tables(size: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < size + 1:
        tables = []
        for base in (_BASE, _INVERSE):
            table = np.full(max(size, SEGMENT) + 1, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers[:] = tables
    return _powers


def words(data: np.ndarray, offsets: np.ndarray, letters: Alphabet) -> Words:
    """All words of the texts that ``offsets`` cut out of ``data``."""
    is_word = letters.is_word[data]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[offsets] = True
    starts, ends, hashes = [], [], []
    for a, b in _segments(is_word, breaks):
        inside, cut = is_word[a:b], breaks[a : b + 1]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | cut[1:-1]
        last[:-1] &= ~inside[1:] | cut[1:-1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = _power_tables(b - a)
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum(letters.code[data[a:b]] * power[: b - a], dtype=np.uint64, out=sums[1:])
        hashes.append(mix((sums[end] - sums[start]) * inverse[start]))
        starts.append(start + a)
        ends.append(end + a)
    if not starts:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none.astype(np.uint64), none)
    start = np.concatenate(starts)
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(start, np.concatenate(ends), np.concatenate(hashes), text)


def shingles(found: Words, k: int, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every run of ``k`` words, in order.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    counts = np.bincount(found.text, minlength=texts)
    n = len(found.hash)
    if n == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    taken = np.zeros(n, dtype=np.uint64)
    left = counts[found.text] - (np.arange(n) - (np.cumsum(counts) - counts)[found.text])
    for i in range(k):
        there = left > i
        word = np.zeros(n, dtype=np.uint64)
        word[: max(n - i, 0)] = found.hash[i:]
        total = np.where(there, mix(total * np.uint64(_BASE) + word), total)
        taken += there
    first = left == counts[found.text]
    keep = (left >= k) | (first & (counts[found.text] < k))
    return found.text[keep], mix(total[keep] + taken[keep])


def distinct(text: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different shingles, ordered by text and hash."""
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return text[new], shingle[new]


def pieces(column: pa.Array, limit: int = SEGMENT) -> Iterator[tuple[int, int]]:
    """Row ranges of a column with about ``limit`` bytes of text each.

    Arrays over a piece's words take some 20 times its bytes, in every worker.
    """
    _, offsets = text_bytes(column)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        end = min(max(end, at + 1), len(column))
        yield at, end
        at = end


def lists(text: np.ndarray, values: np.ndarray, texts: int) -> pa.Array:
    """``values`` as one list per text; ``text`` is in ascending order."""
    offsets = np.zeros(texts + 1, dtype=np.int32)
    np.cumsum(np.bincount(text, minlength=texts), out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))
