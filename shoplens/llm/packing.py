"""Packing of tokenized documents into fixed-length training sequences.

The sum-of-squares rule keeps, for every residual gap, the number of open
sequences with that gap, and places each piece where the sum of the squares of
these numbers becomes smallest.  No gap then piles up, so a fitting piece is
likely to come for every open sequence.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..workspace import in_small_batches, saved

#: Pieces that one task packs.  Each task leaves a few sequences partly
#: filled, so larger groups waste less; a group needs about 100 bytes a piece.
GROUP = 200_000

#: ``tiktoken`` cannot split runs of about a million spaces; texts with runs of
#: this many are encoded by the slower library.
_MANY_SPACES = re.compile(r"\s{100000}")

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=2)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file, whose token ids rise
    with merge order, as a ``tiktoken`` encoding that gives the same ids."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_ids(text: str, path: str) -> np.ndarray:
    """Ids of a text by the tokenizer file at ``path``."""
    if _MANY_SPACES.search(text):
        return np.array(_tokenizer(path).encode(text, add_special_tokens=False).ids, dtype="<u4")
    return byte_level_encoding(path).encode_to_numpy(text, allowed_special="all")


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 2, length: int = 1024) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for the pieces of every document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(token_ids(text.as_py() or "", tokenizer), end_id).astype("<u4")
                start, end = 0, len(ids) % length or length
                piece = 0
                while start < len(ids):
                    rows.append((i, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    piece, start, end = piece + 1, end, end + length
            table = np.array(rows, dtype=np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)),
                 *(pa.array(table[:, i]) for i in (2, 3, 4))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").transform(in_small_batches).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def sum_of_squares(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed longest first."""
    sequence, offset = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    gaps = np.zeros(capacity + 1, dtype=np.int64)
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        # moving a sequence from gap g to g - size changes the sum of squares by
        # 2 (n[g - size] - n[g] + 1); a full sequence is closed and counts nothing
        change = np.where(gaps[size:] > 0, 2 * (gaps[: capacity + 1 - size] - gaps[size:] + 1), np.iinfo(np.int64).max)
        change[0] -= gaps[size] > 0
        best = int(change.argmin())
        if gaps[size + best] > 0:
            gap = size + best
            number = open_with[gap].pop()
            gaps[gap] -= 1
        else:
            gap, number = capacity, made
            made += 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            open_with[gap - size].append(number)
            gaps[gap - size] += 1
    return sequence, offset


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, length: int = 1024, group: int = GROUP) -> DataFrame:
    """``docs`` as pieces placed in sequences of at most ``length`` tokens.

    A document is its token ids by ``tokenizer`` (path of a byte-level
    ``tokenizers`` JSON file, readable on every machine) and then ``end_id``.
    Longer ones are cut into pieces of ``length``, of which the first may be
    shorter.  One row per piece: ``doc_id, piece, start`` (ids before it),
    ``length, ids_crc32, sequence_id, offset``.

    Null and empty texts are a single ``end_id``.  Every row is a document of
    its own, also with a null or repeated ``doc_id``.  Other columns are ignored.
    """
    pieces = saved(token_pieces(docs, tokenizer, end_id, length))
    groups = max(1, -(-pieces.count() // group))

    def place(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "piece", "ids_crc32", "length"], ignore_index=True)
        sequence, offset = sum_of_squares(part["length"].to_numpy(), length)
        part["sequence_id"] = part.pop("lot") * (1 << 32) + sequence
        part["offset"] = offset
        return part

    # at random, so that many equal rows do not meet in one group
    lot = F.floor(F.rand(0) * groups).cast("long")
    return pieces.withColumn("lot", lot).groupBy("lot").applyInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
