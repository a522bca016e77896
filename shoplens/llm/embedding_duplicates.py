"""Near-duplicate embeddings by iterative quantisation and multi-index tables.

Iterative quantisation learns a rotation after which the signs of the centred
vectors are balanced binary codes.  The code is cut into ``TABLES`` parts, each
the key of one hash table.  Two unit vectors with cosine ``c`` lie within
``sqrt(2 - 2c)`` of each other, so in one part they differ by at most their
share of that distance.  There a bit can only differ where both values are
close to zero, so flipping the few bits with small values, on both sides, makes
every such pair meet: retrieval misses none.  The original vectors then decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.groups import components
from ..workspace import saved
from .words import lists, mix

TABLES = 4
#: Bound of the sample that the rotation is learned from.
SAMPLE = 10_000
#: Cells with more vectors are compared in blocks of this size by several tasks.
BLOCK = 1024


def learn_rotation(vectors: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """The mean of unit ``vectors`` and the rotation that best balances their signs."""
    mean = vectors.mean(0)
    centred = vectors - mean
    rotation, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(vectors.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(centred @ rotation).T @ centred)
        rotation = (left @ right).T
    return mean, rotation


def _unit(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes of the lists, their values, and which can be compared at all."""
    column = column.cast(pa.large_list(pa.float64()))
    size = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    end = np.cumsum(size)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
    norm = np.concatenate([[0.0], np.cumsum(np.nan_to_num(np.abs(flat), posinf=0.0, neginf=0.0) > 0)])
    return size, flat, (size > 0) & (bad[end] == bad[end - size]) & (norm[end] > norm[end - size])


def _rotate(unit: np.ndarray, learned: dict[int, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Rotated vectors; each row gives the same numbers in whatever batch it comes."""
    size = unit.shape[1]
    if size not in learned:
        return unit
    mean, rotation = learned[size]
    centred = unit - mean
    return np.stack([(centred * column).sum(1) for column in rotation.T], axis=1)


def _parts(size: int, tables: int) -> list[slice]:
    edge = np.linspace(0, size, min(tables, size) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edge[:-1], edge[1:])]


def _keys(part: np.ndarray, nth: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and key for every code of ``part`` whose flipped values are small together."""
    row, spent = np.arange(len(part)), np.zeros(len(part))
    key = np.full(len(part), nth + 1, dtype=np.uint64)
    for i in range(part.shape[1]):
        value = part[row, i]
        cost = spent + value**2
        flip = cost <= slack
        bit = (value >= 0).astype(np.uint64)
        both = np.concatenate([bit, 1 - bit[flip]])
        row, key, spent = (np.concatenate([x, x[flip]]) for x in (row, key, spent))
        spent[len(flip) :] = cost[flip]
        key = key * np.uint64(0x9E3779B97F4A7C15) + both + np.uint64(1)
    return row, mix(key)


def _meeting_key(a: np.ndarray, b: np.ndarray, slack: float, tables: int) -> np.ndarray:
    """The one key at which each close pair is counted: in the first table where
    it is close enough, the signs of whichever value is further from zero."""
    key = np.zeros(len(a), dtype=np.uint64)
    open_ = np.ones(len(a), dtype=bool)
    for nth, part in enumerate(_parts(a.shape[1], tables)):
        x, y = a[:, part], b[:, part]
        here = open_ & (((x - y) ** 2).sum(1) <= 4 * slack)
        value = np.where(np.abs(x) >= np.abs(y), x, y)
        _, code = _keys(value, nth, -1.0)
        key[here] = code[here]
        open_ &= ~here
    return key


def _links(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(a @ b.T >= cosine)


def near_duplicates(vectors: DataFrame, cosine: float = 0.98, tables: int = TABLES) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors of equal, non-null ``label`` and equal length link if their cosine
    is at least ``cosine`` in double precision.  ``n_links`` is the number of
    other vectors linked directly, ``component_id`` the smallest ``vec_id``
    reachable through links, and ``kept`` marks that one.

    Vectors that are null, empty, zero or hold nulls or non-finite numbers
    link with nothing, nor do rows without a label or ``vec_id``.  Repeated
    rows give repeated results and count once; if a ``vec_id`` has several
    vectors, their links add up.  Other columns are ignored.

    Copies are merged before the search and counted afterwards.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    named = rows.where("vec_id is not null and label is not null and embedding is not null").distinct()
    content = F.struct(F.xxhash64("label", "embedding").alias("h1"), F.hash("label", "embedding").alias("h2"))
    members = saved(named.withColumn("content", content))
    merged = members.groupBy("content").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    single = members.join(merged, (members.content == merged.content) & (F.col("vec_id") == F.col("id"))).select(
        "id", "copies", F.xxhash64("label").alias("label"), "embedding").dropDuplicates(["id", "label", "embedding"])

    sample = single.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(SAMPLE).toArrow()
    learned = {}
    size, flat, fine = _unit(sample.column(0).combine_chunks()) if len(sample) else (np.zeros(0),) * 3
    if fine.any():
        most = np.bincount(size[fine]).argmax()
        chosen = flat[np.repeat(fine & (size == most), size)].reshape(-1, most)
        learned[int(most)] = learn_rotation(chosen / np.linalg.norm(chosen, axis=1, keepdims=True))
    # half of the distance on either side, squared, and room for rounding
    slack = (2 - 2 * cosine) / tables / 4 * (1 + 1e-6) + 1e-12

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, flat, fine = _unit(batch.column(3))
            labels = batch.column(2).to_numpy().view(np.uint64)
            for n in np.unique(size[fine]):
                some = np.flatnonzero(fine & (size == n))
                chosen = flat[np.repeat(fine & (size == n), size)].reshape(-1, n)
                unit = chosen / np.linalg.norm(chosen, axis=1, keepdims=True)
                turned = _rotate(unit, learned)
                found = [_keys(turned[:, part], nth, slack) for nth, part in enumerate(_parts(n, tables))]
                row, key = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(row, kind="stable")
                row = row[order]
                cells = mix(key[order] ^ mix(labels[some][row] + np.uint64(n)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(some)), batch.column(1).take(pa.array(some)),
                     batch.column(2).take(pa.array(some)), pa.array(list(unit), pa.list_(pa.float64())),
                     lists(row, cells, len(some))],
                    ["id", "copies", "label", "unit", "cells"])

    signed = saved(single.mapInArrow(
        sign, "id long, copies long, label long, unit array<double>, cells array<long>"))
    cells = signed.select("id", F.explode("cells").alias("cell"))
    full = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    spread = (cells.join(full, "cell").withColumn("blocks", blocks).withColumn("block", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "cell", "block", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))
    work = (spread.join(signed.drop("cells"), "id")
            .repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high", "block", "id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
            place = np.stack([rest[c].to_numpy().astype(np.int64) for c in ("cell", "low", "high")])
            edge = np.flatnonzero((place[:, 1:] != place[:, :-1]).any(0)) + 1
            if len(edge):
                yield from matches(rest.slice(0, edge[-1]), np.concatenate([[0], edge]))
                rest = rest.slice(edge[-1])
        if rest is not None:
            yield from matches(rest, np.array([0, len(rest)]))

    def matches(table: pa.Table, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, copies, block, labels = (table[c].to_numpy() for c in ("id", "copies", "block", "label"))
        cell = table["cell"].to_numpy().view(np.uint64)
        values = table["unit"].combine_chunks()
        offset = values.offsets.to_numpy().astype(np.int64)
        flat = values.values.to_numpy()
        found = []
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a < 2:
                continue
            unit = flat[offset[a] : offset[b]].reshape(b - a, -1)
            cut = int(np.searchsorted(block[a:b], block[a], side="right"))
            if cut < b - a:
                i, j = _links(unit[:cut], unit[cut:], cosine)
                j = j + cut
            else:
                i, j = _links(unit, unit, cosine)
                i, j = i[i < j], j[i < j]
            for at in range(0, len(i), 1 << 16):
                x, y = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
                near = np.unique(np.concatenate([x, y]))
                turned = _rotate(unit[near], learned)
                key = _meeting_key(turned[np.searchsorted(near, x)], turned[np.searchsorted(near, y)], slack, tables)
                own = mix(key ^ mix(labels[a + x].view(np.uint64) + np.uint64(unit.shape[1]))) == cell[a]
                x, y = x[own], y[own]
                if len(x):
                    # one row per vector: its number of links here and its smallest neighbour
                    here = np.unique(np.concatenate([x, y]))
                    count = np.zeros(b - a, dtype=np.int64)
                    np.add.at(count, x, copies[a + y])
                    np.add.at(count, y, copies[a + x])
                    least = _smallest(ids[a:b], x, y)
                    found.append((ids[a + here], labels[a + here], count[here], least[here]))
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in zip(*found)], ["id", "label", "n", "least"])

    linked = saved(work.mapInArrow(compare, "id long, label long, n long, least long"))
    counts = linked.groupBy("id", "label").agg(F.sum("n").alias("n"))
    copies = members.join(merged, "content")
    groups = components(linked.select(F.col("id").alias("a"), F.col("least").alias("b")).unionByName(
        copies.where(_comparable()).select(F.col("vec_id").alias("a"), F.col("id").alias("b"))))
    total = (copies.withColumn("label", F.xxhash64("label")).join(counts, ["id", "label"], "left")
             .groupBy("vec_id").agg(F.sum(
                 F.coalesce("n", F.lit(0)) + F.when(_comparable(), F.col("copies") - 1).otherwise(0)).alias("n_links")))
    return (rows.select("vec_id").join(total, "vec_id", "left")
            .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _comparable():
    """Vectors with only finite numbers, of which one is not zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists("embedding", lambda x: x != 0)


def _smallest(ids: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest id that each vector reaches through the links ``x, y``."""
    least = ids.copy()
    while True:
        low = np.minimum(least[x], least[y])
        before = least.copy()
        np.minimum.at(least, x, low)
        np.minimum.at(least, y, low)
        if (before == least).all():
            return least
