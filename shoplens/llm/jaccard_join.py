"""Near-duplicate texts by n-gram Jaccard similarity, with adaptive prefixes.

All shingles share one global order, rare ones first.  If two sets overlap in
at least ``t`` shingles, their prefixes of ``n - t + m`` shingles share at
least ``m``, for every ``m``.  Each text picks the ``m`` (1 to ``MOST_MATCHES``)
with the lowest estimated candidate cost: a text whose first shingles are
common takes a longer prefix and asks for more shared shingles in return.  Two
texts are compared if they share as many prefix shingles as the less demanding
of the two asks for, so no linked pair is missed.  A bitmap of each set then
gives a lower bound on how much two sets differ, and only pairs within reach of
the required similarity have their whole sets compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import words
from ..operators.groups import components
from ..workspace import in_small_batches, saved
from .hash_filter import hash_filter, may_hold

#: Counters of the frequency sketch that orders the shingles: a fixed size,
#: whatever the corpus, so the driver and every task can hold it.
SLOTS = 1 << 18
MOST_MATCHES = 4
#: Estimated cost of comparing two texts, in shingle look-ups.
COMPARE = 8.0
#: 64-bit words of a small set's bitmap; larger sets have at least a bit per shingle.
BITMAP = 16


def _sets(column: pa.Array, shingle: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row range, text index within it and hash of all distinct shingles."""
    for a, b in words.pieces(column):
        found = words.words(*words.text_bytes(column.slice(a, b - a)), words.SPACED)
        yield a, b, *words.distinct(*words.shingles(found, shingle, b - a))


def _slot(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def _bitmaps(text: np.ndarray, found: np.ndarray, texts: int) -> pa.Array:
    """For each text, which slots hold an odd number of its shingles.

    A shingle that is in only one of two sets flips one slot, so the sets differ
    in at least as many shingles as their bitmaps do in slots.  There are 64 *
    BITMAP slots, doubled until they are no fewer than the text's shingles: in
    fewer slots, large sets that share nothing would look alike.
    """
    n = np.bincount(text, minlength=texts)
    bits = BITMAP.bit_length() - 1 + np.ceil(np.log2(np.maximum(n / (64 * BITMAP), 1))).astype(np.int64)
    size = 1 << bits
    place = (np.cumsum(size) - size)[text] + (found >> (64 - bits).astype(np.uint64)[text]).astype(np.int64)
    held = np.zeros(size.sum(), dtype=np.uint64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    if len(first):
        held[place[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (found & np.uint64(63)), first)
    return words.lists(np.repeat(np.arange(texts), size), held, texts)


def _slots_apart(a: str, b: str) -> Column:
    """In how many slots two bitmaps differ; the longer one is folded to the other's length."""
    size = F.least(F.size(a), F.size(b))
    xor = lambda x, y: x.bitwiseXOR(y)

    def folded(bitmap: str) -> Column:
        each = (F.size(bitmap) / size).cast("int")
        return F.when(each == 1, F.col(bitmap)).otherwise(F.transform(
            F.sequence(F.lit(0), size - 1),
            lambda i: F.aggregate(F.slice(bitmap, i * each + 1, each), F.lit(0).cast("long"), xor)))

    return F.aggregate(F.zip_with(folded(a), folded(b), xor), F.lit(0), lambda total, x: total + F.bit_count(x))


def shingle_frequencies(docs: DataFrame, shingle: int) -> np.ndarray:
    """How many texts hold the shingles of each sketch slot, over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for *_, found in _sets(batch.column(0), shingle):
                total += np.bincount(_slot(found), minlength=SLOTS)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], ["slot", "n"])

    rows = docs.select("text").transform(in_small_batches).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    table = rows.toPandas()
    counts = np.zeros(SLOTS, dtype=np.int64)
    counts[table["slot"].to_numpy(dtype=np.int64)] = table["n"].to_numpy(dtype=np.int64)
    return counts


def _prefixes(frequency: np.ndarray, shingle: int, percent: int) -> Callable:
    mean = frequency.mean()
    common = np.maximum(frequency - mean - 3 * np.sqrt(mean), 0)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, text, found in _sets(batch.column(1), shingle):
                n = np.bincount(text, minlength=b - a)
                first = np.cumsum(n) - n
                slot = _slot(found)
                order = np.lexsort((found, frequency[slot], text))
                cost = np.concatenate([[0.0], np.cumsum(common[slot[order]])])
                overlap = -(-percent * n // 100)
                best, matches = np.full(b - a, np.inf), np.ones(b - a, dtype=np.int64)
                for m in range(1, MOST_MATCHES + 1):
                    size = np.minimum(n - overlap + m, n)
                    met = cost[first + size] - cost[first]
                    price = np.where(m <= np.maximum(overlap, 1), size + met + COMPARE * met / m, np.inf)
                    matches = np.where(price < best, m, matches)
                    best = np.minimum(best, price)
                size = np.minimum(n - overlap + matches, n)
                kept = np.arange(len(text)) - first[text] < size[text]
                whole = np.zeros((2, b - a), dtype=np.uint64)
                for i, salt in enumerate((1, 2)):
                    np.add.at(whole[i], text, words.mix(found ^ np.uint64(salt)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(n),
                     pa.array(whole[0].view(np.int64)), pa.array(whole[1].view(np.int64)),
                     pa.array(matches), words.lists(text[kept], found[order][kept], b - a),
                     _bitmaps(text, found, b - a)],
                    ["id", "n", "h1", "h2", "matches", "prefix", "bitmap"])

    return prefixes


def _whole_sets(docs: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    """``id, shingles`` of the texts named in ``ids`` (and of a few others).

    A fixed-size filter picks them where they are read, so no text is shuffled.
    """
    held = hash_filter(ids.select(F.xxhash64("id").alias("hash")), F.col("hash"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(held, batch.column(2).to_numpy().view(np.uint64))))
            for a, b, text, found in _sets(batch.column(1), shingle):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), words.lists(text, found, b - a)], ["id", "shingles"])

    return docs.where("id is not null").select("id", "text", F.xxhash64("id").alias("hash")).transform(in_small_batches).mapInArrow(
        sets, "id long, shingles array<long>")


def _may_reach(percent: int) -> Column:
    """Whether texts a and b can be similar enough, given their sizes and the
    number of shingles before the first one they share (``n_a``, ``at_a``, ...).
    What comes before it is in one of the two texts only."""
    return _within(percent, *(F.col(f"{c}_{side}") for side in "ab" for c in ("n", "at")))


def _size_and_position(place: str) -> tuple[Column, Column]:
    """Size of a set and position in its prefix, which entries hold in one number."""
    return F.shiftright(place, 32), F.col(place).bitwiseAND(F.lit((1 << 32) - 1))


def _within(percent: int, n_a: Column, at_a: Column, n_b: Column, at_b: Column) -> Column:
    rest = n_a - at_a, n_b - at_b
    return F.least(*rest) * 100 >= percent * (at_a + at_b + F.greatest(*rest))


def _promising(pairs: DataFrame, marked: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sizes, bitmaps and prefixes allow enough similarity."""
    size = marked.select("id", "n")
    left, right = (size.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}")) for side in "ab")
    sized = (pairs.join(left, "a").join(right, "b")
             .where(F.least("n_a", "n_b") * 100 >= percent * F.greatest("n_a", "n_b")).distinct())
    left, right = (marked.select(F.col("id").alias(side), F.col("bitmap").alias(f"bitmap_{side}")) for side in "ab")
    apart = _slots_apart("bitmap_a", "bitmap_b")
    both = F.col("n_a") + F.col("n_b")
    sized = (sized.join(left, "a").join(right, "b")
             .where((both - apart) * 100 >= percent * (both + apart)).select("a", "b", "n_a", "n_b").distinct())
    head = marked.select("id", "matches", "prefix")
    left, right = (head.select(F.col("id").alias(side), F.col("matches").alias(f"matches_{side}"),
                               F.col("prefix").alias(f"prefix_{side}")) for side in "ab")
    shared = F.array_intersect("prefix_a", "prefix_b")
    return (sized.join(left, "a").join(right, "b").withColumn("shared", shared)
            .where(F.size("shared") >= F.greatest(F.least("matches_a", "matches_b"), F.lit(1)))
            .withColumns({f"at_{side}": F.array_position(f"prefix_{side}", F.col("shared")[0]) - 1 for side in "ab"})
            .where(_may_reach(percent)).select("a", "b").distinct())


def _linked(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole shingle sets are similar enough."""
    left = _whole_sets(docs, pairs.select(F.col("a").alias("id")), shingle)
    right = _whole_sets(docs, pairs.select(F.col("b").alias("id")), shingle)
    shared = F.size(F.array_intersect("left", "right"))
    return (pairs.join(left.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(right.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
            .withColumn("shared", shared)
            .where(F.col("shared") * 100 >= percent * (F.size("left") + F.size("right") - F.col("shared")))
            .select("a", "b"))


def similar_texts(docs: DataFrame, shingle: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    text's set holds its distinct ``shingle``-word sequences, or its whole
    sequence if it has fewer words.  Two texts link if their intersection is
    at least ``percent`` hundredths of their union; ``component_id`` is the
    smallest ``doc_id`` reachable through links.

    Null, empty and blank texts have no shingles and link with nothing.
    Repeated rows give repeated results.  Rows that share a ``doc_id`` are one
    document: a link of one is a link of all.  Rows without a ``doc_id`` stay
    single, with a null ``component_id``.  Other columns are ignored.

    Groups of copies are never expanded into pairs.  A first pass compares
    each text with only the smallest and largest id that share one of its
    prefix shingles; the second pass looks at pairs that are not connected yet.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    frequency = shingle_frequencies(docs, shingle)
    marked = saved(docs.transform(in_small_batches).mapInArrow(
        _prefixes(frequency, shingle, percent),
        "id long, n long, h1 long, h2 long, matches long, prefix array<long>, bitmap array<long>"))
    usable = marked.where("id is not null and n > 0")
    copies = usable.groupBy("n", "h1", "h2").agg(F.min("id").alias("b"), F.count("*").alias("rows"))
    copy_links = (usable.join(copies.where("rows > 1"), ["n", "h1", "h2"])
                  .where("id <> b").select(F.col("id").alias("a"), "b"))
    # of equal sets only the one with the smallest id is compared with others
    usable = saved(usable.join(copies.select("n", "h1", "h2", F.col("b").alias("id")),
                               ["n", "h1", "h2", "id"], "left_semi").drop("h1", "h2"))

    # size and position in one number, so that the aggregation can hash and less is shuffled
    entries = usable.select("id", "n", F.posexplode("prefix").alias("at", "shingle")).select(
        "shingle", "id", (F.shiftleft("n", 32) + F.col("at")).alias("place"))
    ends = entries.groupBy("shingle").agg(
        F.min("id").alias("low"), F.min_by("place", "id").alias("low_place"),
        F.max("id").alias("high"), F.max_by("place", "id").alias("high_place")).where("low < high")
    near = (F.when(_within(percent, *_size_and_position("place"), *_size_and_position(f"{end}_place")), F.col(end))
            for end in ("low", "high"))
    shared = saved(entries.join(ends, "shingle").select(
        "shingle", "id", "place", F.array_compact(F.array(*near)).alias("ends")))
    stars = (shared.select("id", F.explode("ends").alias("end")).where("id <> end")
             .select(F.greatest("id", "end").alias("a"), F.least("id", "end").alias("b")).distinct())
    stars = saved(_promising(stars, usable, percent))
    links = saved(_linked(stars, docs, shingle, percent).unionByName(copy_links))
    groups = components(links)

    entries = (shared.drop("ends").join(groups, "id", "left")
               .withColumn("component_id", F.coalesce("component_id", "id")))
    mixed = (entries.groupBy("shingle").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
             .where("low < high").select("shingle"))
    entries = entries.join(mixed, "shingle")
    left, right = (entries.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in
                                               ("id", "place", "component_id"))) for side in "ab")
    apart = left.join(right, (left.shingle == right.shingle)
                      & _within(percent, *_size_and_position("place_a"), *_size_and_position("place_b"))
                      & F.expr("id_a > id_b and component_id_a <> component_id_b"))
    apart = apart.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    apart = saved(_promising(apart, usable, percent))
    groups = components(links.unionByName(_linked(apart, docs, shingle, percent)))
    return marked.join(groups, "id", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))


def one_of_each(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar texts: the one whose
    ``doc_id`` is the smallest.

    All columns stay.  Repeated rows and rows that share a ``doc_id`` are one
    document, of which one row stays; rows without a ``doc_id`` all stay.
    """
    found = similar_texts(docs, shingle, percent).groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("rows"))
    marks = found.where("doc_id <> component_id or rows > 1").select(
        "doc_id", (F.col("doc_id") != F.col("component_id")).alias("_left_out"))
    kept = docs.join(marks, "doc_id", "left")
    once = kept.where("_left_out is null").select(*docs.columns)
    repeated = kept.where("not _left_out").dropDuplicates(["doc_id"]).select(*docs.columns)
    return once.unionByName(repeated)
