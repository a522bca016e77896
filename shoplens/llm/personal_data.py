"""Personal data in texts: patterns, and terms that give a protected value away.

Emails, addresses, card and phone numbers are found by pattern.  A word that
keeps appearing near one protected value, and hardly anywhere else, reveals it
even when the value itself is masked.  Over the whole corpus the information
that a term gives about a value is ``log(p(term, value) / p(term) p(value))``;
in full knowledge it equals the value's own information content ``-log
p(value)``.  Terms that disclose at least a set share of it are masked too,
wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words
from ..workspace import in_small_batches, saved
from .decontamination import row_hash
from .hash_filter import hash_filter, may_hold

KINDS = ("email", "ip", "card", "phone", "term")
#: Words on each side of a protected value that count as its surroundings.
NEAR = 5
#: Share of a value's information content that a term may not disclose.
DISCLOSURE = 0.8
#: Different texts in which a term must stand near a value: fewer are chance.
SUPPORT = 3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# the look-behind keeps a failed run of digits from being tried again at each digit
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _passes_luhn(digits: list[int]) -> bool:
    return sum(d if i % 2 == 0 else _DOUBLED[d] for i, d in enumerate(reversed(digits))) % 10 == 0


def protected_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of emails, IP addresses, cards and phones, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = [int(c) for c in m[0] if c not in " -"]
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _terms_near(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """Value hash, term hash, start and end of the words around each span."""
    raw = text.encode()
    found = words.words(np.frombuffer(raw, dtype=np.uint8), np.array([0, len(raw)]), words.ALPHANUMERIC)
    # byte positions to code points
    point = np.cumsum(np.frombuffer(raw, dtype=np.uint8) & 0xC0 != 0x80)
    start, end = point[found.start] - 1, point[found.end - 1]
    covered = np.zeros(len(start), dtype=bool)
    for a, _, b in spans:
        covered |= (start < b) & (end > a)
    letters = np.array([text[a:b].isalpha() and b - a > 2 for a, b in zip(start.tolist(), end.tolist())], dtype=bool)
    terms = np.flatnonzero(~covered & letters)
    for a, kind, b in spans:
        value = "".join(c for c in text[a:b].lower() if c not in " ().-+") if kind > 1 else text[a:b].lower()
        name = np.frombuffer(f"{kind}{value}".encode(), dtype=np.uint8)
        code = words.words(name, np.array([0, len(name)]), words.alphabet(b"")).hash.view(np.int64)[0]
        i, j = np.searchsorted(start[terms], a), np.searchsorted(start[terms], b)
        for t in (*terms[max(0, i - NEAR) : i], *terms[j : j + NEAR]):
            yield int(code), int(found.hash[t : t + 1].view(np.int64)[0]), int(start[t]), int(end[t])


def _detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = pa.struct([(n, pa.int64()) for n in ("value", "term", "start", "end")])
    for batch in batches:
        spans, near = [], []
        for text in batch.column(3).to_pylist():
            found = protected_spans(text or "")
            spans.append([{"start": a, "kind": k, "end": b} for a, k, b in found])
            near.append([dict(zip(("value", "term", "start", "end"), t)) for t in _terms_near(text, found)]
                        if found else [])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3],
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))),
             pa.array(near, pa.list_(place))],
            ["doc_id", "row", "copy", "spans", "near"])


def _document_counts(texts: DataFrame, held: np.ndarray) -> DataFrame:
    """``term, texts``: how many texts hold each word that ``held`` lets through."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in words.pieces(batch.column(0)):
                found = words.words(*words.text_bytes(batch.column(0).slice(a, b - a)), words.ALPHANUMERIC)
                kept = may_hold(held, found.hash)
                _, term = words.distinct(found.text[kept], found.hash[kept])
                term, n = np.unique(term, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n)], ["term", "texts"])

    return texts.select("text").transform(in_small_batches).mapInArrow(count, "term long, texts long").groupBy("term").agg(
        F.sum("texts").alias("texts"))


def _occurrences(texts: DataFrame, held: np.ndarray) -> DataFrame:
    """``row, term, start, end`` of every word that ``held`` lets through, in code points."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in words.pieces(batch.column(1)):
                data, offsets = words.text_bytes(batch.column(1).slice(a, b - a))
                found = words.words(data, offsets, words.ALPHANUMERIC)
                kept = np.flatnonzero(may_hold(held, found.hash))
                point = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
                text = found.text[kept]
                first = point[offsets[text]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a).take(pa.array(text, pa.int64())),
                     pa.array(found.hash[kept].view(np.int64)), pa.array(point[found.start[kept]] - first, pa.int64()),
                     pa.array(point[found.end[kept]] - first, pa.int64())],
                    ["row", "term", "start", "end"])

    return texts.select("row", "text").transform(in_small_batches).mapInArrow(find, "row long, term long, start long, end long")


def find_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE, support: int = SUPPORT) -> DataFrame:
    """``doc_id, row, spans`` for every row of ``docs``; ``row`` is ``row_hash()``.

    ``spans`` holds ``start, kind, end`` in code points, end exclusive, ordered
    by start and kind, where kind is an index in ``KINDS``.  A term counts as
    revealing if it stands near one value in at least ``support`` different
    texts and discloses at least the share ``disclosure`` of that value; then
    it is found everywhere, also far from the value and in texts without it.

    Null and empty texts have no spans.  Repeated rows give repeated results
    and count once as evidence.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_hash().alias("row"),
                       F.xxhash64("text").alias("copy"), "text")
    found = saved(rows.transform(in_small_batches).mapInArrow(
        _detect, "doc_id long, row long, copy long, spans array<struct<start:long,kind:int,end:long>>, "
        "near array<struct<value:long,term:long,start:long,end:long>>"))
    near = found.select("row", "copy", F.explode("near").alias("at")).select("row", "copy", "at.*")
    # counts are of documents; copies of one text are no further evidence
    together = (near.select("row", "copy", "value", "term").distinct().groupBy("value", "term")
                .agg(F.count("*").alias("both"), F.count_distinct("copy").alias("differing"))
                .where(F.col("differing") >= support))
    values = near.select("row", "value").distinct().groupBy("value").agg(F.count("*").alias("with_value"))
    counts = _document_counts(docs, hash_filter(together, F.col("term")))
    total = F.lit(float(max(found.count(), 2)))
    known = F.log(F.col("both") * total / (F.col("texts") * F.col("with_value"))) / F.log(total / F.col("with_value"))
    revealing = saved(together.join(values, "value").join(counts, "term")
                 .where(F.col("with_value") < total).where(known >= disclosure).select("term").distinct())
    term = F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end")
    terms = (_occurrences(rows, hash_filter(revealing, F.col("term"))).join(revealing, "term")
             .groupBy("row").agg(F.collect_set(term).alias("terms")))
    # a word inside an address is masked with it
    apart = F.filter("terms", lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (s["end"] > t["start"])))
    return found.join(terms, "row", "left").select(
        "doc_id", "row",
        F.when(F.col("terms").isNull(), F.col("spans"))
        .otherwise(F.array_sort(F.concat("spans", apart.cast("array<struct<start:long,kind:int,end:long>>"))))
        .alias("spans"))


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` generalised to its kind, as in ``[email]``.

    Revealing terms become ``[term]``; everything else stays as it is, and so
    do rows without personal data.  Column order and other columns stay.
    """
    found = (find_personal_data(docs).where(F.size("spans") > 0)
             .select(F.col("row").alias("_row"), F.col("spans").alias("_spans")).dropDuplicates(["_row"]))

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(at).to_pylist(), batch.column(-1).to_pylist()):
                if spans:
                    parts, done = [], 0
                    for span in spans:
                        if span["start"] >= done:
                            parts += [text[done : span["start"]], f"[{KINDS[span['kind']]}]"]
                        done = max(done, span["end"])
                    text = "".join(parts) + text[done:]
                texts.append(text)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names)

    names = docs.columns
    at = names.index("text")
    joined = docs.withColumn("_row", row_hash()).join(found, "_row", "left").select(*names, "_spans")
    return joined.transform(in_small_batches).mapInArrow(mask, docs.schema)
