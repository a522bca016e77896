"""License notices in texts, by MinHash bands over overlapping windows.

Templates are grouped by length; each group searches text windows of its own
length, so a window that holds a template is at least 0.36 similar to it.
``BANDS`` minimums of one row each then agree at least once with a probability
above 0.9999, and the share of the template's shingles in the window decides.
Everything is SQL functions, so the scan stays inside the JVM.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import saved
from .decontamination import row_hash

BANDS = 24
GROWTH = 1.5
STEPS = 4
#: While the templates have at most this many shingles, they are broadcast and
#: only windows that hold one are searched; beyond that all windows are, by a
#: plain join.
KNOWN_SHINGLES = 10_000
#: Texts without any of the templates' telling words are left out before they are
#: cut into words, while at most this many words tell them all.
SEARCHED_WORDS = 100

#: Identifiers that follow "SPDX-License-Identifier:".
SPDX = ["0BSD", "AGPL-3.0", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0",
        "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT",
        "MPL-2.0", "Unlicense", "Zlib"]

_GRANT = "you can redistribute it and/or modify it under the terms of the GNU"
_FEE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: The sentences by which licenses are usually granted, and titles or passages
#: that stand in their full texts and in no other license's.
NOTICES = [
    ("0BSD", f"{_FEE}. The software is provided as is and the author disclaims all warranties"),
    ("AGPL", f"{_GRANT} Affero General Public License"),
    ("AGPL-3.0", "GNU Affero General Public License version 3"),
    ("All rights reserved", "All rights reserved"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Artistic-2.0", "The Artistic License 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("EPL-2.0", "Eclipse Public License v 2.0"),
    ("GPL-2.0", "GNU General Public License version 2"),
    ("GPL-3.0", "GNU General Public License version 3"),
    ("GPL", f"{_GRANT} General Public License"),
    ("ISC", f"{_FEE}, provided that the above copyright notice and this permission notice appear in all copies"),
    ("LGPL", f"{_GRANT} Lesser General Public License"),
    ("LGPL-2.1", "GNU Lesser General Public License version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided as-is, without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software"),
    *((name, f"SPDX-License-Identifier: {name}") for name in SPDX),
]


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates: ``license, text``."""
    return spark.createDataFrame(NOTICES, "license string, text string")


def _words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _once(value: Column) -> Column:
    """``value`` from a one-row generator, so that the optimizer does not copy
    its computation into every expression that uses it."""
    return F.explode(F.array(value))


def with_shingles(texts: DataFrame, size: int) -> DataFrame:
    """``texts`` with the hashes of all ``size``-word sequences of ``words``, in order, for ``words``.

    Fewer words than ``size`` make one shingle, none make none.
    """
    run = lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(size)))
    some = F.when(F.size("words") >= size, F.transform(F.sequence(F.lit(0), F.size("words") - size), run))
    short = F.when(F.size("words") > 0, F.array(F.xxhash64(F.array_join("words", " "))))
    return texts.withColumn("shingles", _once(F.coalesce(some, short))).drop("words")


def telling_words(templates: list[list[str]], size: int, share: float) -> set[str]:
    """Words of which a text must hold one to contain a template.

    Without any of a template's chosen words, more than ``1 - share`` of its
    ``size``-word sequences are missing.
    """
    chosen: set[str] = set()
    for words in templates:
        runs = {tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)}
        missing, rest = len(runs), set(runs)
        for word in sorted(set(words), key=lambda w: (w not in chosen, -len(w), w)):
            rest = {run for run in rest if word not in run}
            chosen.add(word)
            if len(rest) < share * missing:
                break
    return chosen


def _band_keys(kind: Column, shingles: Column) -> Column:
    """One key per band: its number, the length class and the band's minimum.

    Shingle hashes are random, so comparing them after flipping a fixed set of
    bits orders them anew for each band.
    """
    masks = [(0x9E3779B97F4A7C15 * (i + 1)) % (1 << 64) - (1 << 63) for i in range(BANDS)]
    minimum = lambda mask: F.array_min(F.transform(shingles, lambda x: x.bitwiseXOR(F.lit(mask))))
    return F.array(*(F.xxhash64(kind, F.lit(i), minimum(mask)) for i, mask in enumerate(masks)))


def _windows(kind: int, near: Column | None) -> Column:
    """Overlapping windows of ``shingles`` in which any template of the length class fits whole.

    Given the places ``near`` which templates may stand, only windows that hold one of them.
    """
    largest = math.ceil(GROWTH ** (kind + 1))
    step = max(1, -(-largest // STEPS))
    width = largest if step == 1 else largest + step
    if near is None:
        starts = F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(step))
    else:
        first = lambda at: F.greatest(F.ceil((at - width + 1) / step), F.lit(0)).cast("int")
        holding = F.transform(near, lambda at: F.sequence(first(at), F.floor(at / step).cast("int")))
        starts = F.transform(F.array_distinct(F.flatten(holding)), lambda i: i * step)
    return F.transform(starts, lambda at: F.struct(
        F.lit(kind).alias("kind"), at.alias("position"), F.slice("shingles", at + 1, width).alias("window")))


def _short_notices(texts: DataFrame, templates: DataFrame, size: int) -> DataFrame:
    """Word runs of ``texts`` that equal a template of ``size`` words."""
    known = with_shingles(templates, size).select("license", F.col("shingles")[0].alias("run")).distinct()
    return (with_shingles(texts, size).where("shingles is not null")
            .select("doc_id", "row", F.posexplode("shingles").alias("position", "run")).join(known, "run")
            .select("doc_id", "license", "row", F.lit(1.0).alias("containment"), "position"))


def find_licenses(docs: DataFrame, templates: DataFrame, size: int = 5, share: float = 0.8) -> DataFrame:
    """``doc_id, license, containment, position, row`` for every notice found.

    ``templates`` has ``license`` and ``text``.  ``containment`` is the share of
    a template's ``size``-word sequences in the text window that holds most of
    them, at least ``share``; ``position`` is the number of the first word of
    the first such window.  A license with several templates is reported once.
    Templates of fewer than ``size`` words must occur word for word.

    Null, empty and wordless texts match nothing.  Repeated rows count once;
    a null ``doc_id`` or ``license`` stays null.  Other columns are ignored.
    """
    templates = templates.select("license", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.size("words")
    lengths = sorted(r[0] for r in templates.where(length < size).select(length).distinct().collect())
    known = with_shingles(templates.where(length >= size), size)
    kind = F.floor(F.log(F.size("template").cast("double")) / math.log(GROWTH) + 1e-9).cast("int")
    known = known.select("license", F.array_distinct("shingles").alias("template")).withColumn("kind", kind)
    kinds = sorted(r[0] for r in known.select("kind").distinct().collect())
    keys = known.select("license", "template", F.explode(_band_keys(F.col("kind"), F.col("template"))).alias("key"))

    texts = docs.where("text is not null")
    few = [r[0] for r in known.select(F.explode("template")).distinct().limit(KNOWN_SHINGLES + 1).collect()]
    near = None
    if len(few) <= KNOWN_SHINGLES:
        keys = F.broadcast(keys)
        # a window without a template shingle shares no minimum with any template
        listed = F.array(*map(F.lit, few)).cast("array<bigint>")
        near = F.filter(F.sequence(F.lit(0), F.size("shingles") - 1), lambda at: F.array_contains(listed, F.get("shingles", at)))
        telling = telling_words([r.words for r in templates.select("words").distinct().collect()], size, share)
        if len(telling) <= SEARCHED_WORDS:
            lower = F.lower("text")
            texts = texts.where(reduce(Column.__or__, (lower.contains(word) for word in sorted(telling)), F.lit(False)))
    # the texts are read and cut into words once for all lengths of templates
    texts = saved(texts.select(F.col("doc_id").cast("long").alias("doc_id"), row_hash().alias("row"), _words(F.col("text")).alias("words")))
    found = _short_notices(texts, templates.limit(0), size)
    if kinds:
        windows = F.concat(*(_windows(k, near) for k in kinds))
        found = (with_shingles(texts, size).where("shingles is not null").select("doc_id", "row", F.explode(windows).alias("at"))
                 .select("doc_id", "row", "at.*").withColumn("key", F.explode(_band_keys(F.col("kind"), F.col("window")))).join(keys, "key")
                 .withColumn("containment", F.size(F.array_intersect("template", "window")) / F.size("template"))
                 .where(F.col("containment") >= share)
                 .select("doc_id", "license", "row", "containment", "position"))
    for n in lengths:
        found = found.unionByName(_short_notices(texts, templates.where(length == n), n))
    return found.groupBy("doc_id", "license", "row").agg(
        F.max("containment").alias("containment"), F.min("position").alias("position")).select(
        "doc_id", "license", "containment", "position", "row")
