"""Allow and block rules for URLs, looked up in a cascade of Bloom filters.

A rule names a host and the beginning of a path.  Every URL asks for each rule
that could fit it: the ends of its host and the beginnings of its path, in the
sizes that rules have.  The first filter holds the rules.  All URLs of the
corpus are known, so the wrong answers it gives are known too; the second
filter holds those, the third the rules that the second one gets wrong, and so
on until no answer is wrong.  Answers are then exact for the whole corpus, and
URLs are judged where they are read: nothing is joined or shuffled.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import saved

#: Most rules; their filters then take a few megabytes in each task.
RULES = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Bloom(NamedTuple):
    """Bits of one filter, 64 a word, and how many of them a key sets."""

    words: list[int]
    hashes: int

    def holds(self, key: Column, level: int) -> Column:
        """Whether all bits of ``key`` are set."""
        # as text, so that the optimizer turns the words into one constant
        words = F.split(F.lit(" ".join(map(str, self.words))), " ").cast("array<bigint>")

        def is_set(i: Column) -> Column:
            at = _bit(key, level, i, len(self.words))
            return F.getbit(F.get(words, F.shiftright(at, 6).cast("int")), at.bitwiseAND(63).cast("int")) == 1

        return F.forall(F.array(*map(F.lit, range(self.hashes))), is_set)


def _bit(key: Column, level: int, i: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), i), F.lit(64 * words))


def bloom(keys: DataFrame, level: int, n: int, others: int) -> Bloom:
    """A filter that holds ``keys`` (column ``key``, ``n`` rows) and lets through
    about one in 16 of as many other keys, however many ``others`` there are."""
    hashes = max(0, math.ceil(math.log2(max(others, 1) / n))) + 4
    size = max(1, math.ceil(1.45 * hashes * n / 64))
    bits = keys.select(F.explode(F.transform(F.array(*map(F.lit, range(hashes))), lambda i: _bit(
        F.col("key"), level, i, size))).alias("bit"))
    word = F.shiftright("bit", 6).cast("int").alias("word")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit").bitwiseAND(63).cast("int"))
    words = [0] * size
    for at, value in bits.groupBy(word).agg(F.bit_or(mask)).collect():
        words[at] = value
    return Bloom(words, hashes)


def cascade(listed: DataFrame, universe: DataFrame, size: int) -> list[Bloom]:
    """Filters that tell exactly which keys of ``universe`` are in ``listed``.

    Both have a column ``key``; ``size`` is about the number of keys in
    ``universe``, which may repeat and is read once.
    """
    inside, outside, levels = saved(listed.select("key").distinct()), universe.select("key"), []
    n, others = inside.count(), size
    while n:
        levels.append(bloom(inside, len(levels), n, others))
        wrong = outside.where(levels[-1].holds(F.col("key"), len(levels) - 1))
        if len(levels) == 1:
            wrong = wrong.distinct().join(inside, "key", "left_anti")
        inside, outside, others = saved(wrong), inside, n
        n = inside.count()
    return levels


def is_listed(levels: list[Bloom], key: Column) -> Column:
    """Whether ``key``, one of the universe that ``levels`` were built for, is listed."""
    found = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        found = F.when(levels[i].holds(key, i), found).otherwise(F.lit(i % 2 == 1))
    return found


def _located(pages: DataFrame) -> DataFrame:
    """``page_id, host, path`` of every URL."""
    rest = F.when(F.contains("url", F.lit("://")), F.expr("substr(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1)
    # a generator keeps the optimizer from parsing the URL again for every rule
    once = lambda df, *values: df.select("page_id", F.inline(F.array(F.struct(*values))))
    return once(once(pages.select("page_id", "url"), F.coalesce(rest, F.lit("")).alias("rest")),
                host.alias("host"), path.alias("path"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for the ``url`` of every page.

    ``rules`` has ``verdict, host`` and ``path``, at most RULES rows.  A rule
    fits its host and all subdomains if the URL's path starts with the rule's;
    the longest (host and path together) wins, then the one with the longer
    host, then the verdict that sorts last, so ``block`` beats ``allow``.
    ``rule`` is host and path of that rule; without one it is null and the
    verdict is ``otherwise``.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A-Z in lower case, and the path what follows up to ``?``, ``#``
    or the end.  Both are empty for a URL that is null or has no ``://``.
    Repeated pages give repeated rows; other columns are ignored.
    """
    rules = rules.where("verdict is not null and host is not null").select(
        "verdict", F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"))
    if rules.count() > RULES:
        raise ValueError(f"more than {RULES} rules")
    shapes = rules.select("verdict", F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("size")).distinct().collect()
    urls = _located(pages)
    if not shapes:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    asked_for = pages.count() * len(shapes)
    shapes = F.array(*(F.struct(F.lit(s.verdict).alias("verdict"), F.lit(s.labels).alias("labels"), F.lit(s["size"]).alias("size"))
                       for s in shapes))

    def asked(shape: Column) -> Column:
        host = F.call_function("substring_index", F.col("host"), F.lit("."), -shape["labels"])
        rule = F.concat(host, F.substr("path", F.lit(1), shape["size"]))
        return F.struct(F.length(rule).alias("length"), F.length(host).alias("of_host"), shape["verdict"].alias("verdict"),
                        rule.alias("rule"))

    spelled = lambda verdict, rule: F.concat(verdict, F.lit(" "), rule)
    asks = F.transform(shapes, asked)
    universe = urls.select(F.explode(asks).alias("a")).select(spelled(F.col("a.verdict"), F.col("a.rule")).alias("key"))
    listed = rules.select(spelled(F.col("verdict"), F.concat("host", "path")).alias("key"))
    levels = cascade(listed, universe, asked_for)
    best = F.array_max(F.filter(asks, lambda a: is_listed(levels, spelled(a["verdict"], a["rule"]))))
    found = urls.select("*", F.explode(F.array(best)).alias("best"))
    return found.select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
