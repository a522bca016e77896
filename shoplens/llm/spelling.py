"""Groups of spelling variants: words that one typing error separates.

Two words differ by one replaced letter if they agree before it and after it,
and by one inserted letter if the longer one, without it, is the other.  So
each word is cut in two at every place, once with and once without the letter
there, and both parts become nodes of tries, one read forwards and one
backwards.  Nodes have numbers, and words that meet under the same pair of
numbers are neighbours: all of them, and no others.

At most one word of an alphabet's size meets under a pair for each letter, so
no group grows with the number of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import saved

#: Letters of words: Latin ones up to U+00FF.
LETTERS = r"A-Za-zÀ-ÿ"
#: Bytes of a path that are its node's number; longer ones are numbered in a dictionary.
SPELLED = 7


def count_words(docs: DataFrame, shortest: int = 5, support: int = 3) -> DataFrame:
    """``word, n`` for words of at least ``shortest`` letters that occur ``support`` times.

    Words are runs of LETTERS in ``text`` with A-Z in lower case; null texts
    have none.
    """
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.split(lowered, f"[^{LETTERS}]+")).alias("word"))
    return (words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= support))


def _before(i: Column) -> Column:
    return F.substr("word", F.lit(1), i)


def _from(i: Column) -> Column:
    return F.substr("word", i + 1)


def _with_nodes(words: DataFrame) -> DataFrame:
    """``words`` with ``numbers``, a map from its longer beginnings and endings to their nodes.

    A node near a root needs none: the bytes on its path are its number.
    """
    places = F.sequence(F.lit(1), F.length("word"))
    parts = F.array_distinct(F.concat(F.transform(places, _before), F.transform(places, lambda i: _from(i - 1))))
    long = words.select("word", F.explode(F.filter(parts, lambda p: F.octet_length(p) > SPELLED)).alias("part"))
    nodes = saved(long.select("part").distinct().withColumn("node", F.monotonically_increasing_id() + (1 << 8 * SPELLED)))
    numbers = long.join(nodes, "part").groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("part", "node"))).alias("numbers"))
    return words.join(numbers, "word", "left")


def _node(part: Column) -> Column:
    spelled = F.coalesce(F.conv(F.hex(part), 16, 10).cast("long"), F.lit(0))
    return F.when(F.octet_length(part) <= SPELLED, spelled).otherwise(F.element_at("numbers", part))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best`` for every word of ``words`` (``word, n``) with neighbours.

    Neighbours differ by exactly one inserted, deleted or replaced code point;
    ``best`` is the one with the largest ``n``, of several the smallest.
    """
    # without: the letter at the place is left out; first: no equal letter stands before it,
    # so a word without one of two equal letters is met once
    places = F.sequence(F.lit(0), F.length("word"))
    whole = F.transform(places, lambda i: F.struct(
        _node(_before(i)).alias("head"), _node(_from(i)).alias("tail"), F.lit(False).alias("without"), F.lit(False).alias("first")))
    cut = F.transform(F.slice(places, F.lit(1), F.length("word")), lambda i: F.struct(
        _node(_before(i)).alias("head"), _node(_from(i + 1)).alias("tail"), F.lit(True).alias("without"),
        ((i == 0) | (F.substr("word", i, F.lit(1)) != F.substr("word", i + 1, F.lit(1)))).alias("first")))
    pairs = _with_nodes(words).select("word", "n", F.inline(F.concat(whole, cut)))
    met = pairs.groupBy("head", "tail").agg(F.collect_list(F.struct("word", "n", "without", "first")).alias("met"))

    def others(w: Column) -> Column:
        fits = lambda o: (w["without"] & o["without"] & (w["word"] != o["word"])) | (
            w["first"] & ~o["without"]) | (o["first"] & ~w["without"])
        return F.transform(F.filter("met", fits), lambda o: F.struct((-o["n"]).alias("less"), o["word"].alias("word")))

    found = met.where(F.size("met") > 1).select(F.inline(F.transform("met", lambda w: F.struct(
        w["word"].alias("word"), others(w).alias("near")))))
    return (found.where(F.size("near") > 0).groupBy("word")
            .agg(F.sum(F.size("near")).cast("long").alias("n_near"), F.min(F.array_min("near")).alias("best"))
            .select("word", "n_near", F.struct(F.col("best.word").alias("word"), (-F.col("best.less")).alias("n")).alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``forms`` (``word, form``): the last word that forms lead to.

    Each round doubles the steps taken, so few are needed.
    """
    links = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        links = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            return links


def variant_groups(words: DataFrame, times: float = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words``.

    ``words`` has different, non-null words in ``word`` and their frequencies in
    ``n`` (see ``count_words``).  A word's ``form`` is the most frequent word
    that differs from it by one code point, of several the smallest, if it is
    at least ``times`` as frequent; else it is null.  ``root`` is where forms
    lead in the end, the word itself without one.  ``n_near`` counts all words
    that differ by one code point.  No words give no rows; other columns are
    ignored.
    """
    words = saved(words.select("word", F.col("n").cast("long").alias("n")))
    near = words.join(near_words(words), "word", "left")
    frequent = F.col("best.n") >= times * F.col("n")
    found = saved(near.select("word", F.when(frequent, F.col("best.word")).alias("form"), "n",
                              F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                              F.when(frequent, F.col("best.n")).alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
