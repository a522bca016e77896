"""A Merkle manifest of a dataset: one digest for all rows, and for every row
the digests by which anybody can check that it belongs to them.

Rows of a group form a binary tree in the order of their keys; the roots of all
groups form another one.  Leaves are cut into aligned blocks of 4096, each of
which one task hashes.  Blocks then exchange roots as in a butterfly network:
in round ``r``, block ``i`` meets the up to 15 blocks that differ from it in
base-16 digit ``r`` alone, and each of them hashes the ancestors that they
share.  So every block learns its way up to the root without a second pass
down, no task ever sees more than one block or 16 roots, and the number of
rounds is the logarithm of the number of blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import saved

#: Tree levels inside a block and in one exchange.
BLOCK_LEVELS, ROUND_LEVELS = 12, 4
_BLOCK, _MEET = 1 << BLOCK_LEVELS, 1 << ROUND_LEVELS


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 (lowercase hex) of the values' texts, each after its UTF-8 length
    and a colon; null is ``-``.  Different rows never spell the same input."""
    spelled = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
               for text in (c.cast("string") for c in columns)]
    return F.sha2(F.concat(*spelled), 256)


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests on a path, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _parents(nodes: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.call_function("shiftright", F.size(nodes) - 1, F.lit(1)))
    return F.transform(pairs, lambda i: F.sha2(
        F.concat(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))), 256))


def _first(steps: Column, most: int) -> Column:
    """0, 1, ... up to ``steps``, exclusive; ``most`` at most."""
    return F.slice(F.array(*map(F.lit, range(most))), F.lit(1), F.greatest(F.least(steps, F.lit(most)), F.lit(0)))


def _levels(nodes: Column, steps: Column) -> Column:
    """``nodes``, their parents and so on, one array for each level."""
    return F.aggregate(steps, F.array(nodes), lambda levels, _: F.concat(
        levels, F.array(_parents(F.element_at(levels, -1)))))


def _siblings(levels: Column, steps: Column, at: Column) -> Column:
    """For each level, what stands left and right of node ``at``'s ancestor in its pair."""
    def pair(level: Column) -> Column:
        nodes, i = F.get(levels, level), F.call_function("shiftright", at, level)
        odd = i.bitwiseAND(1) == 1
        return F.struct(F.when(odd, F.get(nodes, i - 1)).otherwise("").alias("left"),
                        F.when(odd, "").otherwise(F.coalesce(F.get(nodes, i + 1), F.lit(""))).alias("right"))
    return F.transform(steps, pair)


def _numbered(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their place in their lot and the lot's ``n``.

    Rows are sorted over all partitions; only counts per partition and lot are
    added up to find where each partition starts.
    """
    rows = saved(nodes.repartitionByRange("lot", "key", "leaf").sortWithinPartitions("lot", "key", "leaf")
                 .withColumn("id", F.monotonically_increasing_id())).withColumn("part", F.shiftright("id", 33))
    before = Window.partitionBy("lot").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("lot", "part").agg(F.min("id").alias("first"), F.count("*").alias("here"))
              .withColumn("before", F.coalesce(F.sum("here").over(before), F.lit(0)))
              .withColumn("n", F.sum("here").over(Window.partitionBy("lot"))))
    return rows.join(starts, ["lot", "part"]).withColumn("place", F.col("id") - F.col("first") + F.col("before"))


def _tree(nodes: DataFrame) -> DataFrame:
    """Blocks of the trees over ``nodes`` (``lot, key, leaf, row``), one tree a lot.

    Every block has its ``members`` in order, the tree's ``height`` and
    ``root``, and the ``path`` from the block's own root up to it.
    """
    member = F.struct("place", "leaf", "row")
    height = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
    blocks = (_numbered(nodes).groupBy("lot", "n", F.shiftright("place", BLOCK_LEVELS).alias("block"))
              .agg(F.sort_array(F.collect_list(member)).alias("members")).withColumn("height", height))
    leaves, steps = F.transform("members", lambda m: m["leaf"]), _first(F.col("height"), BLOCK_LEVELS)
    blocks = saved(blocks.withColumn("root", F.get(F.element_at(_levels(leaves, steps), -1), F.lit(0))))
    ways = blocks.select("lot", "block", "height", F.shiftright(F.col("n") - 1, BLOCK_LEVELS).alias("last"), "root",
                         F.expr("cast(array() as array<struct<left:string,right:string>>)").alias("path"))
    last = ways.agg(F.max("last")).first()[0] or 0
    done, span = BLOCK_LEVELS, 1
    while span <= last:
        ways = _exchange(ways, span, done)
        done, span = done + ROUND_LEVELS, span * _MEET
    return blocks.drop("root").join(ways.select("lot", "block", "path", "root"), ["lot", "block"])


def _exchange(ways: DataFrame, span: int, done: int) -> DataFrame:
    """One round: subtrees of ``span`` blocks meet the others below their next common ancestor.

    Each of a subtree's blocks meets its counterpart in the others.  Where the
    last subtree has fewer blocks, they stand in for the missing ones too.
    """
    subtree, slot = F.floor(F.col("block") / span).cast("long"), F.col("block") % span
    whole = F.floor(F.col("last") / span).cast("long")
    short = (subtree == whole) & (whole > 0)
    slots = F.when(short, F.sequence(slot, F.lit(span - 1).cast("long"), F.col("last") % span + 1)).otherwise(F.array(slot))
    sent = ways.select("lot", "height", "last", subtree.alias("subtree"), "root", "block", "path",
                       F.posexplode(slots).alias("copy", "slot"))
    own = F.struct("block", "path")
    met = sent.groupBy("lot", "height", "last", F.shiftright("subtree", ROUND_LEVELS).alias("common"), "slot").agg(
        F.sort_array(F.collect_list(F.struct(
            (F.col("subtree") % _MEET).cast("int").alias("digit"), "root",
            F.when(F.col("copy") == 0, own).alias("own")))).alias("met"))
    steps = _first(F.col("height") - done, ROUND_LEVELS)
    met = met.withColumn("levels", _levels(F.transform("met", lambda m: m["root"]), steps))
    return (met.select("lot", "height", "last", "levels", F.explode("met").alias("m")).where("m.own is not null")
            .select("lot", "m.own.block", "height", "last", F.get(F.element_at("levels", -1), F.lit(0)).alias("root"),
                    F.concat("m.own.path", _siblings(F.col("levels"), steps, F.col("m.digit"))).alias("path")))


def _opened(blocks: DataFrame, above: Column) -> DataFrame:
    """One row for each member: its ``row`` and its path, continued by ``above``."""
    leaves, steps = F.transform("members", lambda m: m["leaf"]), _first(F.col("height"), BLOCK_LEVELS)
    within = lambda m: F.concat(_siblings(
        F.col("levels"), steps, (m["place"] % _BLOCK).cast("int")), F.col("upper"))
    return (blocks.withColumn("levels", _levels(leaves, steps)).withColumn("upper", F.concat("path", above))
            .withColumn("member", F.explode(F.transform("members", lambda m: F.struct(m["row"].alias("row"), within(m).alias("path")))))
            .drop("path").select("*", "member.row", "member.path"))


def build_manifest(rows: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with the columns ``path, subroot`` and ``root``.

    ``leaf`` names the column with each row's digest (see ``row_digest``).
    Rows of one ``group`` stand in the order of ``key``, nulls first, then of
    their digests; two neighbours at a time become one digest, and a last one
    without a neighbour is hashed alone, until one is left, the ``subroot``.
    The subroots, in the order of their groups' texts with null first, become
    the ``root`` in the same way.  ``path`` lists, from the leaf to the root,
    what stands ``left`` and ``right`` of it in each pair (``''`` for nothing).

    Repeated rows are leaves of their own.  No rows give no rows.  Columns of
    ``rows`` that are called like the new ones are replaced.
    """
    rows = rows.drop("path", "subroot", "root")
    lot = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    lower = _tree(rows.select(lot.alias("lot"), F.col(key).alias("key"), F.col(leaf).alias("leaf"), F.struct("*").alias("row")))
    tops = saved(lower.where("block = 0").select("lot", F.col("root").alias("leaf")))
    upper = _opened(_tree(tops.select(F.lit("").alias("lot"), F.col("lot").alias("key"), "leaf", F.struct("lot").alias("row"))),
                    F.expr("cast(array() as array<struct<left:string,right:string>>)"))
    upper = upper.select("row.lot", F.col("path").alias("above"), F.col("root").alias("top"))
    found = _opened(lower.join(upper, "lot"), F.col("above"))
    return found.select("row.*", "path", F.col("root").alias("subroot"), F.col("top").alias("root"))
