"""Connected groups of things that share something, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.workspace import saved


def components(edges: DataFrame) -> DataFrame:
    """``id, component_id`` for every id in ``edges`` (columns ``a``, ``b``).

    ``component_id`` is the smallest id reachable.  Each round points every
    neighbour at the smallest id that a node sees, first upwards and then
    downwards, until only stars are left; the number of rounds grows with the
    logarithm of the longest chain.  Minimums are taken before rows move, and
    the joins are plain ones that Spark can split at hot ids.  Edges with a
    null end or equal ends are ignored.
    """
    links = saved(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        up = both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(down.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    member = links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    root = links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return member.unionByName(root)


def grouped_by_shared(pairs: DataFrame, member: str, shared: str) -> DataFrame:
    """Groups of members that chains of ``shared`` values connect.

    One row per ``member`` of ``pairs`` with ``group_id`` (the smallest member
    reachable), and the group's numbers of ``members`` and of ``shared``
    values.  A row whose ``shared`` is null only names its member.  Every value
    links its members to the smallest one, so a value with n members gives n
    links, not n * n.
    """
    rows = saved(pairs.select(F.col(member).alias("id"), F.col(shared).alias("by")).distinct())
    least = rows.where("by is not null").groupBy("by").agg(F.min("id").alias("a"))
    links = rows.join(least, "by").select("a", F.col("id").alias("b"))
    found = rows.select("id").distinct().join(components(links), "id", "left") \
        .select("id", F.coalesce("component_id", "id").alias("group_id"))
    found = saved(found)
    members = found.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))
    # all members of a value are in one group: its smallest one tells which
    values = least.join(found, F.col("a") == F.col("id")).groupBy("group_id").agg(F.count(F.lit(1)).alias("values"))
    sizes = members.join(values, "group_id", "left").select(
        "group_id", "members", F.coalesce("values", F.lit(0)).alias("values"))
    return found.join(sizes, "group_id").select(F.col("id").alias(member), "group_id", "members", "values")
