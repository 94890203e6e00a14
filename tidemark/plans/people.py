"""People behind devices: devices that share accounts belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.storage import OwnFolders


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    """``node, leader``: of each node and its neighbours, the one whose hash is least."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    rank = F.xxhash64("b", F.lit(seed))
    best = both.groupBy("a").agg(F.min_by("b", rank).alias("other"), F.min(rank).alias("least"))
    own = F.xxhash64("a", F.lit(seed)) <= F.col("least")
    return best.select(F.col("a").alias("node"), F.when(own, F.col("a")).otherwise(F.col("other")).alias("leader"))


def _follow(nodes: DataFrame, leaders: DataFrame) -> DataFrame:
    """``nodes`` with the leaders of their leaders, where these have one."""
    leaders = leaders.select(F.col("node").alias("__node"), F.col("leader").alias("__leader"))
    found = nodes.join(leaders, F.col("leader") == F.col("__node"), "left")
    return found.select("node", F.coalesce("__leader", "leader").alias("leader"))


def connected(edges: DataFrame, folders: OwnFolders) -> DataFrame:
    """``node, leader`` for every node of ``edges`` (``a``, ``b``): nodes have
    the same leader exactly if edges connect them.

    In each pass every node gives its edges to a leader among its neighbours,
    chosen by a hash that changes from pass to pass.  So the graph shrinks by a
    constant share each time, also where it is one long chain, and all passes
    together cost little more than the first.
    """
    edges, place = folders.store(edges.where("a <> b").distinct(), "edges")
    passes = []
    while not edges.isEmpty():
        leaders, folder = folders.store(_leaders(edges, len(passes)), "leaders")
        passes.append((leaders, folder))
        at = {end: leaders.select(F.col("node").alias(end), F.col("leader").alias(f"to_{end}")) for end in "ab"}
        moved = edges.join(at["a"], "a").join(at["b"], "b")
        moved = moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        done, (edges, place) = place, folders.store(moved.where("a <> b").distinct(), "edges")
        folders.remove(done)
    if not passes:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("leader"))
    folders.remove(place)
    found = passes[-1][0]
    for leaders, _ in reversed(passes[:-1]):
        found = _follow(leaders, found)
    found, _ = folders.store(found, "connected")
    for _, folder in passes:
        folders.remove(folder)
    return found


def link_devices(uses: DataFrame) -> DataFrame:
    """``device, person, n_devices, n_accounts`` for every device of ``uses``
    (``device``, ``account``).

    Devices with a common account have the same person, and so have all that
    are linked over any number of steps; ``person`` is the smallest of them.  A
    device without account is a person alone; rows without device are ignored.
    Device and account numbers are separate.
    """
    folders = OwnFolders(uses.sparkSession)
    uses, _ = folders.store(uses.where("device IS NOT NULL").select("device", "account").distinct(), "uses")
    shared = uses.where("account IS NOT NULL").groupBy("account").agg(
        F.min("device").alias("b"), F.max("device").alias("__last")
    )
    edges = uses.join(shared.where("b < __last"), "account").select(F.col("device").alias("a"), "b")
    leaders = connected(edges, folders).withColumnRenamed("node", "device")
    led = uses.join(leaders, "device", "left").withColumn("leader", F.coalesce("leader", "device"))
    people = led.groupBy("leader").agg(
        F.min("device").alias("person"),
        F.countDistinct("device").alias("n_devices"),
        F.countDistinct("account").alias("n_accounts"),
    )
    return led.select("device", "leader").distinct().join(people, "leader").drop("leader")
