"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import saved


#: A node with more than one in so many links is a hub; there can't be more than twice as many hubs.
HUB_SHARE = 500


def _with_smallest(links: DataFrame, smallest: DataFrame, n_links: int) -> DataFrame:
    """Add to each link the smallest node ``m`` around its end ``a``, from ``smallest(a, m, n)``.

    The links of a hub would all meet in one task.  Hubs are few, so theirs is
    sent to every task instead, and their links stay where they are.
    """
    is_hub = F.col("n") > max(n_links // HUB_SHARE, 1)
    hubs = F.broadcast(smallest.where(is_hub).select(F.col("a").alias("hub"), F.col("m").alias("hub_m")))
    marked = links.join(hubs, F.col("a") == F.col("hub"), "left")
    others = marked.where("hub IS NULL").select("a", "b").join(smallest.where(~is_hub).select("a", "m"), "a")
    return others.unionByName(marked.where("hub IS NOT NULL").select("a", "b", F.col("hub_m").alias("m")))


def _large_star(links: DataFrame, n_links: int) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"), F.count("*").alias("n"))
    return _with_smallest(both.where("b > a"), smallest, n_links).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them.

    Hubs need no care here: the step before has linked their larger neighbours to a smaller node.
    """
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("m"))
    return down.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(smallest.select("a", F.col("m").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it can reach.

    ``links`` has two columns ``a`` and ``b``; direction, repeats and links of
    a node to itself don't matter, and links with a null end are ignored.
    Returns ``node`` and ``component`` for nodes that have a smaller one in
    reach.  Each round is a few joins on nodes; its links are written to shared
    storage.  Rounds go on until the links stay as they are, which takes about
    the logarithm of the longest path.
    """
    links, before = saved(links.select("a", "b").where("a != b").distinct(), "links"), None
    n_links = links.count()
    while True:
        links = saved(_small_star(_large_star(links, n_links)).distinct(), "links")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, n_links = now, now[0]
