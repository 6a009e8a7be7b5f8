"""Connected components of huge link tables, without bringing links together in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _link_to_smallest(links: DataFrame, upward_only: bool) -> DataFrame:
    """Link the neighbours of every node, and itself, to the smallest of them.

    ``upward_only`` moves just the neighbours that are larger than the node.  The
    smallest neighbour is an ordinary minimum, so nodes with very many links are
    aggregated before they are shuffled.
    """
    smallest = links.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select(F.col("node").alias("centre"), F.least("node", "least").alias("least"))
    moved = links.join(smallest, F.col("node") == F.col("centre"))
    if upward_only:
        found = moved.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        own = smallest.select(F.col("centre").alias("node"), F.col("least").alias("other"))
        found = moved.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(own)
    return found.where("node != other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of ``links``.

    ``links`` has the long columns ``a`` and ``b``; order and repeats do not
    matter.  Nodes alternately hand their larger, then all their smaller
    neighbours to the smallest one, until every node links straight to its
    component's smallest (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014).  The number of links never grows, and each round is
    checkpointed, so lost executors cost at most one round.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    links = links.where("node != other").distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        upward = _link_to_smallest(both, upward_only=True)
        links = _link_to_smallest(upward, upward_only=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("other").alias("node")).distinct()
    return links.select("node", F.col("other").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
