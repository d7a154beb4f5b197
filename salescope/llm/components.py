"""Distributed union-find: connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.session import materialize

#: A node with more than this part of all links is a hub.
HUB_SHARE = 1_000
#: Links that are stored in one file.
FILE_LINKS = 50_000


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected links (a, b): one row (node, root) per linked node but the roots.

    ``root`` is the component's smallest node. Each pass links every node's larger neighbours to the
    smallest node around it, then every node and its smaller neighbours to the smallest of those; the
    components never change and each becomes a star after a number of passes that grows with the
    logarithm of its size. Links with a null end are left out; no links give no rows.
    """
    links = materialize(
        links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        larger = _with_least(both, 2 * state[0]).filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        # no pass makes more links than there are, and a few links need no more than a few files
        files = 2 + state[0] // FILE_LINKS
        larger = materialize(larger.distinct().coalesce(files))
        smaller = _with_least(larger, larger.count())
        links = smaller.select(F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("least").alias("root"))
        links = materialize(links.distinct().coalesce(files))
        before, state = state, _state(links)
        if state == before:
            break
    return links


def _with_least(links: DataFrame, total: int) -> DataFrame:
    """Every link with ``least``, the smallest node at or around its ``node``.

    A node that holds over a thousandth of the ``total`` links would fill the task that it is dealt to. There
    are at most a thousand of those, so they are broadcast, and their links stay where they are.
    """
    least = links.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"), (F.count("*") * HUB_SHARE > total).alias("hub"))
    hubs = F.broadcast(least.filter("hub").select(F.col("node").alias("hub"), F.col("least").alias("hub_least")))
    marked = links.join(hubs, F.col("node") == F.col("hub"), "left")
    others = marked.filter("hub IS NULL").select("node", "root").join(least.filter("NOT hub").select("node", "least"), "node")
    return marked.filter("hub IS NOT NULL").select("node", "root", F.col("hub_least").alias("least")).unionByName(others)


def _state(links: DataFrame) -> tuple:
    """Number of links and a checksum of them."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
