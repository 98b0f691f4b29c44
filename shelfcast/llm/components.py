"""Connected components by randomised contraction, using only DataFrame operations.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each round
points every node to its minimum neighbour in a pseudo-random order, follows those pointers for a
few hops, and merges the node into the one it reaches. The graph shrinks by a constant factor
regardless of its topology. No step collects a whole component, or a node's links, in one task.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfcast.llm.frames import store, store_and_count

_HOPS = 3
# The tables shrink every round, so the number of output partitions scales with the link count.
_LINKS_PER_TASK = 50_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return the ``component`` of each linked ``node``, identified by one of its member nodes.

    ``links`` has the columns ``a`` and ``b``, of any orderable type. Self-loops and links with a
    null endpoint are ignored.
    """
    links, num_links = store_and_count(links.select("a", "b").filter("a != b"))
    round_mappings, partition_counts = [], []
    while num_links:
        partition_counts.append(ceil(num_links / _LINKS_PER_TASK))
        mapping = parents = store(
            _min_neighbours(links, seed=len(round_mappings)).coalesce(
                partition_counts[-1]
            )
        )
        for _ in range(_HOPS - 1):
            mapping = relabel(mapping, "component", parents)
        round_mappings.append(store(mapping.coalesce(partition_counts[-1])))
        links, num_links = store_and_count(
            _contract_edges(links, round_mappings[-1]).coalesce(partition_counts[-1])
        )
    if not round_mappings:
        return links.toDF("node", "component")
    components = round_mappings.pop()
    for mapping in reversed(round_mappings):
        components = relabel(mapping, "component", components)
    return (
        store(components.coalesce(partition_counts[0]))
        if round_mappings
        else components
    )


def with_links(components: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``components`` incrementally updated with additional ``links``."""
    mapping = connected_components(
        relabel(relabel(links, "a", components), "b", components)
    )
    new_nodes = mapping.join(components, "node", "left_anti")
    return relabel(components, "component", mapping).unionByName(new_nodes)


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component. Unlinked nodes are left unchanged."""
    labels = components.select(
        col("node").alias("_node"), col("component").alias("_label")
    )
    joined = df.join(labels, col(column) == col("_node"), "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_node", "_label")


def _min_neighbours(links: DataFrame, seed: int) -> DataFrame:
    ranked = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    endpoints = links.select(
        explode(array("a", "b")).alias("node"), least(*ranked).alias("best")
    )
    return endpoints.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _contract_edges(links: DataFrame, mapping: DataFrame) -> DataFrame:
    contracted = relabel(relabel(links, "a", mapping), "b", mapping).filter("a != b")
    return contracted.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
