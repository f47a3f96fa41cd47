"""Connected components of linked records.

``link_components`` contracts a graph of pairwise links to stars: every
node ends up linked to the least node of its component.  Two steps take
turns.  The *large* step links each node's greater neighbours to its least
neighbour, the *small* step does the same with its lesser neighbours.
Both keep the components and shorten all paths, so the number of rounds
grows with the logarithm of the longest path; there is no limit on it.
Each round is a few grouped minimums and joins whose size never exceeds
the number of links, and its result is checkpointed to cut the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_components(links: DataFrame) -> DataFrame:
    """Components of the graph whose edges are the rows of ``links``.

    The first two columns of ``links`` name the linked nodes; rows with a
    null link nothing.  Returns ``node, component`` for each node that has
    a link to another one, where ``component`` is the least node reachable.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = (links.where(a != b).select(F.greatest(a, b).alias("node"),
                                        F.least(a, b).alias("parent"))
             .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first()
        if state == before:
            return edges.select("node", F.col("parent").alias("component")).unionByName(
                edges.select(F.col("parent").alias("node"), F.col("parent").alias("component"))
                .distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("parent").alias("node"),
                                              F.col("node").alias("parent")))
        least = both.groupBy("node").agg(
            F.least(F.min("parent"), F.col("node")).alias("least"))
        large = (both.join(least, "node").where(F.col("parent") > F.col("node"))
                 .select(F.col("parent").alias("node"), F.col("least").alias("parent"))
                 .distinct())
        least = large.groupBy("node").agg(F.min("parent").alias("least"))
        small = (large.join(least, "node").where(F.col("parent") != F.col("least"))
                 .select(F.col("parent").alias("node"), F.col("least").alias("parent")))
        edges = (small.unionByName(least.withColumnRenamed("least", "parent"))
                 .distinct().checkpoint())


def connected_components(records: DataFrame, id_col: str, key_cols: Sequence[str]) -> DataFrame:
    """Label each record with the least ``id_col`` of its component.

    Records are linked when they share the value of any key column; NULL
    values link nothing.  A value's records are all linked to the least of
    them instead of to each other, so a popular value adds one link per
    record.  Returns ``(id_col, component)`` for every record, singletons
    included.
    """
    links = []
    for k in key_cols:
        keyed = records.where(F.col(k).isNotNull()).select(F.col(id_col).alias("id"),
                                                           F.col(k).alias("value"))
        least = keyed.groupBy("value").agg(F.min("id").alias("least"))
        links.append(keyed.join(least, "value").select("id", "least"))
    found = link_components(reduce(DataFrame.unionByName, links))
    return (records.select(F.col(id_col)).distinct()
            .join(found.withColumnRenamed("node", id_col), id_col, "left")
            .select(id_col, F.coalesce("component", id_col).alias("component")))
