"""Connected components of a link table, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.tables import stage


def _smallest(edges: DataFrame) -> DataFrame:
    """Per ``src`` the smallest id among itself and its neighbours."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    return stage(least.select("src", F.least("src", "least").alias("least")), "component-least")


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``src, dst`` bigint); the component is its smallest id.

    Alternates two steps until nothing changes: every larger neighbour of a node
    moves to the node's smallest neighbour, then every smaller one does. The
    number of rounds grows with the logarithm of the longest chain. Each step is
    one aggregation with map-side combining and one join with its result, which
    adaptive execution can split where one node has very many links. Links with a
    null end and links of a node with itself connect nothing, but the node of
    the latter is listed.
    """
    links = links.where("src IS NOT NULL AND dst IS NOT NULL").select("src", "dst")
    edges = stage(links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "component-links")
    known = None
    while True:
        both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = both.where("dst >= src").join(_smallest(both), "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        large = stage(large.where("src >= dst").distinct(), "component-large")
        small = large.join(_smallest(large), "src")
        small = small.select(F.col("dst").alias("src"), F.col("least").alias("dst")).union(small.select("src", F.col("least").alias("dst")))
        edges = stage(small.where("src >= dst").distinct(), "component-small")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    return edges.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("component"))
