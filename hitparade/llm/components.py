"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (two integer columns).

    Every node keeps a parent. In each pass a node, and the parent it had, take
    the smallest grandparent among their neighbours (hooking), and parents are
    replaced by grandparents (shortcutting), so the number of passes grows with
    the logarithm of a component's diameter. Passes work on stored tables: joins
    can split hot nodes, minima are combined before each shuffle, and a lost
    executor costs a re-read. Returns ``node``, ``component``; nodes without an
    edge are not listed, self-loops and repeated edges change nothing, and edges
    with a null end are ignored.
    """
    a, b = edges.columns[:2]
    one_way = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    links = materialize(one_way.union(one_way.select("v", "u")).distinct(), "component_links")
    parents = materialize(
        links.groupBy("u").agg(F.min("v").alias("low")).select(
            F.col("u").alias("node"), F.least("u", "low").alias("parent")
        ),
        "component_parents",
    )
    while True:
        grand = parents.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        # Stored, so that the next joins meet two plain tables.
        tops = materialize(parents.join(grand, "parent").select("node", "parent", "top"), "component_tops")
        seen = links.join(tops.select(F.col("node").alias("v"), F.col("top").alias("low")), "v").select("u", "low")
        # Each node offers its smallest neighbouring top to itself and to its parent.
        best = seen.groupBy("u").agg(F.min("low").alias("low"))
        offers = best.join(tops.select(F.col("node").alias("u"), "parent"), "u")
        proposed = (
            offers.select(F.explode(F.array("u", "parent")).alias("node"), "low")
            .union(tops.select("node", F.col("top").alias("low")))
            .groupBy("node")
            .agg(F.min("low").alias("low"))
        )
        before = _total(parents)
        parents = materialize(proposed.select("node", F.least("node", "low").alias("parent")), "component_parents")
        if _total(parents) == before:
            return parents.select("node", F.col("parent").alias("component"))


def _total(parents: DataFrame) -> object:
    """The sum of all parents: they only ever fall, so an equal sum means that none has changed."""
    return parents.agg(F.sum(F.col("parent").cast("decimal(38,0)"))).first()[0]
