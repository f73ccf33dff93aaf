"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.texts import keep


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node of (a, b) to the smallest node of its component, in memory."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(nodes))
    return nodes[label[linked]], nodes[linked]


def components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (columns a, b) with its component's smallest node.

    Alternates two rewrites of the links until every component is a star
    around its smallest node: first each node hands its larger neighbours to
    the smallest node it knows, then its smaller ones.  Only minima are
    gathered per node, so a node with very many links never fills one task.
    Returns columns node, component.
    """
    links = keep(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("least").alias("a"), "b").distinct()
        least = links.groupBy("b").agg(F.min("a").alias("least"))
        links = links.join(least, "b").select(
            F.explode(F.array(F.struct("least", F.col("a").alias("node")), F.struct("least", F.col("b").alias("node")))).alias("l")
        )
        links = keep(links.where("l.least <> l.node").select(F.col("l.least").alias("a"), F.col("l.node").alias("b")).distinct(), "links")
    centres = links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(centres)
