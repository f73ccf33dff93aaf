"""Approximate nearest neighbours by inner product, on a neighbour graph.

NN-descent builds the graph: starting from a rough guess, every vector shows its
neighbours, and those it is a neighbour of, to each other, and each keeps the
nearest it has met.  After a few rounds almost all true neighbours are found.
A query walks the graph greedily, always expanding the nearest vectors reached.

Vectors are kept apart in bands of length, each from half of a length up to it,
and a query searches every band.  Within a band, largest inner product is turned
into nearness on a sphere by one more component that brings all vectors to the
same length.  So a few very long vectors do not blur the others.  Equal vectors
share one node, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.texts import groups_of, keep

NEIGHBOURS = 32  # kept for each node of the graph
SHOWN = 20  # neighbours, and as many reverse neighbours, that a node shows to each other in a round
ROUNDS = 4
PIVOTS = 4_096  # most random vectors of a band that the first guess gathers the others around
GATHERED = 10  # pivots that each vector joins
LEAF = 640  # most vectors compared with each other in the first guess, on average
GUESSED = 12  # neighbours that a vector takes from each of its pivots
EXPANDED, BEAM, STEPS = 32, 128, 5  # nodes of a band that a query expands in a step, nodes it keeps, and steps
ENTRIES = 24  # pivots of each band that a query starts from, besides its own node
EVERY = 20  # queries are the rows with an id divisible by this
FOUND = 20


def introduce(grouped: DataFrame, key: str, most: int = NEIGHBOURS) -> DataFrame:
    """Compare all nodes of each group: columns node, other, score, for the ``most`` best that beat the node's worst neighbour.

    ``grouped`` has the key, node, vector (float16 bytes) and worst; groups are small.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in groups_of(batches, key):
            keys = rows[key].to_numpy()
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff([*starts, len(rows)])
            nodes, worst = rows["node"].to_numpy(), rows["worst"].to_numpy()
            vectors = np.frombuffer(b"".join(rows["vector"]), np.float16).reshape(len(rows), -1).astype(np.float32)
            for width in np.unique(-(-sizes // 16) * 16):  # groups of about the same size at a time
                same = (sizes <= width) & (sizes > width - 16)
                for part in np.array_split(np.flatnonzero(same), 1 + same.sum() * width * width // 4_000_000):
                    place = starts[part, None] + np.arange(width)
                    there = np.arange(width) < sizes[part, None]
                    place = np.where(there, place, starts[part, None])
                    seen = vectors[place]
                    score = seen @ seen.transpose(0, 2, 1)
                    score[~(there[:, :, None] & there[:, None, :])] = -np.inf
                    score[nodes[place][:, :, None] == nodes[place][:, None, :]] = -np.inf
                    if width > most:
                        least = np.partition(score, width - most, axis=2)[:, :, width - most, None]
                        score[score < least] = -np.inf
                    g, i, j = np.nonzero(score > np.where(there, worst[place], np.inf)[:, :, None])
                    yield pd.DataFrame({"node": nodes[place[g, i]], "other": nodes[place[g, j]], "score": score[g, i, j]})

    return grouped.repartition(key).sortWithinPartitions(key).mapInPandas(compare, "node long, other long, score float")


def nearest(pairs: DataFrame, most: int = NEIGHBOURS) -> DataFrame:
    """Columns node and near: the ``most`` best (score, other) of each node, nearest first."""
    met = pairs.groupBy("node", "other").agg(F.max("score").alias("score"))
    near = F.slice(F.sort_array(F.collect_list(F.struct("score", "other")), asc=False), 1, most)
    return met.groupBy("node").agg(near.alias("near"))


class Pivots:
    """Random nodes of every band with their vectors: one in 64, at most ``PIVOTS`` of a band."""

    def __init__(self, nodes: DataFrame):
        # There are few bands, as a double's exponent has some 2,000 values.
        sizes = nodes.groupBy("band").agg(F.count(F.lit(1)).alias("size"))
        most = F.least(F.lit(PIVOTS), F.expr("1 + size div 64"))
        # All but the lowest hashes are left out before any are put in order; enough remain, whatever the draw.
        drawn = F.pmod(F.xxhash64("node"), F.lit(1 << 30))
        low = nodes.join(F.broadcast(sizes), "band").where(drawn * F.col("size") < (2 * most + 64) * F.lit(float(1 << 30)))
        place = F.row_number().over(Window.partitionBy("band").orderBy(drawn, "node"))
        picked = low.withColumn("place", place).where(F.col("place") <= most).select("node")
        rows = nodes.join(F.broadcast(picked), "node").select("node", "band", "vector").orderBy("node").collect()
        self.nodes = np.array([r["node"] for r in rows], dtype=np.int64)
        self.bands = np.array([r["band"] for r in rows], dtype=np.int64)
        self.vectors = np.array([np.frombuffer(r["vector"], np.float16) for r in rows], dtype=np.float32)


def first_guess(nodes: DataFrame, pivots: Pivots) -> DataFrame:
    """A rough graph: vectors that share one of their nearest pivots are compared."""

    @F.pandas_udf("array<int>")
    def gather(vectors: pd.Series, bands: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        rows = np.frombuffer(b"".join(vectors), np.float16).reshape(len(vectors), -1).astype(np.float32)
        joined = np.empty(len(rows), dtype=object)
        for band in bands.unique():
            own, here = np.flatnonzero(pivots.bands == band), np.flatnonzero(bands == band)
            near = np.argsort(-(rows[here] @ pivots.vectors[own].T), axis=1)[:, :GATHERED]
            for place, chosen in zip(here, own[near].astype(np.int32), strict=True):
                joined[place] = chosen
        return pd.Series(joined)

    joined = nodes.select("node", "vector", F.explode(gather("vector", "band")).alias("pivot"))
    sizes = joined.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / LEAF).alias("parts"))
    part = F.pmod(F.xxhash64("node", "pivot"), F.col("parts"))
    leaves = joined.join(F.broadcast(sizes), "pivot").select(
        (F.col("pivot") * F.lit(1 << 32) + part).alias("leaf"), "node", "vector", F.lit(-np.inf).cast("float").alias("worst")
    )
    return nearest(introduce(leaves, "leaf", GUESSED))


def neighbour_graph(nodes: DataFrame, pivots: Pivots) -> DataFrame:
    """The neighbour graph of ``nodes`` (columns node, band, vector) by NN-descent; bands stay apart."""
    graph = keep(first_guess(nodes, pivots), "graph")
    for step in range(ROUNDS):
        edges = graph.select("node", F.explode("near").alias("n")).select("node", "n.other", "n.score")
        drawn = F.xxhash64("node", "other", F.lit(step))

        def some(rows: DataFrame, centre: str, shown: str, order=drawn) -> DataFrame:
            place = F.row_number().over(Window.partitionBy(centre).orderBy(order))
            return rows.withColumn("place", place).where(F.col("place") <= SHOWN).select(
                F.col(centre).alias("centre"), F.col(shown).alias("node")
            )

        shown = some(edges, "node", "other").unionByName(some(edges, "other", "node")).distinct()
        full = F.size("near") >= NEIGHBOURS
        worst = F.when(full, F.element_at("near", -1)["score"]).otherwise(F.lit(-np.inf).cast("float"))
        known = nodes.drop("band").join(graph.select("node", worst.alias("worst")), "node", "left").fillna(float("-inf"), "worst")
        met = introduce(shown.join(known, "node"), "centre")
        graph = keep(nearest(edges.unionByName(met)), "graph")
    return graph


def _product(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def search(graph: DataFrame, vectors: DataFrame, queries: DataFrame, pivots: Pivots) -> DataFrame:
    """Greedy graph search: columns query, node, score of the nearest nodes reached by each query.

    ``vectors`` has node, band and values (doubles); ``queries`` are nodes
    (column node).  A query starts from its own node and from its best pivots in
    every band, and walks through each band by itself.
    """
    asked = vectors.join(queries, "node").select(F.col("node").alias("query"), F.col("values").alias("wanted"))
    ahead = [np.flatnonzero(pivots.bands == band) for band in np.unique(pivots.bands)]

    @F.pandas_udf("array<long>")
    def entries(wanted: pd.Series) -> pd.Series:
        if not len(wanted):
            return pd.Series([], dtype=object)
        asked = np.stack(wanted.to_numpy())
        asked = (asked / np.abs(asked).max(axis=1, keepdims=True)).astype(np.float32)
        best = [own[np.argsort(-(asked @ pivots.vectors[own, :-1].T), axis=1)[:, :ENTRIES]] for own in ahead]
        return pd.Series(list(pivots.nodes[np.hstack(best)]), dtype=object)

    starts = asked.select("query", "wanted", F.explode(F.array_distinct(F.array_append(entries("wanted"), F.col("query")))).alias("node"))
    reached = keep(starts.join(vectors, "node").select("query", "band", "node", _product("wanted", "values").alias("score"), F.lit(False).alias("done")), "reached")
    best = Window.partitionBy("query", "band").orderBy(F.desc("score"), "node")
    for step in range(STEPS + 1):
        fresh = reached.where(~F.col("done")).withColumn("place", F.row_number().over(best)).where(F.col("place") <= EXPANDED)
        fresh = keep(fresh.select("query", "node"), "expanded")
        steps = fresh.join(graph, "node").select("query", F.explode("near.other").alias("node")).distinct()
        new = steps.join(reached, ["query", "node"], "left_anti").join(vectors, "node").join(asked, "query")
        scored = new.select("query", "band", "node", _product("wanted", "values").alias("score"), F.lit(False).alias("done"))
        marked = reached.join(fresh.withColumn("now", F.lit(True)), ["query", "node"], "left").select(
            "query", "band", "node", "score", (F.col("done") | F.coalesce("now", F.lit(False))).alias("done")
        )
        kept = marked.unionByName(scored).withColumn("place", F.row_number().over(best)).where(F.col("place") <= BEAM)
        reached = keep(kept.drop("place"), "reached")
    return reached.select("query", "node", "score")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = FOUND, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows to each query: query_id, rank from 1, the id and score, the inner product.

    ``queries`` holds ids of rows of ``vectors``; a row is never its own
    neighbour.  Ties go to the smaller id.  Null ids and vectors, zero vectors
    and those with null or non-finite components take no part, nor do vectors
    of another length than most; of rows that repeat an id one counts.  With
    ``k`` candidates or fewer all are returned.
    """
    number = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    usable = F.forall("values", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("values", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), number.alias("values")).where(F.col("id").isNotNull() & usable)
    rows = keep(rows.groupBy("id").agg(F.min("values").alias("values")), "vectors")
    length = rows.groupBy(F.size("values").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("values") == (length["length"] if length else 0))
    members = keep(rows.join(rows.groupBy("values").agg(F.min("id").alias("node")), "values").select("id", "node"), "members")
    nodes = rows.join(members.where("id = node"), "id").select("node", "values", F.sqrt(_product("values", "values")).alias("norm"))
    longest = nodes.agg(F.max("norm")).first()[0] or 1.0
    nodes = nodes.withColumn("band", F.floor(F.log2(longest / F.col("norm"))).cast("int"))
    nodes = nodes.join(F.broadcast(nodes.groupBy("band").agg(F.max("norm").alias("longest"))), "band")

    @F.pandas_udf("binary")
    def on_sphere(values: pd.Series, longest: pd.Series) -> pd.Series:
        if not len(values):
            return pd.Series([], dtype=object)
        x = np.stack(values.to_numpy()) / longest.to_numpy()[:, None]
        height = np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1, keepdims=True)))
        return pd.Series([row.tobytes() for row in np.hstack([x, height]).astype(np.float16)], dtype=object)

    nodes = keep(nodes.select("node", "band", "values", on_sphere("values", "longest").alias("vector")), "nodes")
    placed = nodes.select("node", "band", "vector")
    pivots = Pivots(placed)
    graph = neighbour_graph(placed, pivots)
    asked = members.join(queries.select(F.col(id_col).cast("long").alias("id")).distinct(), "id").select(F.col("id").alias("query_id"), F.col("node").alias("query"))
    reached = search(graph, nodes.select("node", "band", "values"), asked.select(F.col("query").alias("node")).distinct(), pivots)
    first = members.withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("id"))).where(F.col("place") <= k + 1)
    found = asked.join(reached, "query").join(first, "node").where("id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
