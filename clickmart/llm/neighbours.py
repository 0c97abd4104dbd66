"""Approximate nearest neighbours by largest inner product.

NN-descent builds a neighbour graph: it starts from vectors that lie side by
side on random lines, and each round joins the graph with itself, so that every
vector meets its neighbours' neighbours and keeps the nearest. Queries then
walk the graph greedily from the best node seen so far.

Equal vectors share one node. Nodes are dealt into shards of bounded size, each
with a graph of its own, so a task never holds more than one shard; the best
nodes of all shards are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.common import written

SHARD_NODES = 60_000
# Tasks that share the work on one shard; each gets the shard's vectors.
SHARD_TASKS = 6
LINES = 6


def usable(vector: str) -> str:
    """Condition for a vector that is not null, all zero, or partly null or not finite."""
    finite = "x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')"
    return f"coalesce(forall({vector}, x -> {finite}) AND exists({vector}, x -> x <> 0), false)"


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(v, np.float64) for v in vectors]) if len(vectors) else np.empty((0, 0))


def nearest_each(owner: np.ndarray, other: np.ndarray, score: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The ``most`` best (owner, other, score) of each owner, best first."""
    order = np.lexsort((other, -score, owner))
    owner, other, score = owner[order], other[order], score[order]
    start = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[: len(owner)])
    rank = np.arange(len(owner)) - np.repeat(start, np.diff(np.append(start, len(owner))))
    return owner[rank < most], other[rank < most], score[rank < most]


def scores(vectors: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of pairs, a bounded number at a time."""
    out = np.empty(len(left), np.float32)
    for at in range(0, len(left), 200_000):
        part = slice(at, at + 200_000)
        out[part] = np.einsum("ij,ij->i", vectors[left[part]], vectors[right[part]])
    return out


def side_by_side(vectors: np.ndarray, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of vectors that are close on one of some seeded random lines."""
    rng = np.random.default_rng(5)
    reach = max(1, degree // LINES)
    pairs = []
    for _ in range(LINES):
        order = np.argsort(vectors @ rng.standard_normal(vectors.shape[1]))
        for step in range(1, min(reach, len(order) - 1) + 1):
            pairs += [(order[step:], order[:-step]), (order[:-step], order[step:])]
    if not pairs:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*pairs, strict=True))


def edge_frame(shard: int, owner: np.ndarray, other: np.ndarray, score: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"shard": np.int64(shard), "node": owner.astype(np.int32), "near": other.astype(np.int32),
                         "score": score.astype(np.float32)})


EDGES = "shard long, node int, near int, score float"


def build_graph(nodes: DataFrame, degree: int = 24, rounds: int = 5) -> DataFrame:
    """(shard, node, near, score) edges from each node to its nearest ones found.

    ``nodes`` has shard, node (0 on in each shard) and vector.
    """
    parts = F.explode(F.array(*map(F.lit, range(SHARD_TASKS)))).alias("part")
    spread = written(nodes.select("shard", parts, "node", "vector"), "neighbours-spread")

    def start(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("node")
        vectors = matrix(frame["vector"]).astype(np.float32)
        pairs = np.unique(np.stack(side_by_side(vectors, degree), 1).astype(np.int64), axis=0)
        return edge_frame(frame["shard"].iloc[0], *nearest_each(
            pairs[:, 0], pairs[:, 1], scores(vectors, pairs[:, 0], pairs[:, 1]), degree))

    def improve(edges: pd.DataFrame, frame: pd.DataFrame) -> pd.DataFrame:
        if not len(edges):
            return edge_frame(0, np.empty(0), np.empty(0), np.empty(0))
        vectors = matrix(frame.sort_values("node")["vector"]).astype(np.float32)
        sizes = edges["around"].map(len).to_numpy()
        owner = np.repeat(edges["node"].to_numpy(np.int64), sizes)
        pairs = np.unique(owner * len(vectors) + np.concatenate(edges["around"].to_numpy()))
        owner, other = np.divmod(pairs, len(vectors))
        owner, other = owner[owner != other], other[owner != other]
        return edge_frame(edges["shard"].iloc[0], *nearest_each(owner, other, scores(vectors, owner, other), degree))

    graph = written(nodes.groupBy("shard").applyInPandas(start, EDGES), "neighbours-graph")
    for _ in range(rounds):
        back = graph.select("shard", F.col("near").alias("node"), F.col("node").alias("near"))
        around = (graph.drop("score").union(back).groupBy("shard", "node").agg(F.collect_set("near").alias("around"))
                  .withColumnRenamed("node", "near"))
        # Each node meets the neighbours, in both directions, of its neighbours and its own.
        met = graph.join(around, ["shard", "near"]).select("shard", "node", "around").union(
            around.select("shard", F.col("near").alias("node"), "around"))
        met = met.withColumn("part", F.col("node") % SHARD_TASKS)
        graph = written(met.groupBy("shard", "part").cogroup(spread.groupBy("shard", "part"))
                        .applyInPandas(improve, EDGES), "neighbours-graph")
    return graph


def links_to_walk(graph: DataFrame, degree: int) -> DataFrame:
    """Up to 3 x ``degree`` neighbours of each node, as (shard, node, near).

    All outgoing links stay. Incoming ones fill up, best score first, so a
    node that very many others point to keeps its own nearest.
    """
    back = graph.select("shard", F.col("near").alias("node"), F.col("node").alias("near"), "score")
    links = (graph.withColumn("own", F.lit(1)).union(back.withColumn("own", F.lit(0)))
             .groupBy("shard", "node", "near").agg(F.max("own").alias("own"), F.max("score").alias("score")))
    best = Window.partitionBy("shard", "node").orderBy(F.desc("own"), F.desc("score"), "near")
    return (links.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= 3 * degree)
            .groupBy("shard", "node").agg(F.collect_list("near").alias("near")))


def walk(vectors: np.ndarray, near: np.ndarray, queries: np.ndarray, beam: int, found: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and scores that greedy search finds for each query, best first.

    ``near`` has each node's neighbours, padded by the node itself. All queries
    walk side by side: each step opens the best node of the beam that is still
    closed, until the whole beam is open.
    """
    count, rows = len(vectors), np.arange(len(queries))[:, None]
    beam = min(beam, count)
    seeds = np.linspace(0, count - 1, beam).astype(np.int64)
    nodes = np.tile(seeds, (len(queries), 1))
    score = queries @ vectors[seeds].T
    seen = np.zeros((len(queries), count), bool)
    seen[:, seeds] = True
    is_open = np.zeros(nodes.shape, bool)
    step = min(4, beam)
    while not is_open.all():
        best = np.argpartition(np.where(is_open, -np.inf, score), -step, axis=1)[:, -step:]
        fresh = near[nodes[rows, best]].reshape(len(queries), -1)
        is_open[rows, best] = True
        known = seen[rows, fresh]
        seen[rows, fresh] = True
        # A node that two opened nodes share would enter the beam twice.
        order = np.argsort(fresh, axis=1, kind="stable")
        inner = np.take_along_axis(fresh, order, 1)
        twice = np.zeros(fresh.shape, bool)
        np.put_along_axis(twice, order[:, 1:], inner[:, 1:] == inner[:, :-1], 1)
        gain = np.einsum("qd,qkd->qk", queries, vectors[fresh])
        gain[known | twice] = -np.inf
        score, nodes = np.hstack([score, gain]), np.hstack([nodes, fresh])
        is_open = np.hstack([is_open, known | twice])
        top = np.argpartition(score, -beam, axis=1)[:, -beam:]
        score, nodes, is_open = score[rows, top], nodes[rows, top], is_open[rows, top]
    order = np.argsort(-score, axis=1)[:, :found]
    return nodes[rows, order], score[rows, order]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, degree: int = 24, rounds: int = 5,
                       beam: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, key and score.

    Queries are rows of the same form; their own key is no candidate. The score
    is the inner product in double precision, ties go to smaller keys. Vectors
    that are null, zero or hold null or non-finite parts take no part, and
    vectors only meet others of their length. Rows that repeat key and vector
    count once. Other columns are ignored.
    """

    def packed(frame: DataFrame) -> DataFrame:
        valid = frame.filter(F.expr(usable(f"`{vector}`"))).select(
            F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return valid.select("id", F.xxhash64("vector").alias("class"), F.size("vector").alias("length"), "vector")

    @F.pandas_udf("binary")
    def as_bytes(values: pd.Series) -> pd.Series:
        return values.map(lambda v: np.asarray(v, np.float64).tobytes())

    # Of equal vectors, no query needs more than the k + 1 smallest keys.
    all_rows = packed(vectors)
    order = Window.partitionBy("class").orderBy("id")
    members = written(all_rows.select("id", "class", "length", "vector").withColumn("place", F.dense_rank().over(order))
                      .filter(F.col("place") <= k + 1).dropDuplicates(["class", "id"]), "neighbours-members")
    firsts = members.filter("place = 1")
    shards = max(1, -(-firsts.count() // SHARD_NODES))
    shard = F.col("length") * F.lit(1_000_000_000).cast("long") + F.pmod("class", F.lit(shards))
    # Nodes are numbered by their smallest key, which decides between equal scores.
    node = (F.row_number().over(Window.partitionBy("shard").orderBy("least", "class")) - 1).cast("int")
    nodes = written(firsts.select(shard.alias("shard"), "class", F.col("id").alias("least"), as_bytes("vector").alias("vector"))
                    .withColumn("node", node), "neighbours-nodes")
    graph = build_graph(nodes, degree, rounds)
    index = (nodes.join(links_to_walk(graph, degree), ["shard", "node"], "left")
             .withColumn("part", F.explode(F.array(*map(F.lit, range(SHARD_TASKS))))))

    asked = written(packed(queries).dropDuplicates(["id", "class"])
                    .select("id", "class", "length", as_bytes("vector").alias("vector")), "neighbours-queries")
    unique = asked.select("class", "length", "vector").dropDuplicates(["class"])
    sent = (nodes.select("shard").distinct().join(
        unique, F.floor(F.col("shard") / 1_000_000_000) == F.col("length"))
        .select(F.col("shard").alias("to"), F.pmod(F.xxhash64("class"), F.lit(SHARD_TASKS)).cast("int").alias("share"),
                "class", "vector"))

    def search(wanted: pd.DataFrame, frame: pd.DataFrame) -> pd.DataFrame:
        rows = {"asked": [], "class": [], "least": [], "score": []}
        if len(wanted) and len(frame):
            frame = frame.sort_values("node")
            exact, classes = matrix(frame["vector"]), frame["class"].to_numpy(np.int64)
            least = frame["least"].to_numpy()
            near = np.tile(np.arange(len(frame))[:, None], (1, 3 * degree))
            for row, own in enumerate(frame["near"]):
                if own is not None:
                    near[row, : len(own)] = own
            single, targets = exact.astype(np.float32), matrix(wanted["vector"])
            for at in range(0, len(wanted), 256):
                part = targets[at : at + 256]
                found, _ = walk(single, near, part.astype(np.float32), beam, beam)
                score = np.stack([np.einsum("d,kd->k", own, exact[nodes]) for own, nodes in zip(part, found, strict=True)])
                best = np.lexsort((found, -score))[:, : k + 1]
                found, score = np.take_along_axis(found, best, 1), np.take_along_axis(score, best, 1)
                rows["asked"].append(np.repeat(wanted["class"].to_numpy(np.int64)[at : at + 256], found.shape[1]))
                rows["class"].append(classes[found].ravel())
                rows["least"].append(least[found].ravel())
                rows["score"].append(score.ravel())
        return pd.DataFrame({name: np.concatenate(parts or [np.empty(0)]) for name, parts in rows.items()}).astype(
            {"asked": "int64", "class": "int64", "score": "float64"})

    hits = sent.groupBy("to", "share").cogroup(index.groupBy("shard", "part")).applyInPandas(
        search, f"asked long, class long, least {dict(nodes.dtypes)['least']}, score double")
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "least", "class")
    hits = hits.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1).drop("place", "least")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    pairs = (asked.select(F.col("id").alias("query_id"), F.col("class").alias("asked")).join(hits, "asked")
             .join(members.select("id", "class"), "class").filter("id <> query_id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")
