"""Nearest neighbours by learned partitions.

A bounded sample of the vectors gets a graph of its nearest neighbours, and the
graph is cut into balanced parts that separate few neighbours.  A small
classifier learns the part from the vector.  It then files every vector under
its most probable part and sends each query to several probable parts, where
exact distances decide.  Large parts are dealt to many tasks.
"""

from __future__ import annotations

import math
from typing import Iterator, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Vectors that the partition is learned from, and rows of a part that one task compares.
SAMPLE_ROWS = 8_192
ROWS_A_TASK = 8_192
GRAPH_NEIGHBOURS = 10


class Router(NamedTuple):
    """A classifier with one hidden layer that gives each part's log-probability up to a constant."""

    centre: np.ndarray
    scale: float
    hidden: np.ndarray
    out: np.ndarray

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return _with_one(np.tanh(self.inputs(vectors) @ self.hidden)) @ self.out

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        return _with_one((vectors - self.centre) / self.scale)


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.ones((len(rows), 1))])


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All squared distances by one matrix product; rounding makes them off by a few units in the last places."""
    return (left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T


def neighbour_graph(rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row, in blocks."""
    found = np.empty((len(rows), k), np.int64)
    for at in range(0, len(rows), 512):
        distances = squared_distances(rows[at : at + 512], rows)
        distances[np.arange(len(distances)), np.arange(at, at + len(distances))] = np.inf
        found[at : at + 512] = np.argpartition(distances, k - 1)[:, :k]
    return found


def balanced_parts(rows: np.ndarray, graph: np.ndarray, n_parts: int, rounds: int = 12) -> np.ndarray:
    """A part for each row; all parts have nearly the same size and few neighbours are separated.

    Starts from median cuts along the widest direction.  In each round every row
    wants the part that holds most of its neighbours, and those that gain most
    are served first, up to 5 % over the even size.
    """
    parts = np.zeros(len(rows), np.int64)
    for level in range(int(math.log2(n_parts))):
        for part in range(2**level):
            own = np.flatnonzero(parts == part)
            centred = rows[own] - rows[own].mean(0)
            direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            upper = own[np.argsort(centred @ direction, kind="stable")[len(own) // 2 :]]
            parts[upper] += 2**level
    limit = math.ceil(1.05 * len(rows) / n_parts)
    for _ in range(rounds):
        links = np.zeros((len(rows), n_parts))
        np.add.at(links, (np.arange(len(rows))[:, None], parts[graph]), 1)
        np.add.at(links, (graph, np.broadcast_to(parts[:, None], graph.shape)), 1)
        gain = links.max(1) - links[np.arange(len(rows)), parts]
        sizes = np.bincount(parts, minlength=n_parts)
        moved = 0
        for row in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)]:
            to = links[row].argmax()
            if sizes[to] < limit:
                sizes[parts[row]] -= 1
                sizes[to] += 1
                parts[row] = to
                moved += 1
        if not moved:
            break
    return parts


def fit_router(rows: np.ndarray, parts: np.ndarray, n_parts: int, width: int = 128, epochs: int = 30) -> Router:
    """Trains the classifier by mini-batches with momentum and decaying steps; the same rows give the same classifier."""
    rng = np.random.default_rng(7)
    router = Router(
        rows.mean(0), float(rows.std()) or 1.0,
        rng.normal(0, 1 / math.sqrt(rows.shape[1]), (rows.shape[1] + 1, width)), np.zeros((width + 1, n_parts)),
    )
    inputs, truth = router.inputs(rows), np.eye(n_parts)[parts]
    pace = [np.zeros_like(router.hidden), np.zeros_like(router.out)]
    for epoch in range(epochs):
        step = 0.2 * (1 - epoch / epochs)
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), 128):
            own = order[at : at + 128]
            active = np.tanh(inputs[own] @ router.hidden)
            scores = _with_one(active) @ router.out
            chance = np.exp(scores - scores.max(1, keepdims=True))
            error = (chance / chance.sum(1, keepdims=True) - truth[own]) / len(own)
            slopes = (inputs[own].T @ ((error @ router.out[:-1].T) * (1 - active**2)), _with_one(active).T @ error)
            for weights, speed, slope in zip((router.hidden, router.out), pace, slopes):
                speed *= 0.9
                speed -= step * slope
                weights += speed
    return router


def learn_partition(rows: np.ndarray, n_parts: int, recall: float) -> tuple[Router, int]:
    """The classifier for a balanced partition into ``n_parts``, a power of two, and how many parts a query has to see.

    The number is the smallest that finds the share ``recall`` of neighbours among
    a quarter of ``rows`` that the classifier wasn't fitted on.
    """
    unseen, rows = rows[: len(rows) // 4], rows[len(rows) // 4 :]
    router = fit_router(rows, balanced_parts(rows, neighbour_graph(rows, GRAPH_NEIGHBOURS), n_parts), n_parts)
    scores = router.scores(unseen)
    place = np.argsort(np.argsort(-scores, axis=1, kind="stable"), axis=1)
    graph = neighbour_graph(unseen, GRAPH_NEIGHBOURS)
    needed = np.take_along_axis(place, scores.argmax(1)[graph], 1)
    return router, int(np.quantile(needed, recall, method="higher")) + 1


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """(query id, ids, distances) with the ``k`` nearest of ``rows`` to each query, ties by smaller id.

    The matrix product picks the rows that can be among them; their distances are then computed exactly.
    """
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    for at in range(0, len(queries), 128):
        block = queries[at : at + 128]
        rough = squared_distances(block, rows)
        rough[query_ids[at : at + 128, None] == ids] = np.inf
        last = min(k, len(ids)) - 1
        limit = np.partition(rough, last)[:, last] + 1e-9 * ((block**2).sum(1) + (rows**2).sum(1).max())
        for query, own, line, most in zip(block, query_ids[at : at + 128], rough, limit):
            near = np.flatnonzero((line <= most) & np.isfinite(line))
            exact = np.sqrt(((rows[near] - query) ** 2).sum(1))
            best = np.argsort(exact, kind="stable")[:k]
            yield own, ids[near[best]], exact[best]


def usable(vector: Column) -> Column:
    """Whether ``vector`` has only finite numbers and one that isn't zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(
    vectors: DataFrame, queries: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding", recall: float = 0.95
) -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``queries`` holds, by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance
    in double precision; ties go to the smaller id.  Each query is compared with
    all vectors of its most probable parts, as many as it took to find the share
    ``recall`` of neighbours in a sample; a near one filed elsewhere can be missed.  Vectors that are null, zero or hold a null or
    non-finite number take no part, nor do those of another length than most.
    Rows without an id are left out and rows that repeat an id count once, with
    the nearest vector.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("asks"))
    rows = rows.filter(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").collect()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, n_rows = rows.filter(F.size("vector") == sizes[0]["size"]), sizes[0]["count"]
    # One part for so many rows; the sample has to show each part often enough.
    n_parts = 2 ** min(max(round(math.log2(n_rows / 3_000)), 3), 7)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toPandas()
    sample = np.stack(sample["vector"].to_numpy())
    enough = len(sample) >= 32 * n_parts  # else all vectors make up one part
    fitted, n_probes = learn_partition(sample, n_parts, recall) if enough else (None, 1)
    router = spark.sparkContext.broadcast(fitted)

    @F.pandas_udf("array<int>")
    def route(vectors: pd.Series) -> pd.Series:
        if router.value is None or vectors.empty:
            return pd.Series([[0]] * len(vectors), dtype=object)
        scores = router.value.scores(np.stack(vectors.to_numpy()))
        return pd.Series(list(np.argsort(-scores, axis=1, kind="stable")[:, :n_probes].astype(np.int32)), dtype=object)

    routed = rows.withColumn("parts", route("vector"))
    filed = routed.withColumn("part", F.col("parts")[0])
    # At most 128 rows, one for each part.
    tasks = F.broadcast(filed.groupBy("part").agg(F.ceil(F.count("*") / ROWS_A_TASK).cast("int").alias("tasks")))
    dealt = filed.join(tasks, "part").select("part", F.pmod(F.xxhash64("vec_id"), F.col("tasks")).cast("int").alias("task"), "vec_id", "vector")
    asked = (
        routed.filter("asks").select("vec_id", "vector", F.explode("parts").alias("part"))
        .join(tasks, "part")
        .select("part", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"), F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    )

    def compare(part: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if part.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = nearest(
            np.stack(asked["query"].to_numpy()), asked["query_id"].to_numpy(), np.stack(part["vector"].to_numpy()), part["vec_id"].to_numpy(), k
        )
        return pd.concat([pd.DataFrame({"query_id": query, "vec_id": ids, "score": scores}) for query, ids, scores in found])

    found = (
        dealt.groupBy("part", "task").cogroup(asked.groupBy("part", "task"))
        .applyInPandas(compare, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
