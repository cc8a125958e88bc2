"""Nearest neighbours by cosine, found through low-dimensional stable projections.

Unit vectors are projected on a few random Gaussian directions.  The squared distance of
two projected vectors, over their true squared distance, then follows a chi-square
distribution.  A kd-tree over the projections hands out neighbours in order of projected
distance; each is verified on the whole vector.  The search of a query stops when,
by that distribution, a nearer vector would hardly have stayed hidden for so long.

The top of the tree is fitted on a bounded sample and deals all vectors to cells; the
rest of it is built in the tasks that search the cells.  A query first searches its own
cell, and then only those that its stopping test does not rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oddslab.llm.whitening import finite_vectors
from oddslab.storage import new_run_dir

_LEAF = 256
_FOUND = "query long, ids array<long>, score double"


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The value that a chi-square variable of an even number of ``degrees`` stays under
    with this ``probability``."""
    low, high = 0.0, 1000.0 + 10 * degrees
    for _ in range(100):
        half = (low + high) / 4
        term = above = math.exp(-half)
        for j in range(1, degrees // 2):
            term *= half / j
            above += term
        low, high = ((low + high) / 2, high) if 1 - above < probability else (low, (low + high) / 2)
    return high


def split_points(points: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree: halves along the widest dimension, down to
    ``leaf`` points."""
    waiting, leaves = [np.arange(len(points))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= leaf:
            leaves.append(rows)
            continue
        here = points[rows]
        widest = np.argmax(here.max(0) - here.min(0))
        half = len(rows) // 2
        order = np.argpartition(here[:, widest], half)
        waiting += [rows[order[half:]], rows[order[:half]]]
    return leaves


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point from each box, 0 inside."""
    out = np.zeros((len(points), len(low)))
    for d in range(points.shape[1]):
        at = points[:, d, None]
        out += np.maximum(0, np.maximum(low[:, d] - at, at - high[:, d])) ** 2
    return out


class _Tree:
    """The top of the kd-tree: a split dimension and value in each inner node."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.dimension, self.value = np.zeros(2**depth, np.int64), np.zeros(2**depth)
        nodes = {1: sample}
        for node in range(1, 2**depth):
            here = nodes.pop(node)
            if len(here):
                self.dimension[node] = np.argmax(here.max(0) - here.min(0))
                self.value[node] = np.median(here[:, self.dimension[node]])
            right = here[:, self.dimension[node]] > self.value[node]
            nodes[2 * node], nodes[2 * node + 1] = here[~right], here[right]

    def cells(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.dimension[node]] > self.value[node])
        return node - 2**self.depth


def search_cell(
    queries: np.ndarray, members: np.ndarray, directions: np.ndarray, nearest: int, limit: float, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Rows and cosines of the ``nearest`` members for each query, best first.

    ``radius`` holds each query's squared distance from the last of its nearest so far.
    Places without a find hold row -1."""
    units = members / np.linalg.norm(members, axis=1, keepdims=True)
    asked = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    projected, sought = units @ directions, asked @ directions
    leaves = split_points(projected, _LEAF)
    low, high = (np.array([f(projected[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    away = box_distances(sought, low, high)
    order = np.argsort(away, axis=1)
    best = np.full((len(queries), nearest), -np.inf)
    rows = np.full((len(queries), nearest), -1)
    for step in range(len(leaves)):
        leaf = order[:, step]
        kth = np.minimum(radius, np.maximum(0, 2 - 2 * best[:, -1]))
        going = np.flatnonzero(away[np.arange(len(queries)), leaf] <= limit * kth)
        if not len(going):
            break
        for number in np.unique(leaf[going]):
            these, inside = going[leaf[going] == number], leaves[number]
            scores = np.hstack([best[these], asked[these] @ units[inside].T])
            ids = np.hstack([rows[these], np.broadcast_to(inside, (len(these), len(inside)))])
            top = np.argsort(-scores, axis=1, kind="stable")[:, :nearest]
            best[these], rows[these] = np.take_along_axis(scores, top, 1), np.take_along_axis(ids, top, 1)
    return rows, best


def _distinct_vectors(vectors: DataFrame, kept: int) -> DataFrame:
    """``vector, ids``: each distinct vector with its ``kept`` smallest ids.

    No query needs more of them, since equal vectors tie and the smaller id wins."""
    smallest = Window.partitionBy("vector").orderBy("id")
    ranked = vectors.distinct().withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= kept)
    return ranked.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))


def nearest_neighbours(
    embeddings: DataFrame,
    asks: Column,
    nearest: int = 5,
    confidence: float = 0.98,
    dimensions: int = 12,
    cell_size: int = 8192,
    sample_size: int = 32_768,
    seed: int = 7,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest other vectors by cosine, for each row of
    ``vec_id, embedding`` that ``asks``.

    A query finds no row of its own id.  Equal
    scores rank by the smaller id, and a query gets fewer than ``nearest`` rows only if
    there are no more.  Vectors that are null, zero, of an uncommon length or hold null or
    non-finite entries take no part, nor do rows without an id; repeated rows change
    nothing, an empty table gives an empty result.

    ``confidence`` is the chance that a true neighbour has been handed out when the search
    stops.  The cells are fitted on ``sample_size`` vectors; all are indexed.  A task
    searches at most about ``cell_size`` vectors for as many queries, also in crowded cells.
    """
    spark = embeddings.sparkSession
    folder = new_run_dir(spark, "neighbours")
    named = embeddings.where("vec_id IS NOT NULL").select(F.col("vec_id").alias("id"), "embedding", asks.alias("asks"))
    vectors = finite_vectors(named, "embedding").where(F.exists("embedding", lambda c: c != 0)).select(
        "id", F.transform("embedding", lambda c: c.cast("double")).alias("vector"), "asks"
    )
    _distinct_vectors(vectors.select("id", "vector"), nearest + 1).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    sample = distinct.orderBy(F.xxhash64("vector")).limit(sample_size).select("vector").toArrow()["vector"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    some = np.array(sample.combine_chunks().flatten()).reshape(len(sample), -1)
    directions = np.random.default_rng(seed).normal(size=(some.shape[1], dimensions))
    depth = max(0, math.ceil(math.log2(min(distinct.count() / cell_size, sample_size / 32))))
    tree = _Tree(some / np.linalg.norm(some, axis=1, keepdims=True) @ directions, depth)
    limit = chi_square_quantile(confidence, dimensions)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            points = np.array(column.flatten()).reshape(len(column), -1)
            points = points / np.linalg.norm(points, axis=1, keepdims=True) @ directions
            listed = pa.ListArray.from_arrays(np.arange(0, points.size + 1, dimensions, np.int32), points.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.cells(points)), listed], [*batch.schema.names, "cell", "point"])

    def placed(rows: DataFrame, name: str) -> DataFrame:
        columns = ", ".join(f"{c} {t}" for c, t in rows.dtypes)
        rows.mapInArrow(place, f"{columns}, cell long, point array<double>").write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    members = placed(distinct, "members")
    asked = placed(vectors.where("asks").select(F.col("id").alias("query"), "vector").distinct(), "queries")

    # One row for each cell, and there are at most ``sample_size / 16``.
    corners = [f(F.col("point")[d]).alias(f"{f.__name__}_{d}") for f in (F.min, F.max) for d in range(dimensions)]
    cells = members.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), *corners).toPandas()
    parts = spark.createDataFrame([(int(c), -(-int(n) // cell_size)) for c, n in zip(cells["cell"], cells["n"])], "cell long, parts int")
    low, high = (cells[[f"{f}_{d}" for d in range(dimensions)]].to_numpy() for f in ("min", "max"))
    numbers = cells["cell"].to_numpy()

    def search(visits: DataFrame, name: str) -> DataFrame:
        """Search for each row of ``query, vector, cell, radius`` in all parts of its cell."""
        batches = visits.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / cell_size).cast("int").alias("batches"))
        split = F.broadcast(parts.join(batches, "cell"))
        batch, part = (F.pmod(F.xxhash64("vector", key), F.col(n)).cast("int") for key, n in (("query", "batches"), ("ids", "parts")))
        every_batch, every_part = (F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("batches", "parts"))
        left = visits.join(split, "cell").select("cell", batch.alias("batch"), every_part.alias("part"), "query", "vector", "radius")
        right = members.join(split, "cell").select("cell", every_batch.alias("batch"), part.alias("part"), "ids", "vector")

        def run(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
            if asked.empty or found.empty:
                return pd.DataFrame({"query": [], "ids": [], "score": []})
            rows, scores = search_cell(
                np.stack(asked["vector"]), np.stack(found["vector"]), directions, nearest + 1, limit, asked["radius"].to_numpy()
            )
            query, place = np.nonzero(rows >= 0)
            ids = found["ids"].to_numpy()[rows[query, place]]
            return pd.DataFrame({"query": asked["query"].to_numpy()[query], "ids": ids, "score": scores[query, place]})

        keys = ["cell", "part", "batch"]
        left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(run, _FOUND).write.parquet(f"{folder}/{name}")
        return spark.read.schema(_FOUND).parquet(f"{folder}/{name}")

    first = search(asked.select("query", "vector", "cell", F.lit(float("inf")).alias("radius")), "own_cell")
    last = Window.partitionBy("query").orderBy(F.desc("score"), "ids")
    radius = first.withColumn("place", F.row_number().over(last)).where(F.col("place") == nearest + 1)
    radius = radius.select("query", F.greatest(F.lit(0.0), 2 - 2 * F.col("score")).alias("radius"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                rows = batch.slice(start, 1024)
                points = np.array(rows.column("point").flatten()).reshape(len(rows), -1)
                away = box_distances(points, low, high)
                near = (away <= limit * rows.column("radius").to_numpy()[:, None]) & (numbers != rows.column("cell").to_numpy()[:, None])
                at, cell = np.nonzero(near)
                found = rows.select(["query", "vector", "radius"]).take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*found.columns, pa.array(numbers[cell])], ["query", "vector", "radius", "cell"])

    further = asked.join(radius, "query", "left").withColumn("radius", F.coalesce("radius", F.lit(float("inf"))))
    further.select("query", "vector", "radius", "cell", "point").mapInArrow(
        visit, "query long, vector array<double>, radius double, cell long"
    ).write.parquet(f"{folder}/visits")
    both = first.unionByName(search(spark.read.parquet(f"{folder}/visits"), "other_cells"))
    found = both.select("query", "score", F.explode("ids").alias("vec_id"))
    scored = found.where("vec_id != query").groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select(
        F.col("query").alias("query_id"), "rank", "vec_id", "score"
    )


def nearest_neighbours_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest neighbours of every fiftieth vector among all ``embeddings`` of a data folder."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(embeddings, F.col("vec_id") % 50 == 0)
