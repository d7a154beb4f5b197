"""Approximate nearest neighbours by inner product with an adaptive dimension scan.

Vectors get one more component that makes them all equally long, so the largest inner product is the
smallest distance, and are then rotated at random, which spreads their information evenly over all
dimensions. They are kept in lists around centroids. A sample gives each query a first bound; it probes every
list whose radius lets a vector reach that bound, which is all of them if the vectors form no clusters. Lists
are scanned in blocks of dimensions: after each block a hypothesis test on the partial distance abandons the
candidates that can hardly come near enough. The exact inner product of the original vectors decides about the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.session import materialize, ship_package

NEIGHBOURS = 20
#: At most about this many vectors fit the centroids and give each query its first bound.
SAMPLE = 8_192
#: Dimensions scanned between two tests, and the width of the test in standard errors.
BLOCK_DIMS, ERRORS = 16, 4.0
#: Once this share of a group's pairs is left, their inner products cost less than another block.
FEW = 0.01
#: Vectors, and queries, that meet in one group.
GROUP = 2_048


@dataclass
class Index:
    """What tasks need to know: a rotation, centroids in rotated space, and a bounded sample."""

    longest: float
    rotation: np.ndarray
    centroids: np.ndarray
    sample_ids: np.ndarray
    sample: np.ndarray

    def rotate(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        rest = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    def distances(self, rotated: np.ndarray) -> np.ndarray:
        """Squared distances to the centroids, without the part that all centroids share."""
        return (self.centroids**2).sum(axis=1) - 2 * rotated @ self.centroids.T


def fit(vectors: DataFrame, dims: int, total: int, longest: float, sample_size: int = SAMPLE, seed: int = 5) -> Index:
    """Fit the rotation and the centroids on a bounded sample, chosen by a hash of the id."""
    parts = 1 << 20
    share = parts if total <= sample_size else parts * sample_size // total
    rows = vectors.filter(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)) < share).dropDuplicates(["vec_id"]).toPandas().sort_values("vec_id")
    sample = np.stack(rows["vector"].to_numpy()).astype(np.float64) if len(rows) else np.zeros((1, dims))
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(dims + 1, dims + 1)))[0]
    index = Index(longest, rotation, np.zeros((1, dims + 1)), rows["vec_id"].to_numpy(np.int64), sample[: len(rows)])
    points = index.rotate(sample)
    n_lists = int(min(4096, max(1, len(points) // 8, 1), max(1, round(total**0.5 / 2))))
    centroids = points[rng.choice(len(points), n_lists, replace=False)]
    for _ in range(10):
        index.centroids = centroids
        nearest = index.distances(points).argmin(axis=1)
        counts = np.bincount(nearest, minlength=n_lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    index.centroids = centroids
    return index


def _matrix(column: Iterable[bytes], dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(-1, dims)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best distinct ids, higher scores first, ties to the smaller id."""
    order = np.lexsort((ids, -scores))
    _, first = np.unique(ids[order], return_index=True)
    return order[np.sort(first)][:k]


def _scan(index: Index, k: int, rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, its best candidates of one group: (query id, ids, inner products)."""
    turned, asked = index.rotate(rows), index.rotate(queries, queries=True)
    total = turned.shape[1]
    # an inner product of at least the bound means a squared distance of at most this
    reach = (queries**2).sum(axis=1) + index.longest**2 - 2 * bounds + 1e-9 * index.longest**2
    alive = ids != query_ids[:, None]
    partial = np.zeros(alive.shape)
    for at in range(0, total, BLOCK_DIMS):
        block, wanted, end = turned[:, at : at + BLOCK_DIMS], asked[:, at : at + BLOCK_DIMS], min(total, at + BLOCK_DIMS)
        partial += wanted @ (-2 * block.T)
        partial += (block**2).sum(axis=1)
        partial += (wanted**2).sum(axis=1)[:, None]
        slack = (1 + ERRORS / np.sqrt(end)) ** 2 if end < total else 1 + 1e-9
        alive &= partial <= (reach * slack * end / total)[:, None]
        if np.count_nonzero(alive) <= FEW * alive.size:
            break
    for i in np.flatnonzero(alive.any(axis=1)):
        near = np.flatnonzero(alive[i])
        scores = (rows[near] * queries[i]).sum(axis=1)
        best = _best(ids[near], scores, k)
        yield query_ids[i], ids[near][best], scores[best]


def usable(vector: Column) -> Column:
    """True for a vector that is not null, not zero, and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, sample_size: int = SAMPLE) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row of ``vectors`` that ``is_query`` marks.

    ``vectors`` has a BIGINT vec_id and an array ``embedding``. Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id, fewer than ``k`` rows only if there are fewer candidates. Rows with
    a null id, unusable vectors, and vectors whose length is not the most common one take no part. Rows
    that share an id are one candidate, with the best of their scores, and never their own neighbour.
    ``sample_size`` changes the cost only: the sample sets bounds and is not a source of neighbours.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query"))
    whole = whole.filter(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    shape = whole.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n"), F.max(square).alias("square")).orderBy(F.desc("n"), "dims").first()
    result = "query_id long, vec_id long, score double"
    if shape is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims = shape["dims"]
    whole = whole.filter(F.size("vector") == dims)
    index = fit(whole.select("vec_id", "vector"), dims, shape["n"], float(np.sqrt(shape["square"])), sample_size)
    n_lists = len(index.centroids)
    shared = spark.sparkContext.broadcast(index)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                rows = np.array(b["vector"].flatten()).reshape(-1, dims)
                turned = shared.value.rotate(rows)
                lists = shared.value.distances(turned).argmin(axis=1)
                away = np.sqrt(((turned - shared.value.centroids[lists]) ** 2).sum(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [b["vec_id"], pa.array([x.tobytes() for x in rows], pa.binary()), pa.array(lists, pa.int64()), pa.array(away)], names=["vec_id", "vector", "list", "away"]
                )

    listed = materialize(whole.select("vec_id", "vector").mapInArrow(assign, "vec_id long, vector binary, list long, away double"))
    # at most one row per centroid, so the sizes and radii fit the driver
    sizes, radii = np.zeros(n_lists, np.int64), np.zeros(n_lists)
    for row in listed.groupBy("list").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect():
        sizes[row["list"]], radii[row["list"]] = row["n"], row["radius"]

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with the k-th best score in the sample and every list that may hold a better one."""
        index = shared.value
        for b in batches:
            if not b.num_rows:
                continue
            rows, ids = np.array(b["vector"].flatten()).reshape(-1, dims), b["vec_id"].to_numpy()
            squares = (rows**2).sum(axis=1)
            away = np.sqrt(np.maximum(squares[:, None] + index.distances(index.rotate(rows, queries=True)), 0))
            out = []
            for row, query_id, square, distances in zip(rows, ids, squares, away, strict=True):
                scores = (index.sample @ row)[index.sample_ids != query_id]
                bound = np.partition(scores, -k)[-k] if len(scores) >= k else -index.longest * float(np.sqrt(square))
                reach = np.sqrt(max(square + index.longest**2 - 2 * bound, 0))
                near = np.flatnonzero((sizes > 0) & (distances <= reach + radii + 1e-6 * index.longest))
                out += [(query_id, row.tobytes(), int(x), bound) for x in near]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out, strict=True), (pa.int64(), pa.binary(), pa.int64(), pa.float64()), strict=True)],
                names=["query_id", "query", "list", "bound"],
            )

    asked = materialize(whole.filter("is_query").select("vec_id", "vector").mapInArrow(probe, "query_id long, query binary, list long, bound double"))
    asking = np.zeros(n_lists, np.int64)
    for row in asked.groupBy("list").count().collect():
        asking[row["list"]] = row["count"]

    # a list, and the queries that probe it, are cut into groups of bounded size; each pair of groups meets once
    cuts = spark.createDataFrame([(i, int(-(-sizes[i] // GROUP)), int(-(-asking[i] // GROUP))) for i in range(n_lists) if sizes[i] and asking[i]], "list long, row_parts long, query_parts long")
    one = F.lit(1).cast("long")
    rows = listed.join(F.broadcast(cuts), "list").select(
        "list", F.pmod(F.xxhash64("vec_id"), "row_parts").alias("row_part"), F.explode(F.sequence(one, "query_parts")).alias("query_part"), "vec_id", "vector"
    )
    queries = asked.join(F.broadcast(cuts), "list").select(
        "list", F.explode(F.sequence(one - 1, F.col("row_parts") - 1)).alias("row_part"), (F.pmod(F.xxhash64("query_id"), "query_parts") + 1).alias("query_part"), "query_id", "query", "bound"
    )

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            scanned = _scan(shared.value, k, _matrix(left["vector"], dims), left["vec_id"].to_numpy(), _matrix(right["query"], dims), right["query_id"].to_numpy(), right["bound"].to_numpy())
            found += [(np.full(len(ids), query_id), ids, scores) for query_id, ids, scores in scanned]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    keys = ["list", "row_part", "query_part"]
    found = rows.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, result)
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all embeddings."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.pmod("vec_id", F.lit(20)) == 0)
