"""Near-duplicate embeddings by binary codes with correction factors.

Vectors of length 1 are rotated at random and keep one bit per rotated dimension. With one stored factor per
vector, its code gives an unbiased estimate of the inner product with any other vector, and the factor also
tells how far the estimate may be off. Only pairs whose estimate, at the far end of its error, reaches the wanted
cosine are computed again from the original vectors, in double precision.

Vectors are compared in cells around centroids. A vector visits every cell that can hold one near enough, which
the distance to the border between two cells decides without loss; a cell of any size is compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.llm.vectors import usable
from salescope.session import materialize, ship_package

#: Least cosine of two linked vectors.
COSINE = 0.93
#: Bits of a code for each dimension, and the width of the confidence bound in standard errors.
BITS_PER_DIMENSION, ERRORS = 2, 5.0
#: At most about this many vectors fit the centroids; vectors, and visitors, that meet in one block.
SAMPLE, BLOCK = 8_192, 2_048


@dataclass
class Codes:
    """A rotation into more dimensions that keeps inner products, and the centroids of the cells."""

    rotation: np.ndarray
    centroids: np.ndarray

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Packed sign bits and the inner product of each vector with its own code."""
        turned = rows @ self.rotation
        return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])

    def estimate(self, bits: np.ndarray, factors: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Unbiased estimates of the inner products of encoded vectors with ``others``, one row per code."""
        turned = others @ self.rotation
        size = turned.shape[1]
        signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
        return signs @ turned.T.astype(np.float32) / (np.sqrt(size) * factors[:, None]).astype(np.float32)

    def slack(self, factors: np.ndarray, cosine: float) -> np.ndarray:
        """How far below ``cosine`` the estimate of a pair that reaches it may lie."""
        spread = np.sqrt(np.maximum(1 - factors**2, 0) * (1 - cosine**2) / (self.rotation.shape[1] - 1))
        return ERRORS * spread / factors + 1e-5

    def cells(self, rows: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector, and a table of the cells that can hold a vector within ``cosine`` of it."""
        squares = (self.centroids**2).sum(axis=1)
        away = squares - 2 * rows @ self.centroids.T
        home = away.argmin(axis=1)
        between = np.sqrt(np.maximum(squares[home][:, None] + squares - 2 * self.centroids[home] @ self.centroids.T, 0))
        return home, away - away[np.arange(len(rows)), home][:, None] <= 2 * np.sqrt(2 - 2 * cosine) * between + 1e-9


def fit(vectors: DataFrame, dims: int, total: int, largest: int, seed: int = 3) -> Codes:
    """Draw the rotation, and fit centroids on a bounded sample chosen by a hash of the vector."""
    rng = np.random.default_rng(seed)
    size = -(-dims * BITS_PER_DIMENSION // 8) * 8
    rotation = np.linalg.qr(rng.normal(size=(size, size)))[0][:dims]
    n_cells = int(min(SAMPLE // 8, max(1, largest // BLOCK)))
    centroids = np.zeros((1, dims))
    if n_cells > 1:
        parts = 1 << 20
        share = parts if total <= SAMPLE else parts * SAMPLE // total
        rows = vectors.filter(F.pmod(F.col("key"), F.lit(parts)) < share).select("key", "vector").toPandas().sort_values("key")
        points = _matrix(rows["vector"], dims)
        centroids = points[rng.choice(len(points), min(n_cells, len(points)), replace=False)]
        for _ in range(10):
            nearest = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
            counts = np.bincount(nearest, minlength=len(centroids))
            sums = np.zeros_like(centroids)
            np.add.at(sums, nearest, points)
            centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return Codes(rotation, centroids)


def _matrix(column: Iterable[bytes], dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(-1, dims)


def _linked(codes: Codes, cosine: float, bits: np.ndarray, factors: np.ndarray, rows: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in ``rows``, in ``others``) of all pairs that reach the cosine."""
    possible = codes.estimate(bits, factors, others) >= (cosine - codes.slack(factors, cosine))[:, None]
    one, other = np.nonzero(possible)
    near = np.zeros(len(one), bool)
    for at in range(0, len(one), 1 << 16):
        some = slice(at, at + (1 << 16))
        near[some] = (rows[one[some]] * others[other[some]]).sum(axis=1) >= cosine
    return one[near], other[near]


def _roots(one: np.ndarray, other: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The smallest key of each node's component in a small graph of links between nodes."""
    root = keys.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, one, before[other])
        np.minimum.at(root, other, before[one])
        if (root == before).all():
            return root


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link all rows (vec_id, embedding, label) of equal label whose vectors have a cosine of ``cosine`` or more.

    Returns a row per row: vec_id, n_links (other rows linked directly), component_id (the smallest vec_id
    reachable by links, itself included) and kept (vec_id = component_id). Rows with a null id or label, with an
    unusable vector (null, zero, null or non-finite components), or with a vector whose length is not the most
    common one link with nothing. Equal vectors are compared once for all of them.
    """
    ship_package(vectors.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    size = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x))
    able = usable(vector) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "label", F.when(able, vector).alias("vector"))
    shape = rows.filter("vector IS NOT NULL").groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = shape["dims"] if shape else 0
    # zeros of either sign are equal
    rows = rows.withColumn("vector", F.when(F.size("vector") == dims, F.transform("vector", lambda x: x + 0.0)))
    rows = materialize(rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector"))))
    return _resolve(rows, dims, cosine)


def _resolve(rows: DataFrame, dims: int, cosine: float) -> DataFrame:
    ids = rows.select("vec_id", "key")
    classes = rows.filter("key IS NOT NULL").groupBy("key").agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("n"), F.min("vec_id").alias("least"))

    def unit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                found = np.array(b["vector"].flatten()).reshape(-1, dims)
                found = found / np.abs(found).max(axis=1, keepdims=True)
                found /= np.sqrt((found**2).sum(axis=1, keepdims=True))
                yield b.set_column(b.schema.get_field_index("vector"), "vector", pa.array([x.tobytes() for x in found], pa.binary()))

    label = rows.schema["label"].dataType.simpleString()
    classes = materialize(classes.mapInArrow(unit, f"key long, label {label}, vector binary, n long, least {rows.schema['vec_id'].dataType.simpleString()}"))
    total = classes.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    if not total[0]:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    shared = rows.sparkSession.sparkContext.broadcast(fit(classes, dims, *total))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once as resident of its cell, with its code, and once for every cell that it visits."""
        for b in batches:
            if not b.num_rows:
                continue
            found = _matrix(b["vector"].to_pylist(), dims)
            bits, factors = shared.value.encode(found)
            home, visits = shared.value.cells(found, cosine)
            who, cell = np.nonzero(visits)
            at = np.concatenate([np.arange(len(found)), who])
            resident = np.arange(len(at)) < len(found)
            codes = [x.tobytes() for x in bits] + [None] * len(who)
            columns = [b[c].take(pa.array(at)) for c in ("key", "label", "vector", "n")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.append(home, cell)), pa.array(resident), pa.array(codes, pa.binary()), pa.array(factors[at])], names=["key", "label", "vector", "n", "cell", "resident", "bits", "factor"]
            )

    placed = materialize(classes.select("key", "label", "vector", "n").mapInArrow(place, f"key long, label {label}, vector binary, n long, cell long, resident boolean, bits binary, factor double"))
    # cells are cut into blocks of bounded size; every block of residents meets every block of visitors once
    blocks = placed.groupBy("label", "cell").agg(*[F.ceil(F.count_if(side) / BLOCK).alias(name) for side, name in ((F.col("resident"), "row_parts"), (~F.col("resident"), "other_parts"))])
    placed = placed.join(blocks.filter("row_parts > 0"), ["label", "cell"])
    one = F.lit(1).cast("long")
    part = F.pmod("key", F.when(F.col("resident"), F.col("row_parts")).otherwise(F.col("other_parts"))) + 1
    residents = placed.filter("resident").select("label", "cell", part.alias("row_part"), F.explode(F.sequence(one, "other_parts")).alias("other_part"), "key", "vector", "bits", "factor")
    visitors = placed.filter("NOT resident").select("label", "cell", F.explode(F.sequence(one, "row_parts")).alias("row_part"), part.alias("other_part"), "key", "vector", "n")

    # both come from one table: new columns keep their groups apart
    visitors = visitors.toDF(*visitors.columns)

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        """For every vector with links in this block: how many rows it links to, and its component here."""
        if not len(left) or not len(right):
            return pd.DataFrame({"key": np.zeros(0, np.int64), "links": np.zeros(0, np.int64), "root": np.zeros(0, np.int64)})
        bits = np.frombuffer(b"".join(left["bits"]), np.uint8).reshape(len(left), -1)
        keys, others = left["key"].to_numpy(), right["key"].to_numpy()
        a, b = _linked(shared.value, cosine, bits, left["factor"].to_numpy(), _matrix(left["vector"], dims), _matrix(right["vector"], dims))
        apart = keys[a] != others[b]
        a, b = a[apart], b[apart]
        links = np.zeros(len(keys) + len(others), np.int64)
        np.add.at(links, a, right["n"].to_numpy()[b])
        both = np.append(keys, others)
        root = _roots(a, b + len(keys), both)
        some = np.unique(np.append(a, b + len(keys)))
        return pd.DataFrame({"key": both[some], "links": links[some], "root": root[some]})

    keys = ["label", "cell", "row_part", "other_part"]
    found = materialize(residents.groupBy(*keys).cogroup(visitors.groupBy(*keys)).applyInPandas(compare, "key long, links long, root long"))
    roots = connected_components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    known = classes.select("key", "n", "least").join(links, "key", "left").join(roots.withColumnRenamed("node", "key"), "key", "left")
    known = known.withColumn("root", F.coalesce("root", "key")).withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("n") - 1)
    smallest = known.groupBy("root").agg(F.min("least").alias("component"))
    known = known.join(smallest, "root").select("key", "n_links", "component")
    out = ids.join(known, "key", "left").select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: vec_id, n_links, component_id, kept."""
    return near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
