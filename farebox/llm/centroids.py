"""Cluster embeddings around centroids, exactly, on dictionaries of their parts.

Vectors are cut into blocks of a few dimensions.  Among many vectors the same
numbers meet in a block again and again, so every chunk of rows is stored once as
one dictionary of distinct subvectors per block and the codes of its rows.  A
round measures every dictionary entry against every centroid and adds up the parts
by code.  All numbers are integers, so results don't depend on how rows are dealt.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import workspace

BLOCK = 2
CHUNK_ROWS = 1 << 15
CODED = "keys array<long>, codes binary, sizes array<int>, entries binary"


def integer_vectors(rows: DataFrame, key: str, vector: str, size: int = 64, scale: int = 256) -> DataFrame:
    """(key, vector of floor(``scale`` * x)) of the rows with exactly ``size`` finite components.

    Vectors that are null, of another length or hold a null or a number that isn't
    finite are left out, and so are those too large for exact 64-bit distances
    (beyond 189 million after scaling, for 64 components).
    """
    largest = math.isqrt((2**63 - 1) // size) // 2
    rows = rows.select(F.col(key).alias("key"), F.transform(vector, lambda x: x.cast("double") * scale).alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest))
    return rows.where((F.size("vector") == size) & fine).withColumn("vector", F.transform("vector", lambda x: F.floor(x)))


def _coded(size: int) -> Callable:
    """Chunks of rows as dictionaries of subvectors and codes."""

    def chunk(keys: list[pa.Array], vectors: list[np.ndarray]) -> pa.RecordBatch:
        matrix = np.concatenate(vectors)
        entries, codes = [], np.empty((-(-size // BLOCK), len(matrix)), np.uint16)
        for block in range(len(codes)):
            part = matrix[:, block * BLOCK : (block + 1) * BLOCK]
            distinct, codes[block] = np.unique(part, axis=0, return_inverse=True)
            entries.append(distinct)
        row = {
            "keys": pa.array([pa.concat_arrays(keys)], pa.list_(pa.int64())),
            "codes": pa.array([codes.tobytes()]),
            "sizes": pa.array([[len(x) for x in entries]], pa.list_(pa.int32())),
            "entries": pa.array([b"".join(x.tobytes() for x in entries)]),
        }
        return pa.record_batch(row)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, vectors, count = [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                if count + part.num_rows > CHUNK_ROWS:
                    yield chunk(keys, vectors)
                    keys, vectors, count = [], [], 0
                keys.append(part["key"].cast(pa.int64()))
                vectors.append(np.asarray(part["vector"].flatten()).reshape(-1, size))
                count += part.num_rows
        if count:
            yield chunk(keys, vectors)

    return rows


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray, list[np.ndarray]]]:
    """The keys, codes (block by row) and dictionaries of every stored chunk."""
    for batch in batches:
        for i in range(batch.num_rows):
            keys = batch["keys"][i].values
            codes = np.frombuffer(batch["codes"][i].as_py(), np.uint16).reshape(-1, len(keys))
            entries, at, dictionaries = np.frombuffer(batch["entries"][i].as_py(), np.int64), 0, []
            for block, count in enumerate(batch["sizes"][i].as_py()):
                width = min(BLOCK, size - block * BLOCK)
                dictionaries.append(entries[at : at + count * width].reshape(count, width))
                at += count * width
            yield keys, codes, dictionaries


def nearest_centroids(codes: np.ndarray, dictionaries: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every row (the first of equally near ones) and its squared distance."""
    distances = np.zeros((codes.shape[1], len(centroids)), np.int64)
    for block, (entries, code) in enumerate(zip(dictionaries, codes)):
        parts = np.zeros((len(entries), len(centroids)), np.int64)
        for column, values in enumerate(entries.T):
            parts += (values[:, None] - centroids[:, block * BLOCK + column]) ** 2
        distances += parts[code]
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(distances)), nearest]


def _sums(centroids: np.ndarray) -> Callable:
    """Count and componentwise sum of the rows nearest to each centroid, one set a task."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, codes, dictionaries in _chunks(batches, centroids.shape[1]):
            nearest, _ = nearest_centroids(codes, dictionaries, centroids)
            counts += np.bincount(nearest, minlength=len(centroids))
            for block, (entries, code) in enumerate(zip(dictionaries, codes)):
                # How often each cluster holds each entry, times the entry.
                held = np.bincount(nearest * len(entries) + code, minlength=len(centroids) * len(entries))
                totals[:, block * BLOCK : block * BLOCK + entries.shape[1]] += held.reshape(len(centroids), -1) @ entries
        cluster, dimension = np.indices(totals.shape).reshape(2, -1).astype(np.int32)
        used = counts[cluster] > 0
        columns = {"cluster": cluster, "dimension": dimension, "total": totals.ravel(), "members": counts[cluster]}
        yield pa.record_batch({name: pa.array(x[used]) for name, x in columns.items()})

    return rows


def _assigned(centroids: np.ndarray) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, codes, dictionaries in _chunks(batches, centroids.shape[1]):
            nearest, distance = nearest_centroids(codes, dictionaries, centroids)
            yield pa.record_batch({"key": keys, "cluster": pa.array(nearest.astype(np.int32)), "distance": pa.array(distance)})

    return rows


def cluster_vectors(rows: DataFrame, clusters: int = 40, rounds: int = 5, seed: str = "2") -> DataFrame:
    """key, cluster, distance, cluster_inertia, inertia and centroid of every row of (key, vector of integers).

    The first centroids are the rows whose keys have the smallest SHA-256 after
    ``seed`` and a colon, in that order; fewer rows than ``clusters`` make fewer
    centroids.  A round gives each row to the nearest centroid by squared distance,
    ties to the smaller number, and moves each centroid to its rows' mean, rounded
    down; a centroid without rows stays.  Repeated keys are rows of their own.
    """
    spark = rows.sparkSession
    workspace(spark)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    centroids = np.array([x["vector"] for x in rows.orderBy(order, "key", "vector").limit(clusters).collect()], np.int64)
    if not len(centroids):
        nothing = "key long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
        return spark.createDataFrame([], nothing)
    coded = rows.mapInArrow(_coded(centroids.shape[1]), CODED).checkpoint()
    for _ in range(rounds):
        parts = coded.mapInArrow(_sums(centroids), "cluster int, dimension int, total long, members long")
        sums = parts.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
        centroids = centroids.copy()
        for x in sums.collect():
            centroids[x["cluster"], x["dimension"]] = x["total"] // x["members"]
    found = coded.mapInArrow(_assigned(centroids), "key long, cluster int, distance long").checkpoint()
    inertia = {x["cluster"]: x["sum"] for x in found.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    named = [(i, inertia[i], sum(inertia.values()), centroids[i].tolist()) for i in sorted(inertia)]
    named = spark.createDataFrame(named, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(named), "cluster").select("key", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def clustered_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's cluster of 40, its distance from the centroid, and how tight the clusters are."""
    vectors = integer_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding")
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return cluster_vectors(vectors).select(
        F.col("key").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256")
    )
