"""Nearest neighbours and near copies of embeddings by the order of their nearest pivots.

A few vectors of the table serve as pivots.  Vectors that lie close together see
the same pivots nearest, in much the same order, so each vector is entered in the
lists of its nearest pivots and compared only where these orders agree.  What the
orders propose is always checked on the vectors themselves, in double precision.
No two pivots point nearly the same way: many pivots inside one dense group would
be about equally near to all its members, and their order would tell nothing.

Vectors that are null, all zero, of another length than most, or hold a null or a
number that isn't finite take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import connected_components, join_roots
from farebox.session import workspace

BLOCK_ROWS = 8192
QUERY_ROWS = 2048
LIST_ROWS = 4096
ROWS_PER_PIVOT = 400
PIVOT_COSINE = 0.8


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, vector as doubles) of the rows that can be compared."""
    rows = rows.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("key").isNotNull() & fine & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (usual["size"] if usual else 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    flat = np.concatenate([np.asarray(x.flatten()) for x in column.chunks])
    return flat.reshape(len(column), -1)


def _pivots(rows: DataFrame, total: int, count: int) -> np.ndarray:
    """Up to ``count`` vectors from a bounded sample by hash, no two with a cosine above ``PIVOT_COSINE``.

    ``total`` is the number of rows.  Only those of the smallest hashes are sorted, some
    times as many as wanted, so tasks don't send more the more of them there are.
    """
    if (share := 16 * count / max(total, 1)) < 1:
        rows = rows.where(F.xxhash64("vector") < int(share * 2**64) - 2**63)
    sample = rows.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(4 * count).toArrow()
    if not sample.num_rows:
        return np.zeros((0, 0))
    vectors = _matrix(sample["vector"])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    taken = np.zeros(0, np.int64)
    for start in range(0, len(unit), 512):
        part = unit[start : start + 512]
        free = (part @ unit[taken].T <= PIVOT_COSINE).all(axis=1)
        alike = part @ part.T > PIVOT_COSINE
        for i in range(len(part)):
            if free[i]:
                free[i + 1 :] &= ~alike[i, i + 1 :]
        taken = np.r_[taken, start + np.flatnonzero(free)][:count]
        if len(taken) == count:
            break
    return vectors[taken]


def _places(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """For each vector and pivot, how early the pivot comes: ``nearest`` for the first, 0 beyond the nearest."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :nearest]
    places = np.zeros((len(vectors), len(pivots)), np.int16)
    np.put_along_axis(places, order, np.arange(nearest, 0, -1, dtype=np.int16)[None], axis=1)
    return places


def nearest_vectors(
    rows: DataFrame, queries: DataFrame, neighbours: int = 20, pivots: int = 128, nearest: int = 48, checked: float = 0.4
) -> DataFrame:
    """The rows with the largest inner product to each query: query_id, rank, vec_id, score.

    Both tables are (key, vector) from ``usable_vectors``.  Rows are dealt into
    blocks, each with an inverted file per pivot.  A query adds up, over the lists
    of its own nearest pivots, how well the places agree (which orders rows as
    Spearman's footrule does), and the best ``checked`` share of each block is
    compared exactly.  A query never finds its own key; equal scores go by key.
    """
    largest = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()[0] or 1.0

    def lifted(vectors: np.ndarray) -> np.ndarray:
        # One more number gives all rows the same length; the nearest then have the largest inner product.
        return np.c_[vectors, np.sqrt(np.maximum(largest - (vectors**2).sum(axis=1), 0))]

    total = rows.count()
    found = _pivots(rows, total, pivots)
    centres = lifted(found) if len(found) else found
    nearest = min(nearest, max(1, len(centres) * 3 // 8))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if block.num_rows and asked.num_rows:
            keys, vectors = np.asarray(block["key"]), _matrix(block["vector"])
            order = np.argsort(keys, kind="stable")
            keys, vectors = keys[order], vectors[order]
            places = _places(lifted(vectors), centres, nearest)
            lists = [np.flatnonzero(column) for column in places.T]
            entries = [places[members, i] for i, members in enumerate(lists)]
            wanted = _matrix(asked["vector"])
            own = _places(np.c_[wanted, np.zeros(len(wanted))], centres, nearest)
            keep = max(neighbours + 1, int(len(keys) * checked))
            for query, vector, place in zip(np.asarray(asked["key"]), wanted, own):
                agree = np.zeros(len(keys), np.int32)
                for pivot in np.flatnonzero(place):
                    agree[lists[pivot]] += np.minimum(entries[pivot], place[pivot])
                least = np.partition(agree, -keep)[-keep] if keep < len(keys) else 0
                near = np.flatnonzero((agree >= least) & (keys != query))
                # Summed pair by pair, so that equal vectors have equal scores.
                score = np.einsum("ij,j->i", vectors[near], vector)
                best = np.argsort(-score, kind="stable")[:neighbours]
                out.append((np.full(len(best), query), keys[near][best], score[best]))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0)] * 3
        kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({name: pa.array(x).cast(kind) for (name, kind), x in zip(kinds.items(), columns)})

    row_blocks = 1 + total // BLOCK_ROWS
    query_blocks = 1 + queries.count() // QUERY_ROWS

    def dealt(table: DataFrame, blocks: int, name: str, others: int, other: str) -> DataFrame:
        """Each row's own block, combined with every block of the other table."""
        own = F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias(name)
        return table.select("key", "vector", own, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    blocks = dealt(rows, row_blocks, "rows", query_blocks, "queries").groupBy("rows", "queries")
    asked = dealt(queries, query_blocks, "queries", row_blocks, "rows").groupBy("rows", "queries")
    found = blocks.cogroup(asked).applyInArrow(search, "query_id long, vec_id long, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id", "score"))), 1, neighbours)
    return (
        found.groupBy("query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("place", "hit"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")
    )


def near_vectors(rows: DataFrame, least_cosine: float = 0.95, nearest: int = 8, shared: int = 2) -> DataFrame:
    """(key, n_links, component) of every row of (key, vector) from ``usable_vectors``.

    Two vectors are linked if they share ``shared`` of their ``nearest`` pivots and
    their cosine is at least ``least_cosine``.  Equal vectors are counted, not
    compared.  A pair is judged in the list of its first shared pivot only, so
    link counts add up; long lists are cut into blocks that meet pairwise.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    rows = rows.withColumn("length", length).select("key", F.transform("vector", lambda x: x / F.col("length")).alias("vector"))
    classes = rows.groupBy("vector").agg(F.min("key").alias("node"), F.count("*").alias("copies")).checkpoint()
    total = classes.count()
    pivots = _pivots(classes, total, max(128, min(8192, total // ROWS_PER_PIVOT)))
    nearest, shared = min(nearest, len(pivots)), min(shared, len(pivots))

    def order(batches):
        for batch in batches:
            if batch.num_rows:
                places = _places(_matrix(pa.chunked_array([batch["vector"]])), pivots, nearest)
                lists = pa.array([np.flatnonzero(x).astype(np.int32) for x in places], pa.list_(pa.int32()))
                yield pa.record_batch([*batch.columns, lists], [*batch.schema.names, "pivots"])

    ordered = classes.mapInArrow(order, "vector array<double>, node long, copies long, pivots array<int>")
    entries = ordered.select("*", F.explode("pivots").alias("pivot")).checkpoint()
    sizes = entries.groupBy("pivot").agg(F.ceil(F.count("*") / LIST_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    entries = entries.join(sizes, "pivot").withColumn("block", block).withColumn("other", met)
    entries = entries.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(table: pa.Table) -> pa.Table:
        vectors, nodes, copies = _matrix(table["vector"]), np.asarray(table["node"]), np.asarray(table["copies"])
        pivot, block = table["pivot"][0].as_py(), np.asarray(table["block"])
        used, column = np.unique(_matrix(table["pivots"]), return_inverse=True)
        member = np.zeros((len(nodes), len(used)), np.float32)
        np.put_along_axis(member, column.reshape(len(nodes), -1), 1, axis=1)
        # An earlier pivot weighs more than all others together, so that one sum tells whether any is shared.
        weight = np.where(used < pivot, nearest + 1, 1).astype(np.float32)
        root, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
        apart = table["low"][0].as_py() != table["high"][0].as_py()
        for start in range(0, len(nodes), 512):
            part = slice(start, start + 512)
            close = vectors[part] @ vectors.T >= least_cosine
            close[np.arange(len(close)), np.arange(start, start + len(close))] = False
            if apart:
                close &= block[part, None] != block[None]
            near = np.flatnonzero(close.any(axis=0))
            common = (member[part] * weight) @ member[near].T
            fine = close[:, near] & (common >= shared) & (common <= nearest)
            links[part] += fine @ copies[near]
            one, two = np.nonzero(fine & (root[part, None] != root[near]))
            root = join_roots(root, one + start, near[two])
        linked = np.flatnonzero(links)
        return pa.table({"node": nodes[linked], "other": nodes[root[linked]], "links": links[linked]})

    found = entries.groupBy("pivot", "low", "high").applyInArrow(compare, "node long, other long, links long").checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "other"))
    named = classes.join(links, "node", "left").join(groups, "node", "left")
    return rows.join(named, "vector").select(
        "key",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
    )


def nearest_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    workspace(spark)
    rows = usable_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding").checkpoint()
    return nearest_vectors(rows, rows.where("key % 20 = 0"))


def near_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """For every embedding, how many others have a cosine of 0.95 or more, and the first of its group."""
    workspace(spark)
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    usable = usable_vectors(embeddings, "vec_id", "embedding")
    groups = near_vectors(usable.checkpoint())
    # Unusable vectors are linked with nothing; every row keeps its own result.
    unusable = embeddings.select("vec_id").exceptAll(usable.select("key"))
    alone = unusable.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    groups = groups.select(F.col("key").alias("vec_id"), "n_links", F.col("component").alias("component_id")).union(alone)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
