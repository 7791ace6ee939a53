"""Rank documents for given texts by the terms they share, weighed as BM25 does, in whole numbers.

Only the items' own terms matter, so each task keeps of its documents the counts of
these terms, most frequent term first.  Sorted that way, documents that begin alike
share the paths of a tree.  Every node knows the largest count of each term and the
smallest length measure below it, hence a score that no document there can exceed.
An item goes down the most promising branches first and leaves out those that can't
reach its list any more.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.suffixes import common_prefix
from farebox.llm.words import slices

# Letters and digits stay, A-Z in lower case; other ASCII characters divide terms.
TERM_BYTES = bytes(x if x > 127 or chr(x).isalnum() else 32 for x in range(256)).lower()
PIECE_BYTES = 1 << 20
ITEM_BLOCK = 500
TREE_DOCUMENTS = 8192
TREE_COUNTS = 1 << 21
LEAF_DOCUMENTS = 64
MERGED_PARTS = 64


def term_counts(text: str | None, vocabulary: dict[bytes, int]) -> tuple[int, Counter]:
    """The number of terms in a text, and how often it has each of ``vocabulary`` (by its number)."""
    data = (text or "").encode().translate(TERM_BYTES)
    total, counts, at = 0, Counter(), 0
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES)
        terms = data[at : end if end >= 0 else len(data)].split()
        total += len(terms)
        counts.update(map(vocabulary.get, terms))
        at = end if end >= 0 else len(data)
    counts.pop(None, None)
    return total, counts


def _statistics(vocabulary: dict[bytes, int]) -> Callable:
    """For each term the documents that hold it; as term -1, documents with terms and their length."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, length = Counter(), 0, 0
        for batch in slices(batches, "text"):
            for text in batch["text"]:
                total, counts = term_counts(text.as_py(), vocabulary)
                held.update(counts.keys())
                documents += total > 0
                length += total
        columns = [[-1, *held], [documents, *held.values()], [length] + [0] * len(held)]
        yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["term", "documents", "length"])

    return rows


def _quotient(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """How much a term counts that occurs ``tf`` times; it grows with ``tf`` and falls with ``m``."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


class DocumentTree:
    """Documents (id, m, {term: count}) under the paths of their terms; terms are numbered by falling frequency."""

    def __init__(self, documents: list[tuple[int, int, dict[int, int]]], terms: int):
        paths = [np.array(sorted(counts), ">u4").tobytes() for _, _, counts in documents]
        order = sorted(range(len(documents)), key=paths.__getitem__)
        self.paths = [paths[i] for i in order]
        self.ids = np.array([documents[i][0] for i in order], np.int64)
        self.first = np.cumsum([0, *(len(x) // 4 for x in self.paths)])
        self.terms = np.frombuffer(b"".join(self.paths), ">u4").astype(np.int64)
        counts = np.fromiter((documents[i][2][t] for i, path in zip(order, self.paths) for t in np.frombuffer(path, ">u4")), np.int64)
        m = np.array([documents[i][1] for i in order], np.int64)
        self.parts = _quotient(counts, np.repeat(m, np.diff(self.first)))

        self.ranges, self.below = [(0, len(order))], []
        for node, (start, end) in enumerate(self.ranges):
            cuts = self._cuts(start, end)
            self.below.append(range(len(self.ranges), len(self.ranges) + len(cuts) - 1) if len(cuts) > 2 else range(0))
            if len(cuts) > 2:
                self.ranges += zip(cuts, cuts[1:])
        most, least = np.zeros((len(self.ranges), terms), np.int64), np.zeros(len(self.ranges), np.int64)
        for node in range(len(self.ranges) - 1, -1, -1):
            start, end = self.ranges[node]
            least[node] = m[start:end].min()
            if self.below[node]:
                most[node] = most[self.below[node].start : self.below[node].stop].max(axis=0)
            else:
                inside = slice(self.first[start], self.first[end])
                np.maximum.at(most[node], self.terms[inside], counts[inside])
        self.limits = _quotient(most, least[:, None]).astype(np.int32)

    def _cuts(self, start: int, end: int) -> list[int]:
        """Where the paths of a range part; neighbours that part alone stay together up to a leaf's size."""
        one, last = self.paths[start], self.paths[end - 1]
        if end - start <= LEAF_DOCUMENTS or one == last:
            return [start, end]
        at = common_prefix(one, last, 0) // 4 * 4
        step = [self.paths[i][at : at + 4] for i in range(start, end)]
        parts = [start + i for i in range(1, len(step)) if step[i] != step[i - 1]] + [end]
        cuts, before = [start], start
        for part in parts:
            if part - cuts[-1] > LEAF_DOCUMENTS and before > cuts[-1]:
                cuts.append(before)
            before = part
        return [*cuts, end]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores, ids), at most ``most``, with the documents of this tree that belong there."""
        scores, ids = best
        limits = self.limits[:, terms] @ weights
        weight = np.zeros(self.limits.shape[1], np.int64)
        weight[terms] = weights
        waiting = [0]
        while waiting:
            node = waiting.pop()
            # An equal score may still go first by its smaller id.
            least = max(1, scores[-1] if len(scores) == most else 1)
            if limits[node] < least:
                continue
            if self.below[node]:
                waiting += sorted(self.below[node], key=limits.__getitem__)
                continue
            start, end = self.ranges[node]
            inside = slice(self.first[start], self.first[end])
            found = np.add.reduceat(weight[self.terms[inside]] * self.parts[inside], self.first[start:end] - self.first[start])
            hit = found >= least
            if hit.any():
                scores, ids = np.r_[scores, found[hit]], np.r_[ids, self.ids[start:end][hit]]
                order = np.lexsort((ids, -scores))[:most]
                scores, ids = scores[order], ids[order]
        return scores, ids


def _best(vocabulary: dict[bytes, int], items: list[tuple[int | None, np.ndarray, np.ndarray]], total: tuple[int, int], most: int) -> Callable:
    """The best documents of each task for every item (id, terms, weights)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(items)
        waiting, size = [], 0

        def search() -> None:
            tree = DocumentTree(waiting, len(vocabulary))
            for i, (_, terms, weights) in enumerate(items):
                best[i] = tree.search(terms, weights, best[i], most)

        for batch in slices(batches, "text"):
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                length, counts = term_counts(text.as_py(), vocabulary)
                if counts and key is not None:
                    waiting.append((key, 50 + 50 * length * total[0] // total[1], counts))
                    size += len(counts)
                if len(waiting) == TREE_DOCUMENTS or size > TREE_COUNTS:
                    search()
                    waiting, size = [], 0
        if waiting:
            search()
        keys = [key for (key, _, _), (scores, _) in zip(items, best) for _ in scores]
        scores, ids = (np.concatenate([nothing, *x]) for x in (zip(*best) if best else ([], [])))
        yield pa.record_batch({"item_id": pa.array(keys, pa.int64()), "doc_id": pa.array(ids), "score": pa.array(scores)})

    return rows


def rank_documents(documents: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """item_id, rank, doc_id and score of the ``most`` best documents (doc_id, text) for each item (item_id, text).

    Terms are runs of letters and digits, where every character beyond ASCII counts
    as a letter and only A-Z are lower-cased.  Equal scores go by doc_id; documents
    that share no term are not listed.  Items are taken in blocks, each against all
    documents.  Texts of one item_id make one item; null texts have no terms.
    Documents without a doc_id count in the statistics but are never listed.
    """
    found = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    texts, blocks = documents.select("doc_id", "text"), 1 + items.count() // ITEM_BLOCK
    for block in range(blocks):
        asked: dict[int | None, set[bytes]] = {}
        for x in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect():
            asked.setdefault(x["item_id"], set()).update((x["text"] or "").encode().translate(TERM_BYTES).split())
        names = sorted(set().union(*asked.values()))
        parts = texts.mapInArrow(_statistics({x: i for i, x in enumerate(names)}), "term long, documents long, length long")
        sums = parts.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("length").alias("length")).collect()
        held = {x["term"]: x["documents"] for x in sums}
        count, length = held.pop(-1, 0), sum(x["length"] for x in sums)
        # Terms that no document has are left out, the others numbered by falling frequency.
        order = sorted(held, key=lambda term: (-held[term], term))
        vocabulary = {names[term]: i for i, term in enumerate(order)}
        weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * held[term] + 1))) for term in order], np.int64)
        wanted = {key: np.array(sorted(vocabulary[x] for x in terms if x in vocabulary), np.int64) for key, terms in asked.items()}
        ready = [(key, terms, weights[terms]) for key, terms in wanted.items() if len(terms)]
        found = found.union(texts.mapInArrow(_best(vocabulary, ready, (count, length), most), "item_id long, doc_id long, score long"))
    # First the best of a part of the tasks, so that no item gathers the lists of all tasks at once.
    found = found.withColumn("part", F.spark_partition_id() % MERGED_PARTS)
    for keys in (["item_id", "part"], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return found.select("item_id", "rank", "doc_id", "score")


def ranked_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
