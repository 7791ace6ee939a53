"""Remove word passages that an earlier document already has.

A passage counts when ``length`` consecutive words also stand in a document of a
smaller id.  Hashing and exchanging every such window would cost a row per word,
so only short windows (anchors) at the places of a difference cover are hashed:
for any two offsets some shift brings both to a covered place, hence two equal
passages always share an anchor however they are aligned.  Only around shared
anchors are the full windows hashed and compared.

Documents whose whole text stands in an earlier one need no search and take
part only through their first copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farebox.llm import words as w
from farebox.session import workspace

# Period and places: the places' differences give every number below the period.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}


def _cover(length: int) -> tuple[int, np.ndarray]:
    """The longest period that leaves anchors of over a third of the window, and its places as a mask."""
    period = max((p for p in COVERS if p * 3 <= length * 2), default=1)
    return period, np.isin(np.arange(period), COVERS.get(period, (0,)))


def _anchors(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, row and hash of the anchors of all texts that have room for a window."""
    period, covered = _cover(length)
    size = length - period + 1
    row = w.row_of(first)
    place = np.arange(len(words)) - first[row]
    room = np.diff(first)[row]
    at = np.flatnonzero(covered[place % period] & (place + size <= room) & (room >= length))
    return at, row[at], w.window_hashes(words, size)[at]


def _anchor_rows(length: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text"):
            _, row, hashes = _anchors(*w.word_hashes(*w.text_bytes(batch["text"])), length)
            _, once = np.unique(w.keyed(row, hashes), return_index=True)
            texts = np.array([xxh64_intdigest(x or "") for x in batch["text"].to_pylist()], np.uint64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pa.array(row[once])),
                    "text_hash": pa.array(texts[row[once]].view(np.int64)),
                    "hash": pa.array(hashes[once].view(np.int64)),
                }
            )

    return rows


def _window_rows(length: int) -> Callable:
    """Both hashes of every window that holds an anchor listed in the row's ``marks``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        period, _ = _cover(length)
        for batch in w.slices(batches, "text"):
            batch = batch.filter(pa.compute.greater(pa.compute.list_value_length(batch["marks"]), 0))
            words, first = w.word_hashes(*w.text_bytes(batch["text"]))
            at, row, hashes = _anchors(words, first, length)
            at = at[np.isin(w.keyed(row, hashes), w.listed(batch["marks"]))]
            # A window holds an anchor if it starts at most period - 1 words before it.
            near = np.zeros(len(words) + 1, np.int64)
            np.add.at(near, np.maximum(at - period + 1, 0), 1)
            np.add.at(near, at + 1, -1)
            row = w.row_of(first)
            starts = np.flatnonzero((np.cumsum(near)[:-1] > 0) & (np.arange(len(words)) + length <= first[1:][row]))
            one, two = (w.window_hashes(words, length, salt)[starts] for salt in (1, 2))
            _, once = np.unique(w.keyed(row[starts], one), return_index=True)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pa.array(row[starts][once])),
                    "hash": pa.array(one[once].view(np.int64)),
                    "check": pa.array(two[once].view(np.int64)),
                }
            )

    return rows


def _kept_rows(length: int) -> Callable:
    """The kept words of every text, without windows listed in the row's ``marks``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text"):
            words, first = w.word_hashes(*w.text_bytes(batch["text"]))
            row = w.row_of(first)
            hashes = w.window_hashes(words, length, 1)
            starts = np.flatnonzero(np.isin(w.keyed(row[: len(hashes)], hashes), w.listed(batch["marks"])))
            starts = starts[starts + length <= first[1:][row[starts]]]
            covered = np.zeros(len(words) + 1, np.int64)
            covered[starts] += 1
            covered[starts + length] -= 1
            keep = np.cumsum(covered)[:-1] == 0
            counts = np.diff(first)
            whole = np.asarray(batch["copied"]) & (counts >= length)
            keep &= ~whole[row]
            texts = [
                b" ".join(compress((text or "").encode().split(), keep[a:b].tolist())).decode()
                for text, a, b in zip(batch["text"].to_pylist(), first[:-1], first[1:])
            ]
            kept = np.diff(np.r_[0, np.cumsum(keep)][first])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": pa.array(counts.astype(np.int64)),
                    "n_removed": pa.array((counts - kept).astype(np.int64)),
                    "kept_text": pa.array(texts, pa.string()),
                }
            )

    return rows


def remove_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of every row of ``documents`` (doc_id, text).

    Removed is each word inside ``length`` consecutive words that also stand in a
    document with a smaller doc_id.  All is judged on the given texts.  Kept words
    are joined by one space.  Null and empty texts give empty ones; rows of the
    same doc_id are judged alone and do not count as earlier than each other, nor
    does a null doc_id count as earlier or later than any.
    """
    workspace(documents.sparkSession)
    anchors = documents.select("doc_id", "text").mapInArrow(_anchor_rows(length), "doc_id long, text_hash long, hash long")
    shared = anchors.groupBy("hash").agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high"))
    marks = anchors.select("doc_id", "hash").join(shared.where("low < high").select("hash"), "hash").checkpoint()

    ids = documents.select("doc_id", F.md5("text").alias("digest"))
    firsts = ids.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = ids.join(firsts, "digest").where("doc_id > first_id").select("doc_id", "digest").checkpoint()
    # The steps below read the texts by doc_id three times; one exchange serves them all.
    texts = documents.select("doc_id", "text").repartition("doc_id")

    def with_marks(marks: DataFrame) -> DataFrame:
        """Each text with its document's marks, and whether it is a copy of an earlier one."""
        notes = copies.unionByName(marks.select("doc_id", "hash"), allowMissingColumns=True)
        notes = notes.groupBy(F.col("doc_id").alias("noted_id")).agg(
            F.collect_list("hash").alias("marks"), F.collect_set("digest").alias("digests")
        )
        copied = F.when(F.size("digests") > 0, F.array_contains("digests", F.md5("text")))
        return texts.join(notes, F.col("doc_id") == F.col("noted_id"), "left").select(
            "doc_id",
            "text",
            F.coalesce("marks", F.array().cast("array<bigint>")).alias("marks"),
            F.coalesce(copied, F.lit(False)).alias("copied"),
        )

    windows = with_marks(marks).where("not copied").mapInArrow(_window_rows(length), "doc_id long, hash long, check long")
    earliest = windows.groupBy("hash", "check").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    repeats = windows.join(earliest.where("first_id < last_id"), ["hash", "check"]).where("doc_id > first_id")
    schema = "doc_id long, n_words long, n_removed long, kept_text string"
    return with_marks(repeats).mapInArrow(_kept_rows(length), schema)


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many stand in a 50-word passage of an earlier one, and a digest of the rest."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
