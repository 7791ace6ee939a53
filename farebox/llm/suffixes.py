"""Remove byte passages that occur twice, by merging sorted runs of suffixes.

Sorting every suffix of a corpus would exchange far more than the corpus, so
suffixes start only at anchors: of each stretch of ``length`` bytes the place
with the smallest hash of the next ``SEED`` bytes.  Equal stretches have the same
anchor, and an anchor whose seed occurs once is dropped.  The text after each
remaining anchor and the text before it, read backwards, are sorted by the tasks
that find them, front-coded (each string only says how much of the one before it
keeps) and merged by trees of losers that never compare a known common prefix
again.  From the common prefixes in both orders follows, for every distance
before the anchor, whether the stretch that starts there occurs again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import words as w
from farebox.session import workspace

SEED = 64
ANCHOR_BYTES = 1 << 18
RUN_SUFFIXES = 40_000
PART_SUFFIXES = 50_000
PLACE_BITS = np.uint64(30)
RUN = "part int, texts array<long>, places array<int>, after binary, before binary, before_of array<int>"


def _anchors(data: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and seed hash of the anchors of all stretches of ``length`` bytes that lie in one text."""
    seeds = w.window_hashes(w.scrambled(data.astype(np.uint64)), SEED)
    width = length - SEED + 1
    if len(seeds) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    # Hash above, place below: the smallest number is the leftmost smallest hash.
    order = (seeds >> PLACE_BITS << PLACE_BITS) | np.arange(len(seeds), dtype=np.uint64)
    padded = np.r_[order, np.full(-len(order) % width, ~np.uint64(0))].reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(seeds) - width + 1
    least = np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts])
    ends = np.repeat(rows[1:], np.diff(rows))[:starts]
    at = np.unique(least[np.arange(starts) + length <= ends] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    return at, seeds[at]


def _anchors_by_piece(data: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``_anchors`` of pieces that overlap by a stretch, so that memory doesn't grow with the texts."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for start in range(0, max(1, len(data) - length + 1), ANCHOR_BYTES):
        end = min(len(data), start + ANCHOR_BYTES + length - 1)
        inside = rows[np.searchsorted(rows, start, side="right") : np.searchsorted(rows, end, side="left")]
        at, seeds = _anchors(data[start:end], np.r_[start, inside, end] - start, length)
        found.append((at + start, seeds))
    at, first = np.unique(np.concatenate([x[0] for x in found]), return_index=True)
    return at, np.concatenate([x[1] for x in found])[first]


def _anchor_rows(length: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text"):
            data, bounds = w.text_bytes(batch["text"])
            at, seeds = _anchors_by_piece(data, bounds, length)
            row = np.searchsorted(bounds, at, side="right") - 1
            yield pa.record_batch(
                {
                    "text_id": batch["text_id"].take(pa.array(row)),
                    "place": pa.array((at - bounds[row]).astype(np.int32)),
                    "seed": pa.array(seeds.view(np.int64)),
                }
            )

    return rows


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of which the first ``known`` bytes need no look."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (differ.bit_length() + 7) // 8


def front_coded(strings: list[bytes]) -> bytes:
    """Sorted strings, each as what it shares with the one before and the rest."""
    shared = [common_prefix(a, b, 0) for a, b in zip([b"", *strings], strings)]
    sizes = np.array([len(strings), *shared, *map(len, strings)], "<u4").tobytes()
    return zstandard.compress(sizes + b"".join(x[n:] for x, n in zip(strings, shared)), 1)


def _decoded(run: bytes) -> tuple[list[int], list[bytes]]:
    run = zstandard.decompress(run)
    count = int.from_bytes(run[:4], "little")
    shared, sizes = np.frombuffer(run, "<u4", 2 * count, 4).reshape(2, -1).tolist()
    at, last, strings = 4 + 8 * count, b"", []
    for keep, size in zip(shared, sizes):
        last = last[:keep] + run[at : at + size - keep]
        at += size - keep
        strings.append(last)
    return shared, strings


def merged(runs: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """All strings of front-coded runs in order: (run, place in it, bytes shared with the string before).

    A tree holds the loser of every match.  Each string knows what it shares with
    the last one that left the tree: who shares more is smaller, and only equals
    are compared, from there on.
    """
    decoded = [_decoded(x) for x in runs]
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    place, shared = [0] * leaves, [0] * leaves
    texts: list[bytes | None] = [x[1][0] for x in decoded] + [None] * (leaves - len(runs))

    def match(a: int, b: int) -> tuple[int, int]:
        one, two = texts[a], texts[b]
        if one is None or two is None:
            return (b, a) if one is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        both = common_prefix(one, two, shared[a])
        if one[both : both + 1] <= two[both : both + 1]:
            shared[b] = both
            return a, b
        shared[a] = both
        return b, a

    losers, best = [0] * leaves, [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        best[node], losers[node] = match(best[2 * node], best[2 * node + 1])
    winner = best[1]
    while texts[winner] is not None:
        yield winner, place[winner], shared[winner]
        place[winner] += 1
        keeps, strings = decoded[winner]
        more = place[winner] < len(strings)
        texts[winner], shared[winner] = (strings[place[winner]], keeps[place[winner]]) if more else (None, 0)
        node = (winner + leaves) // 2
        while node:
            winner, losers[node] = match(winner, losers[node])
            node //= 2


def _run_rows(length: int, parts: int) -> Callable:
    """Sorted runs of the text after and before the anchors listed in ``places``."""

    def runs(found: dict[int, list[tuple[bytes, bytes, int, int]]]) -> pa.RecordBatch:
        rows = []
        for part, suffixes in found.items():
            suffixes.sort()
            order = sorted(range(len(suffixes)), key=lambda i: suffixes[i][1])
            after, before, texts, places = zip(*suffixes)
            coded = front_coded(list(after)), front_coded([before[i] for i in order])
            rows.append((part, texts, places, *coded, order))
        kinds = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.list_(pa.int32())]
        names = ["part", "texts", "places", "after", "before", "before_of"]
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, count = defaultdict(list), 0
        for batch in w.slices(batches, "text"):
            for key, text, anchors in zip(*(batch[x].to_pylist() for x in ("text_id", "text", "anchors"))):
                data = text.encode() if anchors else b""
                for anchor in anchors:
                    at = anchor["place"]
                    before = data[max(0, at - length + SEED) : at][::-1]
                    found[anchor["seed"] % parts].append((data[at : at + length], before, key, at))
                count += len(anchors)
                if count >= RUN_SUFFIXES:
                    yield runs(found)
                    found, count = defaultdict(list), 0
        if found:
            yield runs(found)

    return rows


def _repeated_spans(length: int) -> Callable:
    def spans(table: pa.Table) -> pa.Table:
        """Merge one part's runs and find the stretches around its anchors that occur again."""
        first = np.cumsum([0, *(len(x) for x in table["texts"])])
        count = first[-1]
        orders = []
        back = [x.as_py() for x in table["before_of"]]
        for name in ("after", "before"):
            order = [
                (first[run] + (place if name == "after" else back[run][place]), shared)
                for run, place, shared in merged(table[name].to_pylist())
            ]
            orders.append(np.array(order, np.int64).T)
        (after, after_shared), (before, before_shared) = orders
        texts = np.concatenate([np.asarray(x.values) for x in table["texts"]])
        places = np.concatenate([np.asarray(x.values) for x in table["places"]]).astype(np.int64)
        nearest, farthest = np.full(count, length), np.full(count, -1)
        right, left = np.empty((2, count), np.int64)
        for distance in range(length - SEED + 1):
            # Anchors are alike on a side while neighbours in that order share enough.
            right[after] = np.cumsum(after_shared < length - distance)
            left[before] = np.cumsum(before_shared < distance)
            pair = right * (count + 1) + left
            order = np.argsort(pair, kind="stable")
            same = pair[order[1:]] == pair[order[:-1]]
            again = np.r_[order[1:][same], order[:-1][same]]
            again = again[places[again] >= distance]
            nearest[again] = np.minimum(nearest[again], distance)
            farthest[again] = distance
        hit = farthest >= 0
        return pa.table(
            {"text_id": texts[hit], "start": places[hit] - farthest[hit], "end": places[hit] - nearest[hit] + length}
        )

    return spans


def _kept_rows(length: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text"):
            data, bounds = w.text_bytes(batch["text"])
            sizes = np.diff(bounds)
            change = np.zeros(len(data) + 1, np.int32)
            for column, by in (("starts", 1), ("ends", -1)):
                row = np.asarray(pa.compute.list_parent_indices(batch[column]))
                np.add.at(change, bounds[row] + np.asarray(batch[column].flatten()), by)
            removed = np.cumsum(change)[:-1] > 0
            removed |= np.repeat((np.asarray(batch["copies"]) > 1) & (sizes >= length), sizes)
            opens = removed & ~np.r_[False, removed[:-1]]
            opens[bounds[:-1][sizes > 0]] = removed[bounds[:-1][sizes > 0]]
            per_row = [np.diff(np.r_[0, np.cumsum(x)][bounds]).astype(np.int64) for x in (removed, opens)]
            kept = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            columns = [batch["text_id"], pa.array(sizes.astype(np.int64)), *map(pa.array, per_row), pa.array(kept, pa.binary())]
            yield pa.record_batch(columns, ["text_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows


def remove_repeated_bytes(documents: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (binary) of every row of ``documents`` (doc_id, text).

    Removed is every byte inside ``length`` bytes that also start anywhere else, in
    the same text or another.  All is judged on the given texts; null is empty.
    Equal texts, told by a 64-bit hash, are searched once and lose all if long
    enough.  Rows with repeated or null ids are documents like any other.
    """
    workspace(documents.sparkSession)
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    documents = documents.withColumn("text_id", F.xxhash64("text"))
    texts = documents.groupBy("text_id").agg(F.any_value("text").alias("text"), F.count("*").alias("copies"))

    anchors = documents.select("text_id", "text").mapInArrow(_anchor_rows(length), "text_id long, place int, seed long")
    spread = [f(x).alias(f"{n}_{x}") for x in ("text_id", "place") for n, f in (("low", F.min), ("high", F.max))]
    shared = anchors.groupBy("seed").agg(*spread).where("low_text_id < high_text_id or low_place < high_place").select("seed")
    marks = anchors.join(shared, "seed").distinct().checkpoint()
    anchors = marks.groupBy(F.col("text_id").alias("id")).agg(F.collect_list(F.struct("place", "seed")).alias("anchors"))
    parts = 1 + marks.count() // PART_SUFFIXES
    runs = (
        texts.join(anchors, F.col("text_id") == F.col("id"), "left")
        # The number of copies is read only so that the exchange of texts is the one that serves the last step.
        .select("text_id", "text", "copies", F.coalesce("anchors", F.array().cast("array<struct<place:int,seed:bigint>>")).alias("anchors"))
        .mapInArrow(_run_rows(length, parts), RUN)
    )
    spans = runs.groupBy("part").applyInArrow(_repeated_spans(length), "text_id long, start long, end long")
    lists = [F.collect_list(x).alias(f"{x}s") for x in ("start", "end")]
    spans = spans.groupBy(F.col("text_id").alias("id")).agg(*lists)
    none = F.array().cast("array<bigint>")
    kept = (
        texts.join(spans, F.col("text_id") == F.col("id"), "left")
        .select("text_id", "text", "copies", F.coalesce("starts", none).alias("starts"), F.coalesce("ends", none).alias("ends"))
        .mapInArrow(_kept_rows(length), "text_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
    return documents.select("doc_id", "text_id").join(kept, "text_id").drop("text_id")


def repeated_bytes_job(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document, how many stand in 200 bytes that occur again, and a digest of the rest."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
