"""Near copies by SimHash: fingerprints few bits apart, found by joining binary tries with themselves.

Equal fingerprints are joined first.  If two differ in at most ``most_bits`` of
their 64 bits, they agree in at least one of ``most_bits + 1`` blocks, so every
fingerprint is put into one trie per block, under that block's value.  A trie is
joined with itself from the top: pairs of nodes go down together, count the bits
in which they differ and are dropped once these are too many.  Tries that hold
very many fingerprints are split again, by the blocks of their remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farebox.llm.components import connected_components, join_roots
from farebox.llm.words import slices
from farebox.session import workspace

SEED = 42
TRIE_ROWS = 50_000
FRONTIER = 1 << 20
# For every byte, its bits as eight counters of one byte each.
COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The bits set in over half of the hashes of all ``shingle``-word sequences, repeats included.

    A-Z count as a-z.  Fewer words than a sequence needs are one sequence; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined, ends = b" ".join(words), np.cumsum([len(x) + 1 for x in words])
    starts = np.r_[0, ends[:-1]][: len(words) - size + 1].tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 255):
        counts += COUNTERS[hashes[part : part + 255].view(np.uint8).reshape(-1, 8)].sum(axis=0).view(np.uint8)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = np.array([fingerprint(x, shingle) for x in batch["text"].to_pylist()], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(prints.view(np.int64))})

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, fingerprint long")


def close_roots(trie: np.ndarray, bits: np.ndarray, most_bits: int) -> np.ndarray:
    """For distinct ``bits``, sorted within each ``trie``: the smallest place linked to each, also over others.

    Places are linked if they are in one trie and differ in at most ``most_bits`` bits.
    """
    n = len(bits)
    root = np.arange(n)
    bounds = np.r_[np.flatnonzero(np.r_[True, trie[1:] != trie[:-1]]), n] if n else np.zeros(1, int)
    ones = [np.r_[0, np.cumsum((bits >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)] for depth in range(64)]
    top = np.stack([bounds[:-1], bounds[1:], bounds[:-1], bounds[1:], np.zeros(len(bounds) - 1, np.int64)])
    waiting = [(0, top)]
    while waiting:
        depth, pairs = waiting.pop()
        a, a_end, b, b_end, differ = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            x, y = a[single], b[single]
            near = np.bitwise_count(bits[x] ^ bits[y]) <= most_bits
            root = join_roots(root, x[near], y[near])
            a, a_end, b, b_end, differ = pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            waiting += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        count = ones[depth]
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        below = np.concatenate(
            [
                [a, a_mid, b, b_mid, differ],
                [a_mid, a_end, b_mid, b_end, differ],
                [a, a_mid, b_mid, b_end, differ + 1],
                # The mirror image of the line above where a node is paired with itself.
                [a_mid, np.where(a == b, a_mid, a_end), b, b_mid, differ + 1],
            ],
            axis=1,
        )
        waiting.append((depth + 1, below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= most_bits)]))
    return root


def _block_values(bits: str, width: int, start: int, blocks: int) -> list:
    """``bits`` with each block of the bits after ``start`` rotated to the front of them."""
    rest = 64 - start
    low = F.lit((1 << rest) - 1 if rest < 64 else -1)
    tail, head = F.col(bits).bitwiseAND(low), F.col(bits).bitwiseAND(F.bitwise_not(low))
    turned = []
    for block in range(blocks):
        by = block * width
        left = F.shiftleft(tail, by).bitwiseAND(low)
        turned.append(head.bitwiseOR(left).bitwiseOR(F.shiftrightunsigned(tail, rest - by) if by else F.lit(0)))
    return turned


def close_links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links between distinct fingerprints that suffice to connect all within ``most_bits`` bits."""

    def join_tries(rows: pd.DataFrame) -> pd.DataFrame:
        bits = rows["bits"].to_numpy().view(np.uint64)
        order = np.lexsort((bits, rows["trie"].to_numpy()))
        own = rows["fingerprint"].to_numpy()[order]
        root = close_roots(rows["trie"].to_numpy()[order], bits[order], most_bits)
        moved = root != np.arange(len(root))
        return pd.DataFrame({"node": own[moved], "other": own[root[moved]]})

    blocks = most_bits + 1
    parts = 1 + prints.count() * blocks // TRIE_ROWS
    start, links = 0, None
    rows = prints.select("fingerprint", F.col("fingerprint").alias("bits"), F.lit(0).cast("long").alias("trie"))
    while True:
        # The trie's name: which blocks are in front, and their values.
        width = (64 - start) // blocks
        turned = F.posexplode(F.array(*_block_values("bits", width, start, blocks)))
        start += width
        rows = rows.select("fingerprint", "trie", turned.alias("block", "bits")).select(
            "fingerprint", "bits", F.xxhash64("trie", "block", F.shiftrightunsigned("bits", 64 - start)).alias("trie")
        )
        sizes = rows.groupBy("trie").agg(F.count("*").alias("size")).where(F.col("size") > TRIE_ROWS).checkpoint()
        last = (64 - start) // blocks == 0 or sizes.isEmpty()
        small = rows if last else rows.join(sizes, "trie", "left_anti")
        found = small.groupBy(F.pmod("trie", F.lit(parts)).alias("part")).applyInPandas(join_tries, "node long, other long")
        links = found if links is None else links.union(found)
        if last:
            return links
        rows = rows.join(sizes.select("trie"), "trie", "left_semi").checkpoint()


def near_copies(documents: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id of every document (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over fingerprints that differ
    in at most ``most_bits`` bits.  Texts without words share the fingerprint 0.
    A null doc_id is never a component's name, but its text links others; a
    component of such rows alone has none.
    """
    workspace(documents.sparkSession)
    marked = with_fingerprints(documents, shingle).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(close_links(prints, most_bits)).checkpoint()
    named = prints.join(groups, prints["fingerprint"] == groups["node"])
    least = named.groupBy("component").agg(F.min("first_id").alias("least_id"))
    named = groups.join(least, "component").select(F.col("node").alias("fingerprint"), "least_id")
    names = prints.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least_id", "first_id").alias("component_id")
    )
    return marked.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint of 3-word sequences and the first document of its group of near copies."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_copies(documents: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """The document of the smallest doc_id from each group of near copies, all columns as given.

    Repeated rows stay once.  If different texts share the id that stays, all of them stay, and so
    do rows without an id, as neither can be told apart by id.
    """
    groups = near_copies(documents, shingle, most_bits).where("doc_id is not null")
    first = F.bool_or(F.col("doc_id") == F.col("component_id"))
    ids = groups.groupBy(F.col("doc_id").alias("_id")).agg(first.alias("_first"), F.count("*").alias("_rows")).where("_first")
    # Packed into one column, the documents' own columns can't clash with these.
    packed = documents.where("doc_id is not null").select(F.struct("*").alias("_row"), F.col("doc_id").alias("_doc"))
    kept = packed.join(ids, F.col("_doc") == F.col("_id"))
    once, repeated = kept.where("_rows = 1"), kept.where("_rows > 1")
    repeated = repeated.withColumn("_text", F.col("_row.text")).dropDuplicates(["_doc", "_text"])
    kept = once.select("_row").union(repeated.select("_row")).select("_row.*")
    return kept.union(documents.where("doc_id is null"))
