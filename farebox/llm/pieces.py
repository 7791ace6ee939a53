"""Encode texts to the ids of a SentencePiece model and back, many words at a time.

Words of one length advance together, letter by letter.  At each place the
substrings that end there are looked up among the sorted hashes of the model's
pieces, and the best way to reach the place is kept as a backpointer.  In a
unigram model the best way has the largest score.  In a byte-pair model exactly
one way leads to each place: the one whose neighbouring pieces would not merge
otherwise, so the ids are those of the merges done in order.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from farebox.llm.words import powers, scrambled, slices

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
KNOWN_PAIRS = 1 << 20
CACHED_WORDS = 800_000
# Longer words, as texts without spaces have them, are encoded one by one and not kept.
LONG_WORD = 64
UNKNOWN_COST = 1e6
UNIGRAM = 1
UNITS = re.compile(f"{SPACE}+[^{SPACE}]*")
POWERS, INVERSES = powers(BASE, 4096), powers(BASE_INVERSE, 4096)


# Words and pairs of pieces seen by this process, for the model in use; tasks that follow find them again.
SEEN: dict[int, tuple[dict[str, bytes], np.ndarray]] = {}


def _hash(text: str) -> int:
    """The letters as digits of a number, so that hashes of substrings follow from those of prefixes."""
    return sum((ord(c) + 1) * int(POWERS[i]) for i, c in enumerate(text)) % (1 << 64)


class PieceModel:
    """A SentencePiece model's pieces as arrays, small enough to travel with a task."""

    def __init__(self, path: str):
        proto = model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        kind = {x.piece: x.type for x in proto.pieces}
        self.unigram = proto.trainer_spec.model_type == UNIGRAM
        names = [x.piece for x in proto.pieces]
        self.scores = np.array([x.score for x in proto.pieces])
        self.costs = (-self.scores).tolist()
        self.ids = {x: i for i, x in enumerate(names) if kind[x] in (1, 4)}
        self.first_byte = names.index("<0x00>")
        self.texts = [x.replace(SPACE, " ").encode() if x in self.ids else b"" for x in names]
        self.texts[self.first_byte : self.first_byte + 256] = [bytes([i]) for i in range(256)]
        self.longest = max(map(len, self.ids))
        self.sizes = np.array([len(x) for x in names])
        self.hashes = np.array([_hash(x) for x in names], np.uint64)
        # How a piece comes about: when, from which two, and whether merging its letters gives it at all.
        self.rank = np.where(self.sizes == 1, -np.inf, -self.scores)
        self.left, self.right = np.full((2, len(names)), -1)
        usable = []
        for text, i in self.ids.items():
            parts = [(i, -1, -1)] if len(text) == 1 or self.unigram else self.merged(text)
            if len(parts) == 1:
                usable.append(i)
                self.left[i], self.right[i] = parts[0][1:]
        usable = np.array(usable)
        order = np.argsort(self.hashes[usable])
        self.keys, self.found = self.hashes[usable][order], usable[order]

    def merged(self, text: str) -> list[tuple[int, int, int]]:
        """Merge neighbours, best score first and leftmost among equals: (piece, left part, right part)."""
        parts, texts = [(self.ids.get(c, -ord(c) - 2), -1, -1) for c in text], list(text)
        before, after, waiting = list(range(-1, len(text) - 1)), list(range(1, len(text) + 1)), []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(texts) and (piece := self.ids.get(texts[a] + texts[b])) is not None:
                heappush(waiting, (self.costs[piece], a, b, piece, len(texts[a]) + len(texts[b])))

        for i in range(1, len(text)):
            offer(i - 1, i)
        while waiting:
            _, a, b, piece, size = heappop(waiting)
            # Otherwise one of the two has been merged with another neighbour since.
            if texts[a] and texts[b] and len(texts[a]) + len(texts[b]) == size:
                parts[a], texts[a], texts[b] = (piece, parts[a][0], parts[b][0]), texts[a] + texts[b], ""
                after[a] = after[b]
                if after[b] < len(texts):
                    before[after[b]] = a
                offer(before[a], a)
                offer(a, after[a])
        return [part for part, text in zip(parts, texts) if text]

    def long_path(self, word: str) -> bytes:
        """The piece ids (as 32-bit integers) of one long word, in time that grows with its length."""
        if not self.unigram:
            return self.spelled([x[0] for x in self.merged(word)])
        best, back = [0.0], [(0, 0)]
        for end in range(1, len(word) + 1):
            ways = [(best[end - 1] - UNKNOWN_COST, -ord(word[end - 1]) - 2, end - 1)]
            for start in range(max(0, end - self.longest), end):
                if (piece := self.ids.get(word[start:end])) is not None:
                    ways.append((best[start] - self.costs[piece], piece, start))
            score, piece, start = max(ways, key=lambda way: way[0])
            best.append(score)
            back.append((piece, start))
        ids, at = [], len(word)
        while at:
            piece, at = back[at]
            ids.append(piece)
        return self.spelled(ids[::-1])

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.found[at], -1)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the letters of two neighbouring pieces gives just these two.

        Both are taken apart from the latest merge back.  If the parts that touch
        form a piece that would have been merged before, the two don't stay apart.
        """
        apart = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_until, right_until = np.full((2, len(left)), np.inf)
        while len(active):
            both = self.look_up(self.hashes[left] + POWERS[self.sizes[left]] * self.hashes[right])
            rank = np.where(both >= 0, -self.scores[both], np.inf)
            merged = (rank < left_until) & (rank <= right_until) & (both >= 0)
            apart[active[merged]] = False
            later = self.rank[left] > self.rank[right]
            go = ~merged & np.where(later, self.left[left] >= 0, self.left[right] >= 0)
            left_until = np.where(later, self.rank[left], left_until)[go]
            right_until = np.where(later, right_until, self.rank[right])[go]
            left, right = np.where(later, self.right[left], left)[go], np.where(later, right, self.left[right])[go]
            active = active[go]
        return apart

    def known_apart(self, left: np.ndarray, right: np.ndarray, memory: np.ndarray) -> np.ndarray:
        """``stay_apart`` with a memory of recent pairs, each in a place of its own or a shared one."""
        pair = (left.astype(np.int64) << 32) | (right << 1)
        place = (scrambled(pair.astype(np.uint64)) % np.uint64(len(memory))).astype(np.int64)
        new = np.flatnonzero(memory[place] >> 1 != pair >> 1)
        out = (memory[place] & 1).astype(bool)
        if len(new):
            out[new] = self.stay_apart(left[new], right[new])
            memory[place[new]] = pair[new] | out[new]
        return out

    def best_paths(self, words: list[str], memory: np.ndarray) -> list[bytes]:
        """The piece ids (as 32-bit integers) of words that have the same length."""
        size, n = len(words[0]), len(words)
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(n, size).T
        power, inverse = (POWERS, INVERSES) if size < len(POWERS) else (powers(BASE, size + 1), powers(BASE_INVERSE, size + 1))
        prefix = np.zeros((size + 1, n), np.uint64)
        np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * power[:size, None], axis=0, out=prefix[1:])
        piece, back = np.zeros((2, size + 1, n), np.int64)
        best = np.full((size + 1, n), -np.inf)
        best[0] = 0
        for end in range(1, size + 1):
            for start in range(max(0, end - self.longest), end):
                rows = np.arange(n) if self.unigram else np.flatnonzero(best[end] == -np.inf)
                found = self.look_up((prefix[end, rows] - prefix[start, rows]) * inverse[start])
                rows, found = rows[found >= 0], found[found >= 0]
                if self.unigram:
                    score = best[start, rows] + self.scores[found]
                else:
                    before, score = piece[start, rows], np.zeros(len(rows))
                    if start:
                        check = np.flatnonzero(before >= 0)
                        score[check[~self.known_apart(before[check], found[check], memory)]] = -np.inf
                better = score > best[end, rows]
                rows = rows[better]
                best[end, rows], piece[end, rows], back[end, rows] = score[better], found[better], start
            # A letter without a piece is spelled in bytes.
            rows = np.flatnonzero(best[end] == -np.inf)
            best[end, rows] = best[end - 1, rows] - (UNKNOWN_COST if self.unigram else 0)
            piece[end, rows], back[end, rows] = -letters[end - 1, rows].astype(np.int64) - 2, end - 1
        at, steps = np.full(n, size), []
        while at.any():
            steps.append(np.where(at > 0, piece[at, np.arange(n)], -1))
            at = back[at, np.arange(n)]
        path = np.stack(steps[::-1], axis=1)
        ends = np.cumsum((path != -1).sum(axis=1)) * 4
        flat = path[path != -1].astype("<i4").tobytes()
        out = [flat[a:b] for a, b in zip([0, *ends[:-1]], ends)]
        for i in np.flatnonzero((path < -1).any(axis=1)):
            out[i] = self.spelled(path[i][path[i] != -1].tolist())
        return out

    def spelled(self, ids: list[int]) -> bytes:
        """Ids as 32-bit integers, with letters that have no piece in bytes."""
        spelled = [[x] if x >= 0 else [self.first_byte + b for b in chr(-x - 2).encode("utf-8", "replace")] for x in ids]
        return np.array([x for part in spelled for x in part], "<i4").tobytes()

    def encode(self, texts: list[str | None], known: dict[str, bytes], memory: np.ndarray) -> list[np.ndarray]:
        """The ids of each text; ``known`` and ``memory`` keep words and pairs of pieces between calls."""
        units = [UNITS.findall(SPACE + x.replace(" ", SPACE)) if x else [] for x in texts]
        if len(known) > CACHED_WORDS:
            known.clear()
        by_size, long = defaultdict(list), []
        for word in {x for unit in units for x in unit if x not in known}:
            # Runs of spaces all have the same score, so only merging itself tells which come first.
            if len(word) > LONG_WORD or word.startswith(SPACE * 2) and not self.unigram:
                known[word] = self.long_path(word)
                if len(word) > LONG_WORD:
                    long.append(word)
            else:
                by_size[len(word)].append(word)
        for words in by_size.values():
            known.update(zip(words, self.best_paths(words, memory)))
        ids = [np.frombuffer(b"".join(map(known.__getitem__, unit)), "<i4") for unit in units]
        for word in long:
            del known[word]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        text = b"".join(map(self.texts.__getitem__, ids.tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


def with_pieces(documents: DataFrame, model: PieceModel) -> DataFrame:
    """doc_id, piece_ids and decoded_text of every document (doc_id, text).

    The decoded text is made from the ids alone and equals the text, but for the
    sign that stands for a space, which comes back as one.  Null and empty texts
    have no ids.  Time and memory grow with a text's length, with or without spaces;
    memory takes some hundred bytes a letter of the longest word.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (name := hash(model.keys.tobytes() + model.scores.tobytes())) not in SEEN:
            SEEN.clear()
            SEEN[name] = {}, np.full(KNOWN_PAIRS, -1, np.int64)
        known, memory = SEEN[name]
        for batch in slices(batches, "text"):
            ids = model.encode(batch["text"].to_pylist(), known, memory)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "piece_ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                    "decoded_text": pa.array([model.decode(x) for x in ids], pa.string()),
                }
            )

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, piece_ids array<int>, decoded_text string")


def document_pieces_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Every document's piece ids, their number, and the text decoded from them."""
    model = PieceModel(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return with_pieces(documents, model).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decoded_text")
