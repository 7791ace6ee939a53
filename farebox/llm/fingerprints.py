"""Fingerprints of texts by winnowing, to tell how much two texts have in common.

Every ``gram`` consecutive characters have a rolling hash.  Of every ``window``
consecutive hashes the smallest is kept with its place, the rightmost of equal ones.
So any ``gram + window - 1`` characters that two texts share leave a common hash,
wherever they stand, while a fingerprint holds about two hashes in ``window + 1``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.llm.words import window_hashes

GRAM = 12
WINDOW = 32
PIECE = 1 << 18


def _least_places(hashes: np.ndarray, window: int) -> np.ndarray:
    """The place of the smallest number in every ``window`` consecutive ones, the rightmost of equal ones."""
    places, width = np.arange(len(hashes), dtype=np.int32), 1
    while width < window:
        step = min(width, window - width)
        places = np.where(hashes[step:] <= hashes[:-step], places[step:], places[:-step])
        hashes = np.minimum(hashes[step:], hashes[:-step])
        width += step
    return places


def winnowed(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes of a text and the places (in code points) where their characters start.

    Texts too short for a window keep the smallest hash of all they have; those
    shorter than ``gram`` are one piece.  Null and empty texts keep nothing.  Long
    texts are taken in pieces that overlap, so that memory doesn't grow with them.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    gram = min(gram, len(codes))
    window = min(window, len(codes) - gram + 1)
    hashes, places = [], []
    for start in range(0, len(codes) - gram - window + 2, PIECE):
        piece = window_hashes(codes[start : start + PIECE + gram + window - 2].astype(np.uint64), gram)
        at = _least_places(piece, window)
        at = at[np.flatnonzero(np.diff(at, prepend=-1))]  # Places never go back.
        hashes.append(piece[at])
        places.append(start + at)
    places = np.concatenate(places).astype(np.int64)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    return np.concatenate(hashes)[first], places[first]


def fingerprint(text: Column | str, gram: int = GRAM, window: int = WINDOW) -> Column:
    """A text column's fingerprint: struct of ``hashes`` and, in the same order, their ``places``."""

    @F.arrow_udf("struct<hashes: array<long>, places: array<int>>")
    def kept(texts: pa.Array) -> pa.Array:
        found = [winnowed(x.as_py(), gram, window) for x in texts]
        bounds = pa.array(np.cumsum([0, *(len(x) for x, _ in found)]).astype(np.int32))
        flat = [np.concatenate([np.zeros(0, kind), *x]) for x, kind in zip(zip(*found), (np.uint64, np.int64))] if found else [[], []]
        columns = [pa.array(np.asarray(flat[0], np.uint64).view(np.int64)), pa.array(np.asarray(flat[1], np.int32))]
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, x) for x in columns], ["hashes", "places"])

    return kept(text)


def _shared(ones: pa.Array, others: pa.Array) -> pa.Array:
    shares = []
    for one, other in zip(ones, others):
        one, other = (Counter(x.values.to_numpy().tolist() if x.is_valid else []) for x in (one, other))
        both = one.total() + other.total()
        shares.append(2 * (one & other).total() / both if both else 1.0)
    return pa.array(shares, pa.float64())


def likeness(one: Column, other: Column) -> Column:
    """The share, 0 to 1, of two fingerprints' hashes that they have in common, repeats included.

    It estimates the share of the texts that is alike.  Two empty fingerprints are alike.
    """
    compare: Callable = F.arrow_udf(_shared, "double")
    return compare(one["hashes"], other["hashes"])


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits of each hash, in order."""
    return F.array_join(F.transform(fingerprint["hashes"], lambda x: F.lpad(F.hex(F.shiftrightunsigned(x, 32)), 8, "0")), "")
