"""Fingerprints by winnowing against their definition, and what they promise of shared text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.llm import fingerprints
from farebox.llm.words import window_hashes


@given(st.text("ab", max_size=60), st.integers(1, 6), st.integers(1, 9))
@settings(max_examples=300, deadline=None)
def test_least_of_every_window(text, gram, window):
    hashes, places = fingerprints.winnowed(text, gram, window)
    gram = max(1, min(gram, len(text)))
    all_hashes = window_hashes(np.array([ord(x) for x in text], np.uint64), gram).tolist()
    window = min(window, len(all_hashes))
    windows = range(len(all_hashes) - window + 1) if text else []
    expected = {min(range(i, i + window), key=lambda at: (all_hashes[at], -at)) for i in windows}
    assert places.tolist() == sorted(expected) and hashes.tolist() == [all_hashes[i] for i in sorted(expected)]


@given(st.text(max_size=40), st.text(min_size=43, max_size=60), st.text(max_size=40), st.text(max_size=40))
@settings(max_examples=200, deadline=None)
def test_shared_passages_leave_a_common_hash(before, shared, after, other):
    one, two = fingerprints.winnowed(before + shared + after), fingerprints.winnowed(other + shared)
    inside = [set(x[0][(x[1] >= at) & (x[1] < at + len(shared))].tolist()) for x, at in ((one, len(before)), (two, len(other)))]
    assert inside[0] & inside[1]


def test_long_texts_in_pieces(monkeypatch):
    text = "".join(map(chr, np.random.default_rng(2).integers(97, 123, 5000))) + "ab" * 900
    whole = fingerprints.winnowed(text)
    monkeypatch.setattr(fingerprints, "PIECE", 100)
    assert all(np.array_equal(a, b) for a, b in zip(whole, fingerprints.winnowed(text)))


def test_fingerprints_of_a_table(documents, texts, no_documents):
    mark = fingerprints.fingerprint("text")
    end = F.when(F.length("text") > 400, F.expr("left(text, length(text) - length(text) div 4)")).otherwise(F.col("text"))
    rows = documents.select("text", mark.alias("hash"), fingerprints.likeness(mark, fingerprints.fingerprint(end)).alias("near"))
    rows = rows.withColumn("shown", fingerprints.fingerprint_text(F.col("hash"))).collect()
    assert len(rows) == len(texts)
    for x in rows:
        hashes, places = fingerprints.winnowed(x.text)
        assert x.hash.hashes == hashes.view(np.int64).tolist() and x.hash.places == places.tolist()
        assert x.shown == "".join(f"{h >> 32:08X}" for h in hashes.tolist())
        text = x.text or ""
        start = fingerprints.winnowed(text[: len(text) - len(text) // 4] if len(text) > 400 else text)[0]
        one, other = Counter(hashes.tolist()), Counter(start.tolist())
        both = one.total() + other.total()
        assert x.near == (2 * (one & other).total() / both if both else 1)
        if len(text) > 10_000:  # Three quarters of a text and the text itself share 6/7 of both.
            assert x.near == pytest.approx(6 / 7, abs=0.03)
    assert no_documents.select(mark).collect() == []
