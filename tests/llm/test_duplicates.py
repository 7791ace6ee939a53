"""Repeated passages and near copies against plain searches over all rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farebox.llm import simhash, substrings, suffixes
from farebox.llm.components import connected_components


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.mark.parametrize("length", [50, 12])
def test_repeated_passages(documents, texts, length):
    split = [(i, (text or "").encode().split()) for i, text in texts]
    holders = defaultdict(set)
    for i, words in split:
        for at in range(len(words) - length + 1):
            holders[tuple(words[at : at + length])].add(i)
    expected = []
    for i, words in split:
        keep = [True] * len(words)
        for at in range(len(words) - length + 1):
            if i is not None and any(x is not None and x < i for x in holders[tuple(words[at : at + length])]):
                keep[at : at + length] = [False] * length
        expected.append((i, len(words), keep.count(False), b" ".join(compress(words, keep)).decode()))
    assert _rows(substrings.remove_repeated_passages(documents, length)) == sorted(expected, key=repr)


def test_cover_differences():
    for period, places in substrings.COVERS.items():
        assert {(a - b) % period for a in places for b in places} == set(range(period))


@pytest.mark.parametrize("piece", [1 << 18, 777])
def test_repeated_bytes(documents, texts, piece, monkeypatch, length=200):
    monkeypatch.setattr(suffixes, "ANCHOR_BYTES", piece)
    data = [(i, (text or "").encode()) for i, text in texts]
    seen = Counter(text[at : at + length] for _, text in data for at in range(len(text) - length + 1))
    expected = []
    for i, text in data:
        keep = [True] * len(text)
        for at in range(len(text) - length + 1):
            if seen[text[at : at + length]] > 1:
                keep[at : at + length] = [False] * length
        spans = sum(not kept for kept, _ in groupby(keep))
        expected.append((i, len(text), keep.count(False), spans, bytes(compress(text, keep))))
    found = [(*x[:4], bytes(x[4])) for x in suffixes.remove_repeated_bytes(documents, length).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


@given(st.lists(st.lists(st.text("ab", max_size=6).map(str.encode), min_size=1, max_size=9).map(sorted), min_size=1, max_size=6))
@settings(max_examples=200, deadline=None)
def test_merged_runs(runs):
    order = list(suffixes.merged([suffixes.front_coded(x) for x in runs]))
    strings = [runs[run][place] for run, place, _ in order]
    assert strings == sorted(x for run in runs for x in run)
    assert [x[2] for x in order] == [suffixes.common_prefix(a, b, 0) for a, b in zip([b"", *strings], strings)]


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(x, 42) for x in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))


def test_near_copies(documents, texts):
    prints = [_fingerprint(text) for _, text in texts]
    group = list(range(len(texts)))
    for i, one in enumerate(prints):
        for j, two in enumerate(prints):
            if (one ^ two).bit_count() <= 3 and group[i] != group[j]:
                group = [group[i] if x == group[j] else x for x in group]
    least = {g: min((i for (i, _), x in zip(texts, group) if x == g and i is not None), default=None) for g in set(group)}
    expected = [(i, one, least[g]) for (i, _), one, g in zip(texts, prints, group)]
    found = [(x.doc_id, x.fingerprint % (1 << 64), x.component_id) for x in simhash.near_copies(documents).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_one_of_each_group_stays(documents):
    kept = simhash.without_near_copies(documents)
    assert kept.columns == documents.columns
    ids = [x.doc_id for x in kept.collect()]
    assert {15, 16, 50} <= set(ids) and not {30, 31, 32, 41, 51, 52} & set(ids)
    assert ids.count(5) == 1 and ids.count(None) == 2


def test_near_copies_with_clashing_columns(documents):
    clashing = documents.withColumns({x: F.lit(1) for x in ("_id", "_rows", "_first", "_row", "_text", "component_id")})
    kept = simhash.without_near_copies(clashing)
    assert kept.columns == clashing.columns
    assert _rows(kept.select("doc_id")) == _rows(simhash.without_near_copies(documents).select("doc_id"))


def test_tries_find_all_close_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TRIE_ROWS", 40)  # so that tries are split again
    made = np.random.default_rng(3)
    centres = made.integers(0, 1 << 63, 30, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in made.choice(64, made.integers(0, 6), replace=False)) for _ in range(600)]
    values = {int(centres[i % 30]) ^ x for i, x in enumerate(flips)}
    rows = [(x - (1 << 64) if x >> 63 else x,) for x in values]
    links = simhash.close_links(spark.createDataFrame(rows, "fingerprint long"), 3)
    found = {x.node % (1 << 64): x.component for x in connected_components(links).collect()}
    for one in values:
        for two in values:
            if one != two and (one ^ two).bit_count() <= 3:
                assert found[one] == found[two]


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(60, 50), (50, 70), (80, 80)], "a long, b long")
    found = {x.node: x.component for x in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50, 70: 50}


def test_no_documents(no_documents):
    for result in (
        substrings.remove_repeated_passages(no_documents),
        suffixes.remove_repeated_bytes(no_documents),
        simhash.near_copies(no_documents),
        simhash.without_near_copies(no_documents),
    ):
        assert result.collect() == []
