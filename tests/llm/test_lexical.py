"""Ranked documents against a plain score of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from farebox.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return re.sub("[A-Z]", lambda x: x[0].lower(), " ".join(TERM.findall(text or ""))).split(" ") if TERM.search(text or "") else []


def _expected(documents, items, most):
    split = [(key, Counter(_terms(text))) for key, text in documents]
    held = Counter(term for _, terms in split for term in terms)
    count, length = sum(bool(x) for _, x in split), sum(x.total() for _, x in split)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(_terms(text))
    found = []
    for item, wanted in asked.items():
        scores = []
        for key, terms in split:
            m = 50 + 50 * terms.total() * count // length
            weigh = lambda term: math.floor(1000 * math.log((2 * count + 2) / (2 * held[term] + 1)))
            score = sum(weigh(t) * (10**9 * terms[t] // (1000 * terms[t] + 20 * m)) for t in wanted & set(terms))
            if score and key is not None:
                scores.append((-score, key))
        found += [(item, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:most])]
    return found


@pytest.mark.parametrize("most", [50, 3])
def test_ranked_documents(spark, documents, texts, most, monkeypatch):
    monkeypatch.setattr(lexical, "LEAF_DOCUMENTS", 3)
    monkeypatch.setattr(lexical, "TREE_DOCUMENTS", 20)
    monkeypatch.setattr(lexical, "ITEM_BLOCK", 4)
    items = [(i, text[: 40 * i + 5]) for i, (_, text) in enumerate(texts[:12])]
    items += [(20, None), (21, ""), (22, "ÑANDÚ ñandú 日本, x-Y_z"), (23, "nowhere9"), (3, texts[17][1]), (None, texts[15][1][:90])]
    found = lexical.rank_documents(documents, spark.createDataFrame(items, "item_id long, text string"), most)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(_expected(texts, items, most), key=repr)


def test_common_words_and_many_copies(spark):
    made = random.Random(4)
    words = [f"w{int(made.paretovariate(0.7))}" for _ in range(30_000)]
    rows = [(i, " ".join(words[20 * i : 20 * i + made.randint(1, 60)])) for i in range(1500)]
    rows += [(5000 - i, rows[3][1]) for i in range(700)]
    items = [(i, " ".join(words[50 * i : 50 * i + 12])) for i in range(30)] + [(99, rows[3][1])]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    found = lexical.rank_documents(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(_expected(rows, items, 50))


def test_no_documents_or_items(spark, documents, no_documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical.rank_documents(no_documents, items).collect() == []
    assert lexical.rank_documents(documents, items.where("false")).collect() == []
