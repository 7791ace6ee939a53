"""Made-up documents that hold what corpora hold: nulls, copies, empty, short and long texts, clashing columns."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, lang string, hash long, shard string"


def sentence(seed: int, words: int) -> str:
    made = random.Random(seed)
    return " ".join("".join(made.choices("abcdefgiou", k=made.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    shared, line = sentence(1, 70), sentence(2, 4)
    rows = [(i, sentence(100 + i, 20 + 7 * i)) for i in range(20)]
    rows += [(20 + i, f"{sentence(200 + i, 11 + i)} {shared} {sentence(300 + i, 9)}") for i in range(6)]
    rows += [(30 + i, rows[15][1]) for i in range(3)] + [(40, rows[16][1] + " end"), (41, rows[16][1].upper())]
    rows += [(50, None), (51, ""), (52, " \t\n "), (53, "é"), (54, "  ñandú 日本 " * 30), (55, (line + "\n") * 60)]
    rows += [(56, sentence(5, 9000)), (5, rows[5][1]), (5, rows[5][1]), (6, rows[7][1]), (None, rows[15][1]), (None, shared)]
    return rows


@pytest.fixture(scope="session")
def documents(spark, texts):
    sources = [None, "web", "books", "news"]
    rows = [(i, text, sources[k % 4], "en" if k % 3 else None, k, "x") for k, (i, text) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
