"""Toxicity of texts by a support vector machine over a subsequence string kernel.

Two words are alike if they share three-letter subsequences; letters may lie
apart, at a lower weight, so an insult with letters put in or left out stays
close to its plain form.  The kernel is approximated by its values against
landmark words (Nyström), which makes the trained machine one weight per
subsequence, and scoring a sum of table lookups.

A second machine of the same kind works on sentences, where the symbols are words:
stretches of a sentence are alike if they share pairs of words, next to each other
or up to two words apart.  It learns insults that are made of everyday words.
A text is as toxic as its worst word or stretch.

Labels belong to texts, not words.  Toxic examples are the words that stand in
toxic texts too often for chance, and these words with a letter put in or left
out; the others are words of clean texts, above all those the machine gets wrong.
Sentences are chosen in the same way, by their pairs of words, from the texts that
words alone don't explain.
"""

from __future__ import annotations

import math
import re
import warnings
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.words import slices

SYMBOLS = 64
DECAY = 0.6
STEPS = [(1, 1), (1, 2), (2, 1), (1, 3), (2, 2), (3, 1)]
LANDMARKS = 160
EDGES = ".,;:!?\"'()[]{}<>*#$%&|~-_"
CACHED_WORDS = 300_000
WORDS_AT_ONCE = 20_000
STRETCH = 8
GAPS = (1, 2, 3)
SENTENCE_END = re.compile(r"[.!?]\s|\n")
REPEATED = re.compile(r"(.)\1{2,}")
SPELLED_OUT = re.compile(r"(?<!\S)\w(?:[\s.\-_*]+\w(?!\w)){2,}")


def _words(text: str | None) -> set[str]:
    """Distinct lower-case words, with letters that are spelled out one by one as a word too."""
    text = (text or "").lower()
    return {*(x.strip(EDGES) for x in {*text.split()}), *("".join(re.findall(r"\w", x)) for x in SPELLED_OUT.findall(text))}


def _subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Word numbers, subsequence numbers and weight, for one spacing of the letters after another."""
    if not words:
        return
    # Three letters or more of a kind count as two.
    words = [REPEATED.sub(r"\1\1", x) for x in words]
    letters = np.frombuffer("".join(f"\n{x}\n" for x in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    # a-z keep numbers of their own, others share the rest.
    codes = np.where((letters >= 97) & (letters < 123), letters - 96, 27 + letters % (SYMBOLS - 27)).astype(np.int64)
    codes[letters == 10] = 0
    word = np.repeat(np.arange(len(words)), [len(x) + 2 for x in words])
    for one, two in STEPS:
        span = one + two
        inside = np.flatnonzero(word[span:] == word[:-span])
        code = (codes[inside] * SYMBOLS + codes[inside + one]) * SYMBOLS + codes[inside + span]
        yield word[inside], code, DECAY ** (span - 2)


def _lengths(words: list[str]) -> np.ndarray:
    """The norm of a word's subsequences if none repeats."""
    size = np.array([len(REPEATED.sub(r"\1\1", x)) + 2 for x in words], float)
    return np.sqrt(sum(np.maximum(size - a - b, 0) * DECAY ** (2 * (a + b - 2)) for a, b in STEPS) + 1e-9)


def _sentences(text: str, number: Callable[[str], int]) -> np.ndarray:
    """The numbers of a text's words in order, with zeros between sentences and at the end."""
    words = SENTENCE_END.sub(" | | | ", text.lower()).split()
    return np.array([number(x.strip(EDGES)) for x in words] + [0] * STRETCH, np.int64)


STRETCH_LENGTH = math.sqrt(sum((STRETCH - gap) * DECAY ** (2 * gap - 2) for gap in GAPS))


@dataclass
class SentenceModel:
    """Weights of pairs of words; ``numbers`` has the words that occur in any such pair, from 1."""

    numbers: dict[str, int]
    weights: np.ndarray
    bias: float

    def decisions(self, words: np.ndarray) -> np.ndarray:
        """The decision on every stretch of a text's numbered words."""
        total = np.zeros(len(words) - STRETCH + 1)
        for gap in GAPS:
            pairs = self.weights[words[:-gap] * (len(self.numbers) + 1) + words[gap:]]
            sums = np.r_[0.0, np.cumsum(pairs, dtype=float)]
            total += DECAY ** (gap - 1) * (sums[STRETCH - gap :] - sums[: gap - STRETCH])
        return total / STRETCH_LENGTH + self.bias

    def worst(self, text: str | None) -> float:
        return float(self.decisions(_sentences(text or "", lambda x: self.numbers.get(x, 0))).max())


@dataclass
class ToxicityModel:
    """Weights of subsequences, and the slope and offset that turn a decision into a probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0
    sentences: SentenceModel | None = None

    def decisions(self, words: list[str]) -> np.ndarray:
        if len(words) > WORDS_AT_ONCE:
            parts = range(0, len(words), WORDS_AT_ONCE)
            return np.concatenate([self.decisions(words[i : i + WORDS_AT_ONCE]) for i in parts])
        total = np.zeros(len(words))
        for word, code, weight in _subsequences(words):
            total += weight * np.bincount(word, self.weights[code], len(words))
        return total / _lengths(words) + self.bias

    def scores(self, texts: list[str | None], known: dict[str, float]) -> np.ndarray:
        """Each text's probability of being toxic.  ``known`` keeps words' decisions between calls."""
        worst = np.empty(len(texts))
        for i, text in enumerate(texts):
            words = _words(text)
            if new := [x for x in words if x not in known]:
                if len(known) > CACHED_WORDS:
                    known.clear()
                    new = list(words)
                known.update(zip(new, self.decisions(new).tolist()))
            worst[i] = max(map(known.__getitem__, words), default=self.bias)
            if self.sentences:
                worst[i] = max(worst[i], self.sentences.worst(text))
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def _machine(examples, labels: np.ndarray, landmarks, subsequences=_subsequences, lengths=_lengths, codes=SYMBOLS**3, cost=10.0) -> tuple[np.ndarray, float]:
    """Subsequence weights and bias of a linear machine (squared hinge, class-balanced) over Nyström features.

    ``subsequences`` gives example numbers in order, codes below ``codes`` and a weight, as for words.
    """
    present = np.unique(np.concatenate([code for _, code, _ in subsequences(landmarks)]))
    row = np.full(codes, len(present))
    row[present] = np.arange(len(present))
    basis = np.zeros((len(present) + 1, len(landmarks)), np.float32)
    for example, code, weight in subsequences(landmarks):
        np.add.at(basis, (row[code], example), weight)
    basis /= lengths(landmarks)

    def kernel(examples) -> np.ndarray:
        out = np.zeros((len(examples), len(landmarks)))
        for example, code, weight in subsequences(examples):
            starts = np.flatnonzero(np.r_[True, example[1:] != example[:-1]]) if len(example) else []
            if len(example):
                out[example[starts]] += weight * np.add.reduceat(basis[row[code]], starts, axis=0)
        return out / lengths(examples)[:, None]

    values, vectors = np.linalg.eigh(kernel(landmarks))
    fit = values > 1e-6 * values.max()
    root = vectors[:, fit] / np.sqrt(values[fit])
    features = np.c_[kernel(examples) @ root, np.ones(len(examples))]
    signs = np.where(labels, 1.0, -1.0)
    balance = cost * np.where(labels, 1 / max(labels.sum(), 1), 1 / max((~labels).sum(), 1)) * len(examples) / 2
    keep = np.eye(features.shape[1])
    keep[-1, -1] = 1e-3
    solution = np.zeros(features.shape[1])

    def loss(at: np.ndarray) -> float:
        return at @ keep @ at + balance @ np.maximum(0, 1 - signs * (features @ at)) ** 2

    for _ in range(30):
        inside = signs * (features @ solution) < 1
        x, c = features[inside], balance[inside]
        step = np.linalg.solve(keep + (x * c[:, None]).T @ x, x.T @ (c * signs[inside])) - solution
        while loss(solution + step) > loss(solution) and np.abs(step).max() > 1e-6:
            step = step / 2
        solution = solution + step
        if np.abs(step).max() < 1e-5:
            break
    weights = np.zeros(codes, np.float32)
    weights[present] = basis[:-1] @ (root @ solution[:-1])
    return weights, float(solution[-1])


def _calibrated(model: ToxicityModel, worst: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Fit the logistic curve from the texts' worst decisions to their labels."""
    aim = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    x, curve = np.c_[worst, np.ones(len(worst))], np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-4 * np.eye(2)
        curve = curve - np.linalg.solve(slope, x.T @ (p - aim))
    return replace(model, slope=float(curve[0]), offset=float(curve[1]))


def _different(bags: list[set[str]], toxic: np.ndarray) -> list[int]:
    """One text of those with the same longest words; copies would make all their words look telling."""
    longest = [tuple(sorted(bag, key=lambda x: (-len(x), x))[:2]) for bag in bags]
    return list({(key, bool(label)): i for i, (key, label) in enumerate(zip(longest, toxic))}.values())


def _surplus(bad: np.ndarray, good: np.ndarray, share: float, tried: int) -> np.ndarray:
    """How surely each of ``tried`` things stands in more toxic texts than chance explains; 0 where it may be chance.

    ``bad`` and ``good`` count the toxic and clean texts that hold it.  What stands mostly in clean texts is no insult.
    """
    texts = bad + good
    gain = bad * np.log(bad / (texts * share)) + good * np.log(np.maximum(good, 1) / (texts * (1 - share)))
    return np.where((bad > texts * max(0.5, min(2 * share, 0.9))) & (gain > math.log(tried) + 3), gain, 0)


def _telling_words(bags: list[set[str]], toxic: np.ndarray) -> list[str]:
    """Words that stand in toxic texts too often for chance; the surest first."""
    bad = Counter(x for bag, label in zip(bags, toxic) if label for x in bag)
    good = Counter(x for bag, label in zip(bags, toxic) if not label for x in bag)
    words = sorted(bad)
    sure = _surplus(np.array([bad[x] for x in words], float), np.array([good[x] for x in words], float), toxic.mean(), len(words))
    return [words[i] for i in np.lexsort((np.arange(len(words)), -sure)) if sure[i]]


def _pairs(words: np.ndarray) -> np.ndarray:
    """Distinct pairs of numbered words that stand close together in a sentence."""
    near = [(words[:-gap] << 32 | words[gap:])[(words[:-gap] > 0) & (words[gap:] > 0)] for gap in GAPS]
    return np.unique(np.concatenate(near))


def _train_sentences(texts: list[str], toxic: np.ndarray, rounds: int) -> SentenceModel | None:
    """Train on stretches around telling pairs of words against stretches of clean texts; None without such pairs."""
    if toxic.all() or not toxic.any():
        return None
    number = defaultdict(lambda: len(number), {"": 0})
    words = [_sentences(text, number.__getitem__) for text in texts]
    bad, clean = [x for x, label in zip(words, toxic) if label], [x for x, label in zip(words, toxic) if not label]
    pairs, n_bad = np.unique(np.concatenate([_pairs(x) for x in bad]), return_counts=True)
    tried, pairs, n_bad = len(pairs), pairs[n_bad > 2], n_bad[n_bad > 2]
    n_good = np.zeros(len(pairs))
    for x in clean:
        n_good += np.isin(pairs, _pairs(x), assume_unique=True)
    telling = pairs[_surplus(n_bad, n_good, toxic.mean(), tried) > 0] if len(pairs) else pairs
    if not len(telling):
        return None

    def stretches(words: np.ndarray, places: np.ndarray) -> np.ndarray:
        return words[np.clip(places, 0, len(words) - STRETCH)[:, None] + np.arange(STRETCH)]

    random = np.random.default_rng(0)
    positives = [stretches(x, np.flatnonzero(np.isin(x[:-gap] << 32 | x[gap:], telling)) - random.integers(STRETCH - gap)) for x in bad for gap in GAPS]
    positives = np.unique(np.concatenate(positives), axis=0)
    negatives = np.concatenate([stretches(x, random.integers(0, len(x) - STRETCH + 1, 2)) for x in clean])
    landmarks = np.concatenate([random.permutation(positives)[: LANDMARKS * 3 // 4], random.permutation(negatives)[: LANDMARKS // 4]])
    # Only words of the landmarks can count; they get small numbers.
    names, used = list(number), np.unique(landmarks[landmarks > 0])
    small = np.zeros(len(names), np.int64)
    small[used] = np.arange(1, len(used) + 1)
    size = len(used) + 1
    numbers = {names[i]: int(small[i]) for i in used}

    def subsequences(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        for gap in GAPS:
            one, two = rows[:, :-gap], rows[:, gap:]
            at = np.nonzero((one > 0) & (two > 0))
            yield at[0], one[at] * size + two[at], DECAY ** (gap - 1)

    positives, negatives, landmarks, clean = small[positives], small[negatives], small[landmarks], [small[x] for x in clean]
    for _ in range(rounds):
        examples, labels = np.concatenate([positives, negatives]), np.arange(len(positives) + len(negatives)) < len(positives)
        model = SentenceModel(numbers, *_machine(examples, labels, landmarks, subsequences, lambda x: np.full(len(x), STRETCH_LENGTH), size**2))
        hardest = [stretches(x, model.decisions(x).argmax(keepdims=True)) for x in clean]
        negatives = np.unique(np.concatenate([negatives, *hardest]), axis=0)
    return model


def _disguised(word: str) -> list[str]:
    """The word with a sign put in, a letter changed or left out, at every inner place."""
    return [word[:i] + put + word[i + cut :] for i in range(1, len(word) - 1) for put, cut in ((".", 0), ("*", 1), ("", 1))]


def _train_words(bags: list[set[str]], toxic: np.ndarray, telling: list[str], rounds: int, hard_words: int) -> ToxicityModel:
    clean = sorted({x for bag, label in zip(bags, toxic) if not label for x in bag} - {*telling})
    random = np.random.default_rng(0)
    negatives = {*random.permutation(clean)[:hard_words].tolist()}
    landmarks = telling[: LANDMARKS * 3 // 4]
    landmarks += sorted(negatives)[:: max(1, len(negatives) // (LANDMARKS - len(landmarks)))]
    positives = {*telling, *(y for x in telling if len(x) > 3 for y in _disguised(x))} - {*clean}
    for _ in range(rounds):
        words = sorted(positives | negatives)
        model = ToxicityModel(*_machine(words, np.array([x in positives for x in words]), landmarks))
        decided = dict(zip(clean, model.decisions(clean).tolist()))
        clean = sorted(clean, key=lambda x: (-decided[x], x))[: 20 * hard_words]
        negatives |= {*clean[:hard_words]}
    return model


def train(texts: list[str], toxic: list[bool], rounds: int = 4, hard_words: int = 2500, enough: int = 100) -> ToxicityModel | None:
    """Train on whole texts with labels; None if all have the same label.

    If neither words nor pairs of words tell toxic texts from others, there is no
    model either, which would let every toxic text pass.  With ``enough`` toxic texts
    this is an error (ValueError); with fewer it is to be expected and gives a warning.
    """
    toxic = np.array(toxic, bool)
    if toxic.all() or not toxic.any():
        return None
    same: dict[str, str] = {}
    bags = [{same.setdefault(x, x) for x in _words(text)} for text in texts]
    once = _different(bags, toxic)
    telling = _telling_words([bags[i] for i in once], toxic[once])
    model = _train_words(bags, toxic, telling, rounds, hard_words) if telling else ToxicityModel(np.zeros(SYMBOLS**3, np.float32), -1.0)
    decided = dict(zip(every := sorted({x for bag in bags for x in bag}), model.decisions(every).tolist()))
    worst = np.array([max((decided[x] for x in bag), default=model.bias) for bag in bags])
    unexplained = [i for i in once if worst[i] <= 0]
    model.sentences = _train_sentences([texts[i] for i in unexplained], toxic[unexplained], rounds)
    if model.sentences:
        worst = np.maximum(worst, [model.sentences.worst(text) for text in texts])
    elif not telling:
        problem = f"nothing tells the {toxic.sum()} toxic texts from the {(~toxic).sum()} others; label more texts"
        if toxic.sum() >= enough:
            raise ValueError(problem)
        warnings.warn(problem)
        return None
    return _calibrated(model, worst, toxic)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on(documents: DataFrame, labels: DataFrame, toxic_texts: int = 1200, clean_texts: int = 3000, most_chars: int = 10_000) -> ToxicityModel | None:
    """Train on a sample of ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic) covers.

    At most so many labelled ids of each kind, by hash, are looked up, and
    texts over ``most_chars`` left out, so what reaches the driver is bounded.
    Held-out documents are never used.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    by_hash = known.orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = by_hash.where("toxic = 1").limit(toxic_texts).union(by_hash.where("toxic = 0").limit(clean_texts)).select("doc_id", (F.col("toxic") == 1).alias("is_toxic"))
    texts = documents.select("doc_id", "text").where(F.length("text").between(1, most_chars))
    rows = texts.join(F.broadcast(sample), "doc_id").orderBy("doc_id", "text").limit(2 * (toxic_texts + clean_texts)).collect()
    return train([x["text"] for x in rows], [x["is_toxic"] for x in rows])


def with_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, toxicity) of every document; null and empty texts score as texts without a bad word.

    Without a model every score is 0.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in slices(batches, "text"):
            scores = model.scores(batch["text"].to_pylist(), known) if model else np.zeros(batch.num_rows)
            yield pa.record_batch({"doc_id": batch["doc_id"], "toxicity": pa.array(scores)})

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, toxicity double")


def without_toxic(documents: DataFrame, model: ToxicityModel | None, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, all columns as given."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(model.scores(batch["text"].to_pylist(), known) < limit)) if model else batch

    return documents.mapInArrow(rows, documents.schema)


def document_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic, and whether it was held out of training."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train_on(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return with_toxicity(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
