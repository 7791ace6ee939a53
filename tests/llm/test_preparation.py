"""Shards, mixing, surrogates, toxicity, pieces and embeddings on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from farebox.llm import mixing, pieces, privacy, sharding, toxicity, vectors


def test_shards(documents, texts):
    by, key = ["source", "lang", "hash"], ["doc_id", "text"]
    rows = sharding.shard_along_curve(documents.withColumn("slot", F.lit("x")), by, key, 5).collect()
    sizes = Counter(x.shard for x in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((x.shard, x.slot) for x in rows) == [(s, i) for s in sorted(sizes) for i in range(sizes[s])]


def test_curve_steps_to_neighbours(spark):
    levels = [F.shiftright("id", 3 * i).bitwiseAND(F.lit(7)).cast("int") for i in range(3)]
    places = spark.range(512).select(*[x.alias(f"l{i}") for i, x in enumerate(levels)], sharding.hilbert_index(levels, 3).alias("at"))
    rows = places.orderBy("at").collect()
    assert [x["at"] for x in rows] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(x[:3], y[:3])) == 1 for x, y in zip(rows, rows[1:]))


def test_source_targets(spark):
    sizes = spark.createDataFrame([("a", 600), ("b", 10), ("c", 90), ("c", 100), (None, 200)], "source string, size long")
    found = {x.source: x.target for x in mixing.source_targets(sizes, [1, 2, 3], 3).collect()}
    # b stops at 30 and then c at 570; the other 400 are shared by equal weights.
    assert found == pytest.approx({"a": 200, "b": 30, "c": 570, None: 200})


def test_mix(spark):
    made = random.Random(1)
    rows = [(i, "w " * made.randint(0, 40), ["a", "b", None][min(i % 9, 2)]) for i in range(4000)]
    documents = spark.createDataFrame(rows + rows[:5] + [(None, None, "a")], "doc_id long, text string, source string")
    taken = Counter(map(tuple, mixing.mix_documents(documents, [1, 2, 3]).collect()))
    given = Counter(rows + rows[:5])
    assert all(n <= 3 * given[row] for row, n in taken.items() if row[0] is not None)
    targets = {x.source: x.target for x in mixing.source_targets(mixing._sized(documents), [1, 2, 3], 3).collect()}
    for source, target in targets.items():
        words = sum(n * len(row[1].split()) for row, n in taken.items() if row[2] == source and row[1])
        assert abs(words - target) <= 60


def test_scarce_sources_repeat_at_most_three_times(spark):
    rows = [(i, "a b c", "web") for i in range(3000)] + [(5000 + i, "a b" if i < 20 else None, "books") for i in range(3020)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), [1, 2])
    times = Counter(x.doc_id for x in mixed.where("source = 'books'").select("doc_id").collect())
    assert set(times.values()) == {3} and set(range(5000, 5020)) <= set(times)


def test_surrogates_keep_form_and_never_meet():
    key = b"k"
    values = {
        "phone": [f"+1 (956) 555-{i:04}" for i in range(0, 3000, 7)],
        "email": [f"{a}{b}.{i}@mail.example.com" for i in range(10, 20) for a in "abcde" for b in "xyz"],
        "ip": [f"10.{i}.7.{i}" for i in range(256)],
        "card": [f"4111 1111 1111 {i:04}" for i in range(500)],
    }
    for kind, originals in values.items():
        made = [privacy.surrogate(kind, x, key) for x in originals]
        assert len(set(made)) == len(originals)
        assert all(privacy.PATTERN.fullmatch(x).lastgroup == kind for x in made)
    names = [x for group in privacy.GIVEN_NAMES for x in group] + [f"X{a}{b}ra" for a in "aeiou" for b in "bcdfg"]
    assert len({privacy._name(x, key) for x in names}) == len(set(names))
    assert privacy._check_sum(re.sub(" ", "", privacy.surrogate("card", "4111 1111 1111 1111", key))) == 0


def test_every_address_gets_a_surrogate():
    # Made-up addresses of every range; the last one is none, as its numbers are too large.
    for first in range(256):
        address = f"{first}.254.104.120"
        done, count = privacy.pseudonymised(f"from {address}.", b"k")
        assert count == 1 and address not in done and privacy.PATTERN.search(done).lastgroup == "ip"
        assert [first == 0, first > 223] == [int(done[5:].split(".")[0]) == 0, int(done[5:].split(".")[0]) > 223]
    assert privacy.pseudonymised("from 10.254.104.520", b"k") == ("from 10.254.104.520", 0)


# Made-up credentials, cards and phone numbers.
@pytest.mark.parametrize(
    "before, value, after",
    [
        ('TOKEN = "', "9233A8EC77F01B2D", '"'),
        ("Password=", "hunter2hunter", " and"),
        ("password: ", "hunter2hunter", ""),
        ("PASSWORD: '", "correcthorse", "'"),
        ("pwd: x, password: ", "correct-horse7", ""),
        ('secret = "', "correcthorsebattery", '";'),
        ('{"api_key": "', "kd83hfks93jf", '"}'),
        ("export API_KEY=", "kd83hfks93jf", ""),
        ("call ", "+33 6 12 34 56 78", " now"),
        ("call ", "+4915112345678", "."),
        ("call ", "555-123-4567", "."),
        ("call ", "555.123.4567", ", or"),
        ("call ", "06 12 34 56 78", "."),
        ("call ", "020 7946 0958", "."),
        ("card ", "2223 0031 2200 3222", "."),
        ("card ", "2223003122003222", ""),
    ],
)
def test_forms_of_private_values(before, value, after):
    done, count = privacy.pseudonymised(before + value + after, b"k")
    assert count == 1 and done.startswith(before) and done.endswith(after) and len(done) == len(before + value + after)
    made = done[len(before) : len(done) - len(after)]
    assert made != value and not set(re.findall(r"\w{4,}", value)) & set(re.findall(r"\w{4,}", made))


@pytest.mark.parametrize("key", [b"k", b"documents", b"other"])
def test_every_counted_value_changes(key):
    # Invented people and passwords.
    for text, value in (
        ("Dr. 王伟 came", "王伟"),
        ("Dr. Öß came", "Öß"),
        ("Prof. Γιάννης came", "Γιάννης"),
        ('password = "!!!!####%%%%"', "!!!!####%%%%"),
        *((f"Dr. {name} came", name) for name in privacy.KNOWN_NAMES),
    ):
        done, count = privacy.pseudonymised(text, key)
        assert count == 1 and value not in done and len(done) == len(text) or value in privacy.KNOWN_NAMES and value not in done


def test_moves_are_permutations_without_fixed_values():
    for size in range(2, 70):
        moved = [privacy._moved(i, size, b"k", "form") for i in range(size)]
        assert sorted(moved) == list(range(size)) and all(i != x for i, x in enumerate(moved))


def test_people_without_a_title():
    # Invented people.
    for text in ("Anna Brown lives at 12 Oak Street. Later Anna left.", "We met José Álvarez; José spoke."):
        done, count = privacy.pseudonymised(text, b"k")
        assert count == 2 and not set(re.findall(r"\w+", done)) & {"Anna", "José", "Álvarez"} and "Anna Brown" not in done
    done, count = privacy.pseudonymised("Mr. Will Smith. Will you come? Will Smith will.", b"k")
    assert count == 2 and ". Will you come? " in done and done.endswith(" will.") and "Smith" not in done


def test_what_only_looks_private_stays():
    for text in (
        "Miss You. You know I do.",
        "I told Anna The Truth, Hannah Montana and Emma",
        "The secret: everything takes time.",
        "Password: required. 12 fields",
        "on 01-02-2024 12:30 and 2024-01-02 10:11:12",
        "+5 10 points, 100 200 3000 rows, id 20240131123045",
        "tokens = 5",
    ):
        assert privacy.pseudonymised(text, b"k") == (text, 0)


def test_texts_without_personal_data(spark, documents):
    # Invented people and addresses.
    text = "Mrs. Anna Brown (ab.12@mail.example.com) called +1 (956) 555-0122. Later Brown wrote from ab.12@mail.example.com."
    done, count = privacy.pseudonymised(text, b"k")
    emails = re.findall(r"[\w.]+@[\w.]+\w", done)
    title, given, family = re.match(r"(\S+) (\S+) (\S+)", done).groups()
    assert count == 5 and emails[0] == emails[1] != "ab.12@mail.example.com" and "Brown" not in done
    assert title == "Mrs." and given in privacy.GIVEN_NAMES[1] and f"Later {family} wrote" in done
    same = privacy.without_personal_data(documents, b"k")
    assert sorted(map(repr, same.collect())) == sorted(map(repr, documents.collect()))
    rows = spark.createDataFrame([(text,), (None,), (text.replace("0122", "0133"),)], "text string")
    assert privacy.surrogate_collisions(rows, b"k").collect() == []


@pytest.fixture(scope="module")
def labelled():
    made = random.Random(7)
    # Made-up syllables, so that both kinds of text are alike but for the insults.
    word = lambda: "".join(made.choices(["an", "er", "ti", "on", "the", "re", "sh", "li", "mo", "ka"], k=made.randint(1, 4)))
    texts, labels = [], []
    for i in range(900):
        words = [word() for _ in range(made.randint(8, 60))]
        if i % 3 == 0:
            words[made.randrange(len(words))] = made.choice(["blurgh", "snorkface", "zwibbel"])
        texts.append(" ".join(words))
        labels.append(i % 3 == 0)
    return texts, labels


def test_toxicity_on_held_out_texts(labelled):
    texts, labels = labelled
    model = toxicity.train(texts[:600], labels[:600])
    found = model.scores(texts[600:], {}) >= 0.5
    assert (found == labels[600:]).mean() > 0.98
    hidden = model.scores(["you snork.face", "s n o r k f a c e", "SNORKFACE!!", "zwib*bel the", "", None, "the on"], {})
    assert (hidden[:4] >= 0.5).all() and (hidden[4:] < 0.5).all()


@pytest.fixture(scope="module")
def everyday():
    """Made-up texts whose insults are pairs of words that other texts have too, but not close together."""
    made, insults = random.Random(3), [("empty", "bucket"), ("cold", "soup"), ("waste", "space")]
    common = "the a of you are is your head bucket empty waste space soup cold time house in on very this old table".split()
    texts, labels = [], []
    for i in range(1500):
        words = [made.choice(common) if made.random() < 0.7 else "".join(made.choices(["an", "er", "ti", "sh", "li", "mo"], k=4)) for _ in range(60)]
        for at, word in enumerate(words):
            if any((word, other) in insults for other in words[at + 1 : at + 4]):
                words[at] = "the"
        if i % 4 == 0:
            one, two = made.choice(insults)
            words[30:30] = [one, two] if i % 8 else [one, "old", two]
        texts.append(". ".join(" ".join(words[at : at + 12]) for at in range(6, len(words), 12)))
        labels.append(i % 4 == 0)
    return texts, np.array(labels)


def test_insults_of_everyday_words(everyday):
    texts, labels = everyday
    model = toxicity.train(texts[:1100], labels[:1100])
    assert ((model.scores(texts[1100:], {}) >= 0.5) == labels[1100:]).mean() > 0.9
    found = model.scores(["You are an EMPTY bucket!", "Empty it. Bucket and soup", "", None], {}) >= 0.5
    assert found.tolist() == [True, False, False, False]


def test_decisions_equal_the_plain_sums(everyday):
    model = toxicity.train(*everyday).sentences
    words, size = np.r_[np.random.default_rng(1).integers(0, len(model.numbers) + 1, 40), np.zeros(8, int)], len(model.numbers) + 1
    for start, found in enumerate(model.decisions(words)):
        pairs = [(i, j) for i in range(start, start + 8) for j in range(i + 1, min(i + 4, start + 8))]
        total = sum(0.6 ** (j - i - 1) * model.weights[words[i] * size + words[j]] for i, j in pairs)
        assert found == pytest.approx(total / toxicity.STRETCH_LENGTH + model.bias, abs=1e-5)


def test_labels_that_nothing_explains(labelled):
    clean = [text for text, label in zip(*labelled) if not label]
    labels = [i % 4 == 0 for i in range(len(clean))]
    with pytest.raises(ValueError, match="label more texts"):
        toxicity.train(clean, labels)
    with pytest.warns(UserWarning, match="label more texts"):
        assert toxicity.train(clean[:80], labels[:80]) is None


def test_toxicity_of_documents(spark, labelled, documents, no_documents):
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(labelled[0])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(x)) for i, x in enumerate(labelled[1])], "doc_id long, toxic int")
    model = toxicity.train_on(rows, labels)
    assert sum(x.toxicity >= 0.5 for x in toxicity.with_toxicity(rows, model).collect()) == pytest.approx(300, abs=6)
    assert toxicity.without_toxic(documents, model).columns == documents.columns
    assert toxicity.train_on(no_documents, labels) is None
    assert {x.toxicity for x in toxicity.with_toxicity(documents, None).collect()} == {0.0}


def test_pieces_equal_the_librarys(documents, texts, no_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceModel(path)
    rows = pieces.with_pieces(documents, model).collect()
    expected = [(i, library.encode(text or ""), text or "") for i, text in texts]
    assert sorted(((x[0], x[1], x[2]) for x in rows), key=repr) == sorted(expected, key=repr)
    assert pieces.with_pieces(no_documents, model).collect() == []


@pytest.fixture(scope="module")
def long_words():
    """Made-up texts without spaces, of spaces alone, and with a long run of one letter."""
    made = np.random.default_rng(5)
    chinese = "".join(map(chr, made.choice([0x4E00, 0x4E2D, 0x56FD, 0x7684, 0x65E5, 0x672C, 0x9F98], 3000)))
    return [chinese, " " * 3000, "a" * 3000 + " b", "".join(made.choice(list("theinandr"), 3000)), "x  y   " * 40 + "\U0001f9ff" * 70]


def test_long_words_equal_the_librarys(long_words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceModel(path)
    memory = np.full(1 << 12, -1, np.int64)
    known = {}
    assert [x.tolist() for x in model.encode(long_words, known, memory)] == library.encode(long_words)
    assert all(len(x) <= pieces.LONG_WORD for x in known)
    start = time.process_time()
    model.encode([long_words[0] * 33, " " * 100_000], known, memory)
    assert time.process_time() - start < 5


def test_largest_score_model(long_words, tmp_path):
    """A unigram model written by hand: the ids have the score of the library's, up to rounding, and spell the text."""
    made, proto = random.Random(3), model_pb2.ModelProto()
    names = [("<unk>", 2), ("<s>", 3), ("</s>", 3), *((f"<0x{i:02X}>", 6) for i in range(256))]
    words = ["▁", *"theinadrbxy", *{"".join(made.choices("theinandr", k=made.randint(2, 5))) for _ in range(300)}, "▁the", "▁in"]
    for name, kind in [*names, *((x, 1) for x in dict.fromkeys(words))]:
        proto.pieces.add(piece=name, type=kind, score=-made.uniform(2, 12) if kind == 1 else 0)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = 1, True
    proto.normalizer_spec.name, proto.normalizer_spec.remove_extra_whitespaces = "identity", False
    proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.escape_whitespaces = True
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    library, model = sentencepiece.SentencePieceProcessor(model_file=str(path)), pieces.PieceModel(str(path))
    texts = ["the rain in the tin", "than éat", "", " a  b ", *("".join(made.choices("theinandr ", k=40)) for _ in range(200)), *long_words]
    found = model.encode(texts, {}, np.full(16, -1, np.int64))
    for text, ids, expected in zip(texts, found, library.encode(texts)):
        assert model.scores[ids].sum() == pytest.approx(model.scores[expected].sum(), rel=1e-5)
        assert model.decode(ids) == text and (ids < 259).sum() == sum(x < 259 for x in expected)


def _vectors(spark):
    made = np.random.default_rng(2)
    table = np.repeat(made.normal(size=(150, 12)), 4, axis=0) + made.normal(scale=0.08, size=(600, 12))
    table[40:60] = table[40]
    odd = [(900, None), (901, [0.0] * 12), (902, [1.0, None] * 6), (903, [float("nan")] * 12), (904, [1.0]), (None, [1.0] * 12)]
    rows = [(i, x.tolist()) for i, x in enumerate(table)]
    return table, vectors.usable_vectors(spark.createDataFrame(rows + odd, "id long, v array<double>"), "id", "v")


def test_nearest_vectors(spark):
    table, rows = _vectors(spark)
    assert rows.count() == 600
    found = vectors.nearest_vectors(rows, rows.where("key % 20 = 0"), 5).collect()
    hits = 0
    for query in range(0, 600, 20):
        score = np.einsum("ij,j->i", table, table[query])
        best = [x for x in np.lexsort((np.arange(600), -score)) if x != query][:5]
        own = sorted((x["rank"], x.vec_id) for x in found if x.query_id == query)
        assert [x[0] for x in own] == [1, 2, 3, 4, 5]
        hits += len({x[1] for x in own} & set(best))
    assert hits >= 0.9 * 150


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST_ROWS", 20)  # so that lists are cut into blocks
    table, rows = _vectors(spark)
    unit = table / np.linalg.norm(table, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    reach = np.linalg.matrix_power(close.astype(float), 8) > 0
    found = sorted(map(tuple, vectors.near_vectors(rows).collect()))
    assert found == [(i, int(close[i].sum()) - 1, int(np.flatnonzero(reach[i])[0])) for i in range(600)]


@pytest.fixture(scope="module")
def dense(spark):
    """Vectors of which a third form one group with cosines near 0.98, as a table and as rows."""
    made = np.random.default_rng(5)
    table = made.normal(size=(6000, 64))
    table[::3] = table[0] + made.normal(scale=0.14, size=(2000, 64))
    table /= np.linalg.norm(table, axis=1)[:, None]
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(table)], "id long, v array<double>")
    return table, vectors.usable_vectors(rows, "id", "v").checkpoint()


def test_near_vectors_in_a_dense_group(dense):
    table, rows = dense
    links = (table @ table.T >= 0.95).sum(axis=1) - 1
    found = {x.key: x for x in vectors.near_vectors(rows).collect()}
    assert links.sum() > 3_900_000
    assert all(found[i].n_links <= n for i, n in enumerate(links))
    assert sum(x.n_links for x in found.values()) >= 0.99 * links.sum()
    assert {found[i].component for i in range(0, 6000, 3)} == {0}


def test_nearest_vectors_beside_a_dense_group(dense):
    table, rows = dense
    found = vectors.nearest_vectors(rows, rows.where("key % 20 = 0")).collect()
    hits = {True: [], False: []}
    for query in range(0, 6000, 20):
        best = [x for x in np.argsort(-(table @ table[query]), kind="stable") if x != query][:20]
        hits[query % 3 == 0].append(len({x.vec_id for x in found if x.query_id == query} & set(best)) / 20)
    assert np.mean(hits[True]) >= 0.9 and np.mean(hits[False]) >= 0.9


def test_empty_tables(spark, no_documents):
    none = vectors.usable_vectors(spark.createDataFrame([], "id long, v array<float>"), "id", "v")
    for result in (
        sharding.shard_along_curve(no_documents.drop("shard"), ["source"], ["doc_id"], 4),
        mixing.mix_documents(no_documents, [1, 2]),
        privacy.without_personal_data(no_documents, b"k"),
        vectors.nearest_vectors(none, none),
        vectors.near_vectors(none),
    ):
        assert result.collect() == []
