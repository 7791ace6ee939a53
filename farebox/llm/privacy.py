"""Replace personal data in texts by surrogates of the same kind and form.

Every value is moved within the set of all values of its form by a keyed
permutation that leaves no value where it is.  So the same value has the same
surrogate in every text, two values never share one, and no table of values has to
be kept or exchanged.  Case, script, length and punctuation stay; so do the gender
of known given names and the validity of card numbers.  Whoever has the key can turn
surrogates back, so it has to be kept as secret as the data.
"""

from __future__ import annotations

import os
import re
import secrets
import unicodedata
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.words import slices

# Given names by script and gender, moved among themselves.
GIVEN_NAMES = [
    (
        "James John Robert Michael David William Thomas Daniel Richard Joseph Charles Christopher Matthew Anthony "
        "Steven Paul Andrew Kevin Brian George Edward Hans Peter Klaus Jürgen Stefan Wolfgang Jean Pierre Michel "
        "François Jacques Luis Carlos Juan José Antonio Manuel Javier Miguel Pedro Diego"
    ).split(),
    (
        "Mary Anna Linda Susan Sarah Laura Emma Julia Patricia Jennifer Elizabeth Barbara Jessica Karen Nancy Lisa "
        "Margaret Emily Michelle Sophie Marie Claire Camille Isabelle Nathalie Maria Carmen Lucia Elena Ana Isabel "
        "Pilar Rosa Ursula Monika Sabine Petra Heike Katharina"
    ).split(),
    "Иван Сергей Алексей Дмитрий Николай Михаил Андрей Владимир Павел Юрий".split(),
    "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Людмила".split(),
]
KNOWN_NAMES = frozenset(x for names in GIVEN_NAMES for x in names)
# Words that a title or a known name may precede without being a name, or that are names and words alike.
NO_NAMES = "I|You|He|She|It|We|They|The|This|That|And|But|Or|If|Is|Are|Was|Has|Had|Do|Did|In|On|At|Who|What|When|Where|Why|How"
ALSO_WORDS = frozenset("Will May Mark Rose Grace Hope Faith Joy Art Bill Rich Dean Young Long Short White Black Brown Green".split())
TITLES = r"Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora|Sr|Sra|Господин|Госпожа"
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"]
ALPHABETS += [x.upper() for x in ALPHABETS[1:]]
HEX = ["0123456789abcdef"]
# Signs of passwords that neither end a quoted value nor divide words.
SECRET_SIGNS = ["!#$%&*+-/:;=?@^_~"]
NAME = rf"(?!(?:{NO_NAMES})\b)[^\W\d_a-zа-я][^\W\d_]+"
BYTE = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
ACCESS_KEY = r"AKIA[0-9A-Z]{16}\b"
# After a colon, a bare word without a digit or sign is taken for prose.
LABEL = (
    r"(?i:password|(?:token|secret|api[_-]?key)(?=[\"']?[ \t]{0,3}[:=][ \t]{0,3}[\"']?[^\s\"']{8}))[\"']?[ \t]{0,3}"
    r"(?:=[ \t]{0,3}[\"']?|:[ \t]{0,3}(?:[\"']|(?=[^\s\"']*[\d_@#$%^&*+=])))"
)
PATTERN = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8})"
    rf"|(?:\b(?={ACCESS_KEY})|{LABEL})(?P<secret>{ACCESS_KEY}|[^\s\"']{{6,}})"
    rf"|(?P<ip>(?<![\d.])(?:{BYTE}\.){{3}}{BYTE}(?![\d.]*\d))"
    r"|(?P<card>(?<![\w.-])(?:[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|2\d{3}(?:[ -]?\d{4}){3})(?![\w-]))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<phone>(?<![\w+])\+(?=(?:[ .()-]{0,2}\d){8,15}(?![ .-]?\d))"
    r"\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{1,4}){1,6}(?!\w)"
    r"|(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w)|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\w)"
    r"|(?<![\w.+-])(?:\d{3}-\d{3}-|\d{3}\.\d{3}\.|[2-9]\d\d \d{3} )\d{4}(?![\w-]|[ .]\d)"
    r"|(?<![\w.+-])0\d(?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{1,3} \d{3,4} \d{3,4})(?![\w-]|[ .]\d))"
    rf"|(?P<person>(?<=\b)(?:{TITLES})\b\.? {NAME}(?: {NAME})?)"
)
# A known given name before another name; what stands before it is checked afterwards, as that makes the search faster.
UNTITLED = re.compile(rf"(?:{'|'.join(sorted(KNOWN_NAMES))}) {NAME}")

# A text without a digit or one of these holds nothing that the pattern finds.
DIGIT = re.compile(r"\d")
SIGNS = ["@", "=", ":", "AKIA", *TITLES.split("|")]


def _mixed(number: int, size: int, key: bytes, form: str, turns: range) -> int:
    """A keyed permutation of the numbers below ``size``, or its inverse: halves mixed in turn, again while too large."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = number >> half, number & mask
        if turns.step < 0:
            left, right = right, left
        for turn in turns:
            mixed = blake2b(f"{turn}|{right}|{form}".encode(), key=key, digest_size=64).digest()
            left, right = right, left ^ (int.from_bytes(mixed) & mask)
        if turns.step < 0:
            left, right = right, left
        number = left << half | right
        if number < size:
            return number


def _moved(number: int, size: int, key: bytes, form: str) -> int:
    """A keyed permutation of the numbers below ``size`` without a fixed one: mixed, moved on, and mixed back."""
    if size == 1:
        return number
    step = 1 + int.from_bytes(blake2b(form.encode(), key=key, digest_size=64).digest()) % (size - 1)
    return _mixed((_mixed(number, size, key, form, range(8)) + step) % size, size, key, form, range(7, -1, -1))


@cache
def _alphabet(letter: str, alphabets: tuple[str, ...]) -> str:
    """The letters that may stand for one: its alphabet's, or those of its kind nearby in Unicode; other signs stay."""
    own = next((a for a in alphabets if letter in a), "")
    if own or not letter.isalpha():
        return own or letter
    page, kind = ord(letter) & ~255, unicodedata.category(letter)
    near = (chr(x) for x in range(page, page + 256))
    return "".join(x for x in near if unicodedata.category(x) == kind and not any(x in a for a in alphabets))


def _same_form(value: str, key: bytes, kind: str, alphabets: list[str] = ALPHABETS) -> str:
    """Every letter and digit moves within its alphabet, all together as one number."""
    sets = [_alphabet(c, tuple(alphabets)) for c in value]
    number, size = 0, 1
    for c, letters in zip(value, sets):
        number, size = number * len(letters) + letters.index(c), size * len(letters)
    if size == 1:
        return value
    number, out = _moved(number, size, key, kind + "|" + "|".join(x if len(x) == 1 else x[0] for x in sets)), []
    for letters in reversed(sets):
        number, i = divmod(number, len(letters))
        out.append(letters[i])
    return "".join(reversed(out))


def _check_sum(digits: str) -> int:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10


def _card(value: str, key: bytes) -> str:
    """Keeps the issuer's digit, the grouping and how far the number is from a valid one."""
    digits = re.sub(r"\D", "", value)
    body = digits[0] + _same_form(digits[1:-1], key, "card" + digits[0])
    last = (_check_sum(digits) - _check_sum(body + "0")) % 10
    left = iter(body + str(last))
    return "".join(next(left) if c.isdigit() else c for c in value)


def _ip(value: str, key: bytes) -> str:
    """Hosts, groups with reserved addresses, and those that start with 0 each move among themselves."""
    number = int.from_bytes(int(x) for x in value.split("."))
    first, end, form = next(x for x in ((0, 1, "ip0"), (1, 224, "ip"), (224, 256, "ip224")) if number >> 24 < x[1])
    number = _moved(number - (first << 24), end - first << 24, key, form) + (first << 24)
    return ".".join(map(str, number.to_bytes(4)))


def _name(word: str, key: bytes) -> str:
    """A given name of the same gender and script; other names letter by letter."""
    for i, names in enumerate(GIVEN_NAMES):
        if word in names:
            return names[_moved(names.index(word), len(names), key, f"given{i}")]
    # A surrogate that happens to be a given name would collide with that name's own: go on from there.
    while (word := _same_form(word, key, "name")) in KNOWN_NAMES:
        pass
    return word


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The surrogate of one detected value."""
    if kind == "email":
        # All of the address is moved and put under a domain that is reserved for examples.
        return _same_form(value, key, kind) + ".example"
    if kind == "person":
        title, *names = value.split(" ")
        return " ".join([title, *(_name(x, key) for x in names)])
    if kind == "secret" and not set(value) - set(HEX[0]):
        return _same_form(value, key, "hex", HEX)
    if kind == "secret" and value.startswith("AKIA"):
        return "AKIA" + _same_form(value[4:], key, "access key", ["0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"])
    if kind == "phone" and value.startswith("+"):
        country = re.match(r"\+\d{1,3}\D*", value)[0]
        return country + _same_form(value[len(country) :], key, kind + country)
    if kind == "secret":
        return _same_form(value, key, kind, ALPHABETS + SECRET_SIGNS)
    return {"card": _card, "ip": _ip}.get(kind, lambda v, k: _same_form(v, k, kind))(value, key)


def _people(text: str) -> set[str]:
    """The words of names that follow a known given name in the text."""
    found = (x for x in UNTITLED.finditer(text) if not text[x.start() - 1 : x.start()].isalnum())
    return {word for x in found for word in x[0].split(" ")}


def pseudonymised(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with surrogates, and how many values were replaced.

    People are found by a title or by a known given name before another name.  Once
    a person was named so, the name's words are replaced wherever they stand, so that
    all mentions still mean the same person; names that are ordinary words too, such
    as Will, at the start of a sentence only beside a title or another name.  A mention counts as one value.
    """
    if not text:
        return text, 0
    names, count = _people(text), 0
    if not (names or DIGIT.search(text) or any(x in text for x in SIGNS)):
        return text, 0

    def put(found: re.Match) -> str:
        nonlocal count
        if found.lastgroup == "person":
            names.update(found[0].split(" ")[1:])
            return found[0]
        value = found[found.lastgroup]
        made = surrogate(found.lastgroup, value, key)
        count += made != value
        return found[0].removesuffix(value) + made

    def rename(found: re.Match) -> str:
        nonlocal count
        words = found["names"].split(" ")
        before = found.string[max(0, found.start() - 3) : found.start()].rstrip()[-1:]
        if not found["title"] and len(words) == 1 and words[0] in ALSO_WORDS and before in {"", ".", "!", "?"}:
            return found[0]
        count += 1
        return (found["title"] or "") + " ".join(_name(x, key) for x in words)

    text = PATTERN.sub(put, text)
    if names:
        name = f"(?:{'|'.join(sorted(names, key=len, reverse=True))})"
        text = re.sub(rf"(?P<title>\b(?:{TITLES})\b\.? )?\b(?P<names>{name}(?: {name})*)\b", rename, text)
    return text, count


def secret_key() -> bytes:
    """The key in the environment variable PSEUDONYM_KEY; without one a new key that nobody keeps.

    With the same key, surrogates are the same in every run.
    """
    return os.environ.get("PSEUDONYM_KEY", "").encode()[:64] or secrets.token_bytes(32)


def without_personal_data(documents: DataFrame, key: bytes, count: str | None = None) -> DataFrame:
    """``documents`` with surrogates in ``text``; ``count`` names a column for the number of replaced values.

    All other columns and all rows stay as given.  Null texts stay null.
    """
    schema = documents.schema if count is None else documents.withColumn(count, F.lit(0)).schema

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            done = [pseudonymised(x, key) for x in batch["text"].to_pylist()]
            columns = dict(zip(batch.schema.names, batch.columns)) | {"text": pa.array([x[0] for x in done], pa.string())}
            yield pa.record_batch(columns | ({count: pa.array([x[1] for x in done], pa.int32())} if count else {}))

    return documents.mapInArrow(rows, schema)


def surrogate_collisions(documents: DataFrame, key: bytes) -> DataFrame:
    """(kind, surrogate, values) where several values of ``documents`` share a surrogate: no rows, unless a form is broken."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = {(x.lastgroup, x[x.lastgroup]) for text in batch["text"].to_pylist() for x in PATTERN.finditer(text or "")}
            kinds, values = [x[0] for x in found], [x[1] for x in found]
            made = [surrogate(*x, key) for x in found]
            yield pa.record_batch([pa.array(x, pa.string()) for x in (kinds, values, made)], ["kind", "value", "surrogate"])

    found = documents.select("text").mapInArrow(rows, "kind string, value string, surrogate string").distinct()
    return found.groupBy("kind", "surrogate").agg(F.count("*").alias("values")).where("values > 1")


def private_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets, and how many values each had."""
    return without_personal_data(spark.read.parquet(f"{root}/documents.parquet"), secret_key(), "n_replaced")
