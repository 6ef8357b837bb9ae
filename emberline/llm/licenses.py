"""Licence scan: find licence notices in texts and evaluate licence expressions.

One Aho-Corasick automaton finds all notice phrases and the identifier tag in a single pass
over a text's words. The expression behind a tag (``MIT OR (GPL-2.0 WITH exception)``) is
parsed with a shunting-yard parser and evaluated to how strict its terms are.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.llm.tables import map_batches
from emberline.llm.text_arrays import ALPHANUMERIC, LOWER

#: Notice phrases that every scan counts, and their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Further notice phrases, and their labels.
MORE_PHRASES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "proprietary and confidential": "proprietary",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}
_TAG = "spdx license identifier"
_TAG_TEXT = re.compile(rb"spdx-license-identifier[\x20\t]*:[\x20\t]*([^\r\n]*)", re.I)

#: How strict the terms of a licence family are, from 0 (none) to 1 (no reuse).
STRICTNESS = {
    "agpl": 0.7,
    "apache": 0.2,
    "bsd": 0.2,
    "cc-by": 0.2,
    "cc-by-nc": 0.8,
    "cc-by-nd": 0.8,
    "cc-by-sa": 0.5,
    "cc0": 0.0,
    "epl": 0.4,
    "gpl": 0.6,
    "isc": 0.2,
    "lgpl": 0.5,
    "mit": 0.2,
    "mpl": 0.4,
    "proprietary": 1.0,
    "public-domain": 0.0,
    "reserved": 1.0,
    "unlicense": 0.0,
}
UNKNOWN_STRICTNESS = 0.5
_EXCEPTION_FACTOR = 0.5

_TO_WORDS = bytes(LOWER[i] if ALPHANUMERIC[i] else 0x20 for i in range(256))
_BINDING = {"or": 1, "and": 2, "with": 3}


def _family(identifier: str) -> float | None:
    """The strictness of an identifier such as ``BSD-3-Clause``, by its longest known prefix, or None."""
    while identifier:
        if identifier in STRICTNESS:
            return STRICTNESS[identifier]
        identifier = identifier.rpartition("-")[0]
    return None


def _goes_on(tokens: list[str]) -> bool:
    """Whether what follows a lower-case operator is a licence or exception, and not a sentence."""
    name = next((t.lower().strip(".+") for t in tokens if t != "("), "")
    return _family(name) is not None or name.partition("-exception")[1] != ""


def evaluate_expression(text: str) -> tuple[set[str], float | None]:
    """The licence identifiers of the expression that `text` begins with, and its strictness.

    ``or`` offers a choice, so the milder side counts; ``and`` binds to both, so the stricter one
    does; ``with`` adds an exception, which halves the strictness. In lower case, as words of a
    sentence, operators count only before a known licence or exception. Reading stops at the first
    token that can't continue the expression. An expression that is incomplete there has no
    strictness (None).
    """
    values: list[float] = []
    waiting: list[str] = []
    found: set[str] = set()
    operand = True

    def apply() -> None:
        kind, right, left = waiting.pop(), values.pop(), values.pop()
        values.append({"or": min(left, right), "and": max(left, right), "with": left * _EXCEPTION_FACTOR}[kind])

    tokens = re.findall(r"[()]|[A-Za-z0-9.+-]+|\S", text)
    for place, token in enumerate(tokens):
        kind = token.lower()
        if operand and kind == "(":
            waiting.append(kind)
        elif operand and kind not in _BINDING and re.fullmatch(r"[a-z0-9.+-]+", kind):
            exception = waiting[-1:] == ["with"]
            name = kind.strip(".+")
            strictness = _family(name)
            values.append(0.0 if exception else UNKNOWN_STRICTNESS if strictness is None else strictness)
            if not exception:
                found.add(name)
            operand = False
        elif not operand and kind == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif not operand and kind in _BINDING and (token.isupper() or _goes_on(tokens[place + 1 :])):
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[kind]:
                apply()
            waiting.append(kind)
            operand = True
        else:
            break
    if operand or "(" in waiting:
        return found, None
    while waiting:
        apply()
    return found, values[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**MORE_PHRASES, **BASE_PHRASES, _TAG: None}.items():
        found.add_word(f" {phrase} ", (len(phrase) + 1, label, phrase in BASE_PHRASES))
    found.make_automaton()
    return found


def _scan(automaton: ahocorasick.Automaton, text: bytes) -> tuple:
    words = text.translate(_TO_WORDS).split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels = [], set(), set()
    before = counted = 0
    tagged = False
    for end, (length, label, is_base) in automaton.iter(joined):
        if label is None:
            tagged = True
            continue
        labels.add(label)
        if is_base:
            start = end - length
            before += joined.count(" ", counted, start) if start >= counted else -joined.count(" ", start, counted)
            counted = start
            places.append(before)
            base.add(label)
    strictness = [STRICTNESS[label] for label in labels]
    if tagged:
        for match in _TAG_TEXT.finditer(text):
            names, value = evaluate_expression(match[1].decode("utf-8", "replace"))
            labels |= names
            strictness.append(UNKNOWN_STRICTNESS if value is None else value)
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(labels)),
        max(strictness, default=0.0),
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of each document.

    Reads doc_id and text. Returns per row doc_id, n_words, n_base (places of `BASE_PHRASES`),
    first_word and last_word (the smallest and largest word position where one starts, null
    without any), base_labels and labels (distinct, sorted, comma-joined; labels also holds
    `MORE_PHRASES` and the identifiers of tagged expressions) and score: how strict the strictest
    terms found are, 0 where there are none. Words are runs of ASCII letters, digits and other
    characters beyond ASCII, without regard to ASCII case. A null text counts as empty; repeated
    rows each get their own result.
    """
    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long,"
        " base_labels string, labels string, score double"
    )
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def work(batch: pa.RecordBatch) -> dict:
        automaton = _automaton()
        texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
        rows = [_scan(automaton, text.as_py()) for text in texts]
        columns = {n: pa.array(c, t) for n, c, t in zip(names, zip(*rows), types)}
        return {"doc_id": batch.column(0), **columns}

    return map_batches(docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text"), work, schema)
