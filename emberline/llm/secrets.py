"""Secret scan: known credential shapes, and strings that pass for random keys.

Besides three fixed patterns, every long token is put to a battery of randomness tests. Natural
words and identifiers fail them; generated keys don't. All tokens of a table are judged
together, so that millions of long tokens don't yield more findings by chance than real ones.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.llm.tables import map_batches

_ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I
)
_ASSIGN_HINTS = (b"passw", b"secret", b"token", b"api")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{16,}")
_LONG_TOKEN = re.compile(rb"[A-Za-z0-9+/_-]{20,}={0,2}")

#: Kinds of spans in the order that breaks ties.
KINDS = ("assign", "access", "hex", "random")
#: Expected share of chance findings among all random tokens found in a table.
FALSE_DISCOVERY_RATE = 0.01
_STEPS_AN_OCTAVE = 16
#: A token whose runs or serial correlation are this unlikely for a random one is ordered text.
ORDER_LEVEL = 0.005
#: What findings are replaced with.
PLACEHOLDER = "<secret>"

_LETTER_SHARES = dict(
    zip(
        "abcdefghijklmnopqrstuvwxyz",
        [8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.2, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.2, 2.0, 0.1],
    )
)
_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets of the encodings that keys come in, the narrowest first.
ENCODINGS = {
    "hex": _DIGITS + "abcdef",
    "upper hex": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "lower base36": _DIGITS + _LOWER,
    "upper base36": _DIGITS + _UPPER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "url base64": _UPPER + _LOWER + _DIGITS + "-_",
}


def _tables() -> list[tuple[frozenset, np.ndarray, np.ndarray]]:
    """Per encoding: its bytes, each byte's value, and the shares of its values in ordinary text."""
    tables = []
    for alphabet in ENCODINGS.values():
        values = np.zeros(256, dtype=np.int64)
        values[list(alphabet.encode())] = np.arange(len(alphabet))
        shares = np.array([_LETTER_SHARES.get(c, _LETTER_SHARES.get(c.lower(), 20.0) / 20) for c in alphabet])
        tables.append((frozenset(alphabet.encode()), values, shares / shares.sum()))
    return tables


_TABLES = _tables()

#: How ordinary identifiers go on after a lower-case letter, an upper-case letter, a digit and a symbol
#: (columns in the same order): words and numbers stay together. Rough values, in favour of text.
_MIXED_CASE = np.array([[0.82, 0.08, 0.06, 0.04], [0.6, 0.3, 0.06, 0.04], [0.07, 0.08, 0.75, 0.1], [0.35, 0.4, 0.2, 0.05]])
#: The same where all letters have one case.
_ONE_CASE = np.array([[0.9, 0.9, 0.06, 0.04], [0.9, 0.9, 0.06, 0.04], [0.15, 0.15, 0.75, 0.1], [0.75, 0.75, 0.2, 0.05]])
#: Chance that a character of text repeats the one before it, besides chance repeats.
_REPEAT = 0.1


def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Per byte: its class (column of `_MIXED_CASE`), and its share of that class in ordinary text."""
    kinds, shares = np.full(256, 3), np.full(256, 0.5)
    total = sum(_LETTER_SHARES.values())
    for kind, letters in enumerate((_LOWER, _UPPER, _DIGITS)):
        kinds[list(letters.encode())] = kind
        shares[list(letters.encode())] = [_LETTER_SHARES.get(c.lower(), total / 10) / total for c in letters]
    return kinds, shares


_KINDS_OF_BYTES, _SHARES_OF_BYTES = _characters()


def _normal_tail(z: float) -> float:
    """Chance of a normal value at least this far from its mean, on either side."""
    return math.erfc(abs(z) / math.sqrt(2))


def _text_against_key(token: np.ndarray, letters: int) -> float:
    """How much likelier the token is as ordinary text than as random choices from so many letters.

    Text rarely stays within a narrow alphabet and rarely changes between digits, letters and cases.
    The chance that text gives a ratio of at most x is at most x.
    """
    kinds = _KINDS_OF_BYTES[token]
    follow = _MIXED_CASE if (kinds == 0).any() and (kinds == 1).any() else _ONE_CASE
    before = np.concatenate([[3], kinds[:-1]])
    shares = _SHARES_OF_BYTES[token] * (1 - _REPEAT)
    shares[1:] += _REPEAT * (token[1:] == token[:-1])
    # Text has one case or both with even chances.
    ratio = math.log(0.5) + float(np.log(follow[before, kinds] * shares * letters).sum())
    return math.exp(min(ratio, 0.0))


def chance_of_text(token: bytes) -> float:
    """How likely ordinary text is to look as random as this token does.

    The encoding is the narrowest alphabet that holds the token; without any the result is 1.
    Two tests count, the clearer one at twice its level. A chi-squared statistic measures how evenly
    the token uses that alphabet, and is compared with what text of the same length gives, so that
    short tokens need to be more even. A likelihood ratio tells how unlikely text is to stay within
    that alphabet and to mix digits and letters so; it finds short keys and those in narrow alphabets.
    Tokens that are even but ordered (``abcdefgh...``) fail the runs or the serial-correlation test.
    """
    token = token.rstrip(b"=")
    used = set(token)
    found = next((t for t in _TABLES if used <= t[0]), None)
    if found is None or len(used) < 2:
        return 1.0
    characters = np.frombuffer(token, np.uint8)
    size, values, shares = len(token), found[1][characters], found[2]
    high = values >= np.median(values)
    n, m = int(high.sum()), int((~high).sum())
    if not m:
        return 1.0
    runs, mean = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * n * m / size
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (size - 1), 1e-9))
    centred = values - values.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / (centred**2).sum()) * math.sqrt(size)
    if min(_normal_tail((runs - mean) / spread), _normal_tail(serial)) < ORDER_LEVEL:
        return 1.0
    even = size / len(shares)
    observed = float(((np.bincount(values, minlength=len(shares)) - even) ** 2).sum() / even)
    excess = size * float(((shares * len(shares) - 1) ** 2).mean())
    freedom = len(shares) - 1
    uneven = 0.5 * math.erfc(-(observed - freedom - excess) / math.sqrt(4 * (freedom + 2 * excess)))
    return min(1.0, 2 * min(uneven, _text_against_key(characters, len(shares))))


def _long_tokens(text: bytes) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Spans of the long tokens, and how likely text looks so random, by character.

    Long tokens can be told apart well, so the allowed error is shared out in proportion to length.
    """
    spans = [m.span() for m in _LONG_TOKEN.finditer(text)]
    return spans, np.array([max(chance_of_text(text[a:b]), 1e-300) / (b - a) for a, b in spans])


def _levels(chances: np.ndarray) -> np.ndarray:
    return np.floor(-_STEPS_AN_OCTAVE * np.log2(chances)).astype(np.int64)


def _cutoff(levels: np.ndarray, counts: np.ndarray, mean_length: float) -> float:
    """The step-up rule of Benjamini and Hochberg over tokens counted by level of chance."""
    order = np.argsort(-levels)
    limits = 2.0 ** (-levels[order] / _STEPS_AN_OCTAVE)
    found = np.cumsum(counts[order])
    passed = np.flatnonzero(limits * mean_length <= FALSE_DISCOVERY_RATE * found / counts.sum())
    return float(limits[passed[-1]]) if len(passed) else 0.0


def random_key_cutoff(docs: DataFrame) -> float:
    """The chance by character up to which a token of these documents counts as a random key.

    It limits false discoveries over all long tokens of the table. Only their numbers by level of
    chance reach the driver, some thousand rows at most. Without any long token the result is 0.
    """

    def work(batch: pa.RecordBatch) -> dict:
        levels, lengths = [np.zeros(0, np.int64)], 0
        for text in batch.column(0).cast(pa.large_binary()).fill_null(b""):
            spans, chances = _long_tokens(text.as_py())
            levels.append(_levels(chances))
            lengths += sum(b - a for a, b in spans)
        found, counts = np.unique(np.concatenate(levels), return_counts=True)
        return {"level": found, "n": counts, "characters": np.where(np.arange(len(found)) == 0, lengths, 0)}

    levels = map_batches(docs.select("text"), work, "level long, n long, characters long")
    table = levels.groupBy("level").sum("n", "characters").toPandas().to_numpy(np.int64)
    return _cutoff(table[:, 0], table[:, 1], table[:, 2].sum() / table[:, 1].sum()) if len(table) else 0.0


def find_secrets(text: bytes, cutoff: float | None = None) -> list[tuple[int, str, int]]:
    """All findings in a UTF-8 text as (start, kind, end), sorted; positions count characters.

    `cutoff` is that of `random_key_cutoff`; without it the text's tokens are judged on their own.
    """
    found = []
    folded = text.lower()
    if any(hint in folded for hint in _ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = sorted(found)
    tokens, chances = _long_tokens(text)
    if cutoff is None and tokens:
        cutoff = _cutoff(_levels(chances), np.ones(len(tokens)), sum(b - a for a, b in tokens) / len(tokens))
    for (start, end), chance in zip(tokens, chances):
        if chance <= cutoff and not any(a < end and start < b for a, _, b in known):
            found.append((start, 3, end))
    found.sort()
    if found and not text.isascii():
        edges = sorted({x for a, _, b in found for x in (a, b)})
        places, at, count = {}, 0, 0
        for edge in edges:
            count += len(text[at:edge].decode())
            places[edge], at = count, edge
        found = [(places[a], k, places[b]) for a, k, b in found]
    return [(a, KINDS[k], b) for a, k, b in found]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each document.

    Reads doc_id and text. Returns per row doc_id, the counts n_assign, n_access and n_hex,
    base_sha256 (hex digest of these three kinds' spans) and spans (all spans, those of random
    tokens included) as comma-joined ``kind:start:end`` in order of start, then of `KINDS`. An
    assignment's span reaches from its name to the end of its value. Positions count characters
    from 0, the end is exclusive. A null text counts as empty; repeated rows each get their result.
    """

    cutoff = random_key_cutoff(docs)

    def work(batch: pa.RecordBatch) -> dict:
        texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
        found = [find_secrets(text.as_py(), cutoff) for text in texts]
        joined = [",".join(f"{k}:{a}:{b}" for a, k, b in spans) for spans in found]
        base = [",".join(f"{k}:{a}:{b}" for a, k, b in spans if k != "random") for spans in found]
        counts = {
            f"n_{kind}": pa.array([sum(k == kind for _, k, _ in spans) for spans in found], pa.int64())
            for kind in KINDS[:3]
        }
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in base]
        return {"doc_id": batch.column(0), **counts, "base_sha256": digests, "spans": pa.array(joined, pa.string())}

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_batches(docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text"), work, schema)


def mask_secrets(text: str, cutoff: float | None = None) -> str:
    """The text with every finding replaced by `PLACEHOLDER`; findings that overlap become one."""
    kept, at = [], 0
    for start, _, end in find_secrets(text.encode(), cutoff):
        if start >= at:
            kept += [text[at:start], PLACEHOLDER]
        at = max(at, end)
    return "".join(kept) + text[at:] if kept else text


def remove_secrets(docs: DataFrame) -> DataFrame:
    """The same documents with their secrets masked; an n_chars column follows the new text.

    All other columns stay as they are, and a null text stays null.
    """
    names = docs.columns
    cutoff = random_key_cutoff(docs)

    def run(batches):
        for batch in batches:
            at = names.index("text")
            texts = batch.column(at).to_pylist()
            masked = [x and mask_secrets(x, cutoff) for x in texts]
            columns = list(batch.columns)
            columns[at] = pa.array(masked, batch.schema.field(at).type)
            if "n_chars" in names:
                i = names.index("n_chars")
                sizes = [n if a == b else len(b) for a, b, n in zip(texts, masked, columns[i].to_pylist())]
                columns[i] = pa.array(sizes, batch.schema.field(i).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
