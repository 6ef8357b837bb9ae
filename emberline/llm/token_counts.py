"""Token counts that follow edits without encoding a text again.

A byte-level vocabulary never merges across pre-tokens. So a text's token count is a sum over its
pre-tokens, kept per document in a segment tree. An edit only re-encodes the pre-tokens that it
touches, with enough context for the split to be the same as in the whole text, and updates the
sums above them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Pre-tokens in each leaf of a tree.
LEAF = 32
#: A pre-token depends on this many characters behind it at most.
_LOOKAHEAD = 1
#: Counts of distinct pre-tokens are remembered up to this number, to bound a worker's memory.
_REMEMBERED = 500_000


class _Counts(dict):
    """Tokens in each pre-token, encoded when it is first seen."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, token: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        count = len(self.encoding.encode_ordinary(token))
        self[token] = count
        return count


@lru_cache(maxsize=2)
def _counts(rank_file: str) -> _Counts:
    return _Counts(rank_file)


class TokenTree:
    """Characters and tokens of a text, in leaves of consecutive pre-tokens, with sums above them."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.levels = [np.stack([chars, tokens], 1).astype(np.int64)]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append(np.add.reduceat(below, np.arange(0, len(below), 2)))

    @classmethod
    def of(cls, text: str, counts: _Counts) -> TokenTree:
        return cls(*_leaves(SPLIT.findall(text), counts))

    @property
    def total(self) -> int:
        """Tokens in the whole text."""
        return int(self.levels[-1][0, 1]) if len(self.levels[-1]) else 0

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before this leaf."""
        node, before = 0, 0
        for level in self.levels[-2::-1]:
            node *= 2
            if node + 1 < len(level) and place >= before + level[node, 0]:
                before += int(level[node, 0])
                node += 1
        return node, before

    def replace(self, text: str, start: int, end: int, new: str, counts: _Counts) -> tuple[str, int]:
        """Put `new` in place of text[start:end]; returns the new text and the characters re-encoded."""
        edited = text[:start] + new + text[end:]
        leaves = self.levels[0]
        if not len(leaves):
            self.__init__(*_leaves(SPLIT.findall(edited), counts))
            return edited, len(edited)
        first, begin = self.leaf_at(max(start - 1 - _LOOKAHEAD, 0))
        if begin and begin > start - 1 - _LOOKAHEAD:
            first, begin = self.leaf_at(begin - 1)
        last, edge = self.leaf_at(min(end, len(text) - 1))
        moved = len(new) - (end - start)
        # A split that ends where an old leaf ended goes on as before from there.
        pieces, at = [], begin
        edge += int(leaves[last, 0])
        for match in SPLIT.finditer(edited, begin):
            pieces.append(match[0])
            at = match.end()
            while at > edge + moved and last + 1 < len(leaves):
                last += 1
                edge += int(leaves[last, 0])
            if at == edge + moved:
                break
        chars, tokens = _leaves(pieces, counts)
        self._splice(first, last + 1, np.stack([chars, tokens], 1))
        return edited, at - begin

    def _splice(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Replace leaves first to last and renew the sums above them."""
        old = self.levels[0]
        if len(leaves) != last - first:
            self.__init__(*np.concatenate([old[:first], leaves, old[last:]]).T)
            return
        old[first:last] = leaves
        for below, level in zip(self.levels, self.levels[1:]):
            first, last = first // 2, (last + 1) // 2
            part = below[2 * first : 2 * last]
            level[first:last] = np.add.reduceat(part, np.arange(0, len(part), 2)) if len(part) else part


def _leaves(pieces: list[str], counts: _Counts) -> tuple[np.ndarray, np.ndarray]:
    if not pieces:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.arange(0, len(pieces), LEAF)
    chars = np.fromiter(map(len, pieces), np.int64, len(pieces))
    tokens = np.fromiter(map(counts.__getitem__, pieces), np.int64, len(pieces))
    return np.add.reduceat(chars, starts), np.add.reduceat(tokens, starts)


def count_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """The documents with n_tokens, leaf_chars and leaf_tokens: their token trees' leaves.

    Reads doc_id and text, and keeps edits if there is such a column. `rank_file` holds a byte-level
    vocabulary as ranks and has to be on every worker. Null and empty texts have no tokens.
    """
    names = ["doc_id", "text", *(["edits"] if "edits" in docs.columns else [])]
    rows = docs.select(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(rank_file)
        for batch in batches:
            leaves = [_leaves(SPLIT.findall(text or ""), counts) for text in batch.column(1).to_pylist()]
            new = {
                "n_tokens": pa.array([int(tokens.sum()) for _, tokens in leaves], pa.int64()),
                "leaf_chars": pa.array([chars for chars, _ in leaves], pa.list_(pa.int64())),
                "leaf_tokens": pa.array([tokens for _, tokens in leaves], pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_pydict({**dict(zip(names, batch.columns)), **new})

    schema = ", ".join(f"{n} {t}" for n, t in rows.dtypes)
    return rows.mapInArrow(run, f"{schema}, n_tokens long, leaf_chars array<long>, leaf_tokens array<long>")


def count_after_edits(counted: DataFrame, rank_file: str) -> DataFrame:
    """Token counts after edits, from the trees of `count_tokens`.

    Reads its columns and edits: an array of start, end and replacement, in characters of the text
    as the edits before left it; places beyond the text mean its end. Returns doc_id, n_tokens
    (before), n_tokens_after, n_chars_after, n_encoded (characters that were encoded again), and the
    new leaf_chars and leaf_tokens. Null edits, and null replacements, change or add nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(rank_file)
        for batch in batches:
            rows = []
            columns = [batch.column(n).to_pylist() for n in ("text", "edits")]
            leaves = [[x.values.to_numpy() for x in batch.column(n)] for n in ("leaf_chars", "leaf_tokens")]
            for text, edits, chars, tokens in zip(*columns, *leaves):
                text, encoded = text or "", 0
                tree = TokenTree(chars, tokens)
                for edit in edits or ():
                    if edit is None or edit["start"] is None or edit["end"] is None:
                        continue
                    start = min(max(edit["start"], 0), len(text))
                    end = min(max(edit["end"], start), len(text))
                    text, size = tree.replace(text, start, end, edit["replacement"] or "", counts)
                    encoded += size
                rows.append((tree.total, len(text), encoded, tree.levels[0][:, 0], tree.levels[0][:, 1]))
            after = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_tokens")]
                + [pa.array(c, pa.int64()) for c in after[:3]]
                + [pa.array(c, pa.list_(pa.int64())) for c in after[3:]],
                names=["doc_id", "n_tokens", "n_tokens_after", "n_chars_after", "n_encoded", "leaf_chars", "leaf_tokens"],
            )

    schema = (
        "doc_id long, n_tokens long, n_tokens_after long, n_chars_after long, n_encoded long,"
        " leaf_chars array<long>, leaf_tokens array<long>"
    )
    rows = counted.selectExpr("CAST(doc_id AS long) AS doc_id", "text", "edits", "n_tokens", "leaf_chars", "leaf_tokens")
    return rows.mapInArrow(run, schema)
