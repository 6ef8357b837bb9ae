"""Find the phrases of each language: word sequences that belong together.

Phrases grow word by word: one of n + 1 words is a pair of overlapping phrases of n words, and it is frequent
only if both are. The frequent phrases of each length are ranked by frequency, and pairs are counted by their
two ranks: pairs of common ranks fall into a few square tiles of the rank table, which are counted in
place, and the thinly filled rest is sorted and counted as coordinates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.tables import map_batches
from emberline.llm.text_arrays import LOWER, SLICE_BYTES, mix, text_slices, word_bounds, word_hashes
from emberline.sinks import stored

#: So many phrases of each length get ranks, the most frequent ones. All others are counted by their hashes.
RANKS = 1 << 20
#: A tile has 1024 x 1024 pairs of ranks; it is counted in place if a slice of text has enough of them.
_TILE_BITS = 10
_FULL_TILE = 1 << 15
#: Tiles that a task keeps at a time, 8 MB each.
_MOST_TILES = 12

_BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_OF_WORD = ~_BREAKS & ~np.isin(np.arange(256), [0x20, 0x09])
_STEP = np.uint64(0x9E3779B97F4A7C15)
_RARE, _UNRANKED = -1, -2


def _paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of the phrase that two overlapping (or, of single words, neighbouring) phrases make."""
    return mix(left * _STEP + right)


class Ranks:
    """The ranks of the most frequent phrases of one length, by their hashes."""

    def __init__(self, hashes: np.ndarray, whole: bool):
        """`hashes` by falling frequency; `whole` if no other phrase is frequent."""
        self.hashes, self.missing = hashes, _RARE if whole else _UNRANKED
        self.order = np.argsort(hashes).astype(np.int32)
        self.ascending = hashes[self.order]

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), self.missing)
        place = np.minimum(np.searchsorted(self.ascending, hashes), len(self.hashes) - 1)
        return np.where(self.ascending[place] == hashes, self.order[place], self.missing).astype(np.int64)


def _words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For slices of a batch: bytes, starts and ends of the words, their hashes, each one's row, and
    whether the next word belongs to the same piece of text."""
    salts = {lang: int.from_bytes(hashlib.sha256(lang.encode()).digest()[:8]) for lang in set(batch.column("lang").to_pylist())}
    salt = np.array([salts[lang] for lang in batch.column("lang").to_pylist()], dtype=np.uint64)
    for row, data, offsets in text_slices(batch.column("text"), SLICE_BYTES // 2):
        starts, ends, places = word_bounds(data, offsets, _OF_WORD)
        rows = np.repeat(np.arange(row, row + len(places) - 1), np.diff(places))
        pieces = np.cumsum(_BREAKS[data])
        joined = (pieces[starts[1:]] == pieces[starts[:-1]]) & (rows[1:] == rows[:-1])
        yield data, starts, ends, mix(word_hashes(data, starts, ends) ^ salt[rows]), rows, joined


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, hash, word and n of each slice's words; a null word stands for all words of the language."""
    for batch in batches:
        langs = batch.column("lang")
        for data, starts, ends, hashes, rows, _ in _words(batch):
            found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            lower = LOWER[data].tobytes()
            words = [lower[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            yield pa.RecordBatch.from_pydict(
                {"lang": langs.take(pa.array(rows[first])), "hash": found.view(np.int64), "word": pa.array(words, pa.string()), "n": counts}
            )
            some, sizes = np.unique(rows, return_counts=True)
            nothing = pa.nulls(len(some), pa.string())
            yield pa.RecordBatch.from_pydict({"lang": langs.take(pa.array(some)), "hash": some * 0, "word": nothing, "n": sizes})


def _pair_rows(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"left": left.view(np.int64), "right": right.view(np.int64), "n": counts})


def _count_pairs(levels: Sequence[Ranks]):
    """Count pairs of phrases that the last of `levels` ranks; the shorter ones lead to them."""
    top = levels[-1].hashes
    side = 1 << _TILE_BITS

    def tile_rows(tile: int, cells: np.ndarray) -> pa.RecordBatch:
        used = np.flatnonzero(cells)
        first = (tile // side << _TILE_BITS) + (used >> _TILE_BITS)
        second = (tile % side << _TILE_BITS) + (used & side - 1)
        return _pair_rows(top[first], top[second], cells[used])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, _, _, hashes, _, joined in _words(batch):
                for ranks in levels:
                    found = ranks.of(hashes)
                    # Longer phrases overlap, so only single words can lie in different pieces.
                    first = np.flatnonzero((found[:-1] != _RARE) & (found[1:] != _RARE) & joined)
                    if ranks is not levels[-1]:
                        longer = np.zeros_like(hashes)
                        longer[first] = _paired(hashes[first], hashes[first + 1])
                        joined = np.zeros(len(joined), dtype=bool)
                        joined[first[:-1][np.diff(first) == 1]] = True
                        hashes = longer
                a, b = found[first], found[first + 1]
                ranked = (a >= 0) & (b >= 0)
                if not ranked.all():
                    left, right = hashes[first[~ranked]], hashes[first[~ranked] + 1]
                    _, one, counts = np.unique(_paired(left, right), return_index=True, return_counts=True)
                    yield _pair_rows(left[one], right[one], counts)
                    a, b = a[ranked], b[ranked]
                tile = (a >> _TILE_BITS << _TILE_BITS) + (b >> _TILE_BITS)
                loads = np.bincount(tile)
                for full in np.flatnonzero(loads >= _FULL_TILE).tolist():
                    if full in tiles or len(tiles) < _MOST_TILES:
                        here = tile == full
                        cells = (a[here] & side - 1) << _TILE_BITS | (b[here] & side - 1)
                        tiles[full] = tiles.get(full, 0) + np.bincount(cells, minlength=side * side)
                        a, b, tile = a[~here], b[~here], tile[~here]
                pairs, counts = np.unique(a << 32 | b, return_counts=True)
                yield _pair_rows(top[pairs >> 32], top[pairs & 0xFFFFFFFF], counts)
        for tile, cells in tiles.items():
            yield tile_rows(tile, cells)

    return run


def _ranked(phrases: DataFrame, ranks: int) -> Ranks:
    most = phrases.orderBy(F.desc("n"), "hash").select("hash").limit(ranks + 1).toArrow().column("hash").to_numpy()
    return Ranks(most[:ranks].view(np.uint64), whole=len(most) <= ranks)


def _longer(phrases: DataFrame, docs: DataFrame, levels: Sequence[Ranks], least: int) -> DataFrame:
    """The frequent phrases with one word more than `phrases`."""
    pairs = docs.mapInArrow(_count_pairs(levels), "left long, right long, n long")
    pairs = stored(pairs.groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrase-pairs")

    def hashed(batch: pa.RecordBatch) -> dict:
        left, right = (batch.column(side).to_numpy().view(np.uint64) for side in ("left", "right"))
        return {"hash": _paired(left, right).view(np.int64), **{name: batch.column(name) for name in ("left", "right", "n")}}

    pairs = map_batches(pairs, hashed, "hash long, left long, right long, n long")
    first = phrases.selectExpr("hash AS left", "lang", "phrase", "heads")
    second = phrases.selectExpr("hash AS right", "last", "tails")
    longer = pairs.join(first, "left").join(second, "right")
    return stored(
        longer.selectExpr(
            "hash", "lang", "concat(phrase, ' ', last) AS phrase", "last", "n", "left", "right",
            "concat(heads, array(n)) AS heads", "concat(tails, array(n)) AS tails",
        ),
        "phrases",
    )


def mine_phrases(
    docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, percent_inside: int = 80, ranks: int = RANKS
) -> DataFrame:
    """The `top` phrases of each language that stand together more often than apart.

    Reads lang (null: "und") and text. Words lie between spaces and tabs, A-Z in lower case, and phrases don't
    cross line ends or any of ``.,;:!?``. Candidates have 2 to `longest` words and occur `least` times or more.
    Cutting one (a occurrences) leaves parts with l and r occurrences and a score of 2,000,000 * a / (l + r),
    rounded down; the lowest cut counts, the first of equals. A candidate is dropped if a longer one
    around it occurs at least `percent_inside` percent as often.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and score, by falling score,
    then a, then the phrase in byte order. Null and empty texts have no words; repeated rows count again. All
    counts are exact. `ranks`, up to `RANKS`, only decides how phrases are counted.
    """
    docs = docs.selectExpr("coalesce(CAST(lang AS string), 'und') AS lang", "coalesce(text, '') AS text")
    words = docs.mapInArrow(_count_words, "lang string, hash long, word string, n long")
    words = words.groupBy("lang", "hash", "word").agg(F.sum("n").alias("n")).where(f"n >= {least} OR word IS NULL")
    words = stored(words, "word-counts")
    sizes = words.where("word IS NULL").selectExpr("lang", "n AS size")
    level = words.where("word IS NOT NULL").selectExpr(
        "hash", "lang", "word AS phrase", "word AS last", "n", "array(n) AS heads", "array(n) AS tails"
    )
    levels: list[Ranks] = []
    found = []
    for _ in range(longest - 1):
        levels.append(_ranked(level, ranks))
        level = _longer(level, docs, levels, least)
        found.append(level)
    cuts = """array_min(transform(sequence(1, size(heads) - 1), k -> struct(
        CAST(2000000 * CAST(n AS decimal(20, 0)) DIV (heads[k - 1] + tails[size(heads) - k - 1]) AS long) AS score,
        k, heads[k - 1] AS l, tails[size(heads) - k - 1] AS r)))"""
    kept = None
    for phrases, around in zip(found, [*found[1:], None]):
        if around is not None:  # what lies in an even longer one lies in one of these too, which is as frequent
            inside = around.selectExpr("inline(array(struct(left AS hash, n), struct(right AS hash, n)))")
            inside = inside.groupBy("hash").agg(F.max("n").alias("longer"))
            phrases = phrases.join(inside, "hash", "left").where(f"longer IS NULL OR 100 * longer < {percent_inside} * n")
        phrases = phrases.selectExpr("lang", "phrase", "n AS a", f"{cuts} AS cut")
        kept = phrases if kept is None else kept.union(phrases)
    order = "row_number() OVER (PARTITION BY lang{} ORDER BY cut.score DESC, a DESC, phrase)"
    # The best of each part of a language come first, so that no task has to sort all phrases of one.
    parts = kept.withColumn("part", F.expr("pmod(hash(phrase), 64)"))
    best = parts.withColumn("rank", F.expr(order.format(", part"))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.expr(order.format(""))).where(F.col("rank") <= top)
    return best.join(sizes, "lang").selectExpr(
        "lang", "CAST(rank AS long) AS rank", "phrase", "a", "cut.l AS l", "cut.r AS r", "size AS n", "cut.score AS score"
    )
