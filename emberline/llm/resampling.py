"""Draw the documents that look most like a target collection.

Texts are described by hashed words and word pairs. A feature's gain is the logarithm of how much more
frequent its bucket is in the target than in the corpus; a document's weight is its mean gain. Adding
Gumbel noise to the weights and keeping the highest sums draws documents without replacement, with
chances in proportion to exp(weight).

The corpus is counted by lines: no word reaches over a line break, so the features of each distinct line
are made once and multiplied by how often the line occurs, and only the word pairs that join two lines
are counted text by text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.tables import map_batches
from emberline.llm.text_arrays import ALPHANUMERIC, LOWER, text_slices, word_bounds
from emberline.sinks import stored

#: Number of buckets that features are hashed to.
BUCKETS = 10_000
#: Words longer than this are hashed one by one, so that one of them doesn't hold up all others.
_LONG_WORD = 64
_START = 0xFFFFFFFF
#: How each byte changes a CRC-32.
_CRC_STEPS = np.array([zlib.crc32(bytes([i]), _START) ^ _START for i in range(256)], dtype=np.uint32)


def _continued(crcs: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each CRC-32, continued over one part of `data`: all parts at once, byte by byte."""
    order = np.argsort(starts - ends, kind="stable")
    begin, sizes = starts[order], (ends - starts)[order]
    state = crcs[order] ^ np.uint32(_START)
    long = int(np.searchsorted(-sizes, -_LONG_WORD))
    for i in range(long):
        part = data[begin[i] : begin[i] + sizes[i]].tobytes()
        state[i] = zlib.crc32(part, int(state[i]) ^ _START) ^ _START
    for j in range(int(sizes[long]) if long < len(sizes) else 0):
        live = slice(long, int(np.searchsorted(-sizes, -j)))
        now = state[live]
        state[live] = _CRC_STEPS[(now ^ data[begin[live] + j]) & 0xFF] ^ (now >> np.uint32(8))
    result = np.empty_like(state)
    result[order] = state ^ np.uint32(_START)
    return result


def _word_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return _continued(np.zeros(len(starts), dtype=np.uint32), data, starts, ends)


def _pair_crcs(data: np.ndarray, first: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of word pairs joined by a space, from the first words' CRC-32 and the second words' places."""
    state = first ^ np.uint32(_START)
    spaced = _CRC_STEPS[(state ^ np.uint32(0x20)) & 0xFF] ^ (state >> np.uint32(8))
    return _continued(spaced ^ np.uint32(_START), data, starts, ends)


def _summed(batches: Iterator[pa.RecordBatch], add) -> Iterator[pa.RecordBatch]:
    """The bucket counts of a whole task, which `add` finds for each batch."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for counts in add(batch):
            total += counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"bucket": used.astype(np.int32), "n": total[used]})


def _line_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features within distinct lines, each counted as often as its line occurs."""

    def add(batch):
        times = batch.column("n").to_numpy()
        for row, data, offsets in text_slices(batch.column("line")):
            data = LOWER[data]
            starts, ends, places = word_bounds(data, offsets, ALPHANUMERIC)
            words = _word_crcs(data, starts, ends)
            weights = np.repeat(times[row : row + len(places) - 1], np.diff(places)).astype(float)
            yield np.bincount(words % BUCKETS, weights, BUCKETS).astype(np.int64)
            last = np.zeros(len(starts) + 1, dtype=bool)
            last[places[1:] - 1] = True  # a line without words marks the one before it, or nothing
            first = np.flatnonzero(~last[: len(starts)])
            pairs = _pair_crcs(data, words[first], starts[first + 1], ends[first + 1])
            yield np.bincount(pairs % BUCKETS, weights[first], BUCKETS).astype(np.int64)

    return _summed(batches, add)


def _joining_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of the last word of a line and the next word of the same text."""

    def add(batch):
        for _, data, offsets in text_slices(batch.column("text")):
            data = LOWER[data]
            starts, ends, places = word_bounds(data, offsets, ALPHANUMERIC)
            line = np.searchsorted(np.flatnonzero(data == 0x0A), starts)
            text = np.repeat(np.arange(len(places) - 1), np.diff(places))
            first = np.flatnonzero((line[1:] != line[:-1]) & (text[1:] == text[:-1]))
            words = _word_crcs(data, starts[first], ends[first])
            pairs = _pair_crcs(data, words, starts[first + 1], ends[first + 1])
            yield np.bincount(pairs % BUCKETS, minlength=BUCKETS)

    return _summed(batches, add)


def bucket_counts(texts: DataFrame) -> DataFrame:
    """bucket and n: how many features of all texts fall into each bucket. Null texts count as empty."""
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("n"))
    inner = lines.mapInArrow(_line_features, "bucket int, n long")
    joining = texts.select("text").mapInArrow(_joining_features, "bucket int, n long")
    return inner.union(joining).groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame) -> np.ndarray:
    """1000 times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    counts = [np.zeros(BUCKETS, dtype=np.int64) for _ in range(2)]
    for texts, found in zip((corpus, target), counts):
        for bucket, n in bucket_counts(texts).collect():  # one row for each bucket at most
            found[bucket] = n
    corpus_size, target_size = (float(found.sum()) + BUCKETS for found in counts)
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * corpus_size / ((s + 1.0) * target_size))) for s, t in zip(*map(np.ndarray.tolist, counts))]
    )


def _weights(gains: np.ndarray):
    """Number of features and mean gain of each text of a batch."""

    def work(batch: pa.RecordBatch) -> dict:
        words = np.zeros(batch.num_rows, dtype=np.int64)
        sums = np.zeros(batch.num_rows, dtype=np.int64)
        for row, data, offsets in text_slices(batch.column("text")):
            data = LOWER[data]
            starts, ends, places = word_bounds(data, offsets, ALPHANUMERIC)
            counts = np.diff(places)
            crcs = _word_crcs(data, starts, ends)
            found = gains[crcs % BUCKETS]
            last = np.zeros(len(starts) + 1, dtype=bool)
            last[places[1:] - 1] = True
            first = np.flatnonzero(~last[: len(starts)])
            found[first] += gains[_pair_crcs(data, crcs[first], starts[first + 1], ends[first + 1]) % BUCKETS]
            total = np.concatenate([[0], np.cumsum(found)])
            words[row : row + len(counts)] = counts
            sums[row : row + len(counts)] = total[places[1:]] - total[places[:-1]]
        features = np.maximum(2 * words - 1, 0)
        return {"doc_id": batch.column("doc_id"), "n_words": words, "n_features": features, "weight": sums // np.maximum(features, 1)}

    return work


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw `percent` of the documents with at least `least_words` words, those like the target likelier.

    Reads doc_id and text of `docs` and text of `target`. Features are all words (letters, digits and
    characters beyond ASCII, A-Z in lower case) and pairs of neighbouring words. Returns per row of
    `docs` doc_id, n_features, weight (1000 times the mean gain), score (weight plus noise that depends
    on `seed` and doc_id alone) and rank: 1 for the highest score, null if not drawn. Among equal scores the
    smaller doc_id comes first, null last. Null and empty texts have no features, weight 0 and no rank.
    Rows that repeat a doc_id each count and get a rank of their own. An empty target is fine: its buckets
    are all equally frequent.
    """
    docs = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "coalesce(text, '') AS text")
    gains = bucket_gains(docs, target.selectExpr("coalesce(text, '') AS text"))
    weighed = map_batches(docs, _weights(gains), "doc_id long, n_words long, n_features long, weight long")
    draw = f"CAST(conv(substr(sha2(concat('{seed}:', coalesce(CAST(doc_id AS string), '')), 256), 1, 8), 16, 10) AS long)"
    scores = stored(weighed.withColumn("score", F.expr(f"weight + floor(-1000 * ln(-ln(({draw} + 0.5D) / 4294967296D)))")), "scores")
    # Scores are whole numbers of a narrow range, so the table of their counts stays small.
    places = (
        scores.where(F.col("n_words") >= least_words)
        .groupBy(F.col("score").alias("of_score"))
        .agg(F.count("*").alias("n"))
        .selectExpr("of_score", "sum(n) OVER (ORDER BY of_score DESC) - n AS higher", f"sum(n) OVER () * {percent} DIV 100 AS size")
        .where("higher < size")
    )
    near = scores.join(F.broadcast(places), (F.col("score") == F.col("of_score")) & (F.col("n_words") >= least_words), "left")
    columns = ["doc_id", "n_features", "weight", "score"]
    place = "higher + row_number() OVER (PARTITION BY score ORDER BY doc_id NULLS LAST)"
    drawn = near.where("size IS NOT NULL").selectExpr(*columns, "size", f"{place} AS place")
    return drawn.selectExpr(*columns, "if(place <= size, place, NULL) AS rank").union(
        near.where("size IS NULL").selectExpr(*columns, "CAST(NULL AS long) AS rank")
    )
