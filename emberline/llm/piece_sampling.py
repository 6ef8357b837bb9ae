"""SentencePiece encoding with sampled segmentations, and decoding.

A text can be cut into vocabulary pieces in many ways. Training on several of them makes a model
robust, so this encoder draws distinct ones: the Gumbel-top-k trick, by a top-down search that
splits what is left of the segmentation lattice whenever one was drawn and goes on in the part
with the largest perturbed bound. All random numbers derive from the row's key.

Pieces never reach from a word into the next one. So the lattice is a chain of small ones, and
equal words share theirs.
"""

from __future__ import annotations

import itertools
import math
import operator
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from emberline.llm.text_arrays import mix, part_hashes, running_sums

#: Distinct segmentations drawn for each text.
SAMPLES = 2
#: A merge vocabulary has ranks, not probabilities. Pieces get the weight (rank + 10) ** -ZIPF.
ZIPF = 1.2
#: Texts are handled in slices of about this many characters, to bound a task's memory.
SLICE_CHARS = 1 << 21
_SPACE = 0x110000  # stands for a space; not a character, so a text can't hold it
_NEWLINE = 10
_MARK = "▁"


def _symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def _hashed(symbols: np.ndarray) -> np.ndarray:
    return mix(symbols.astype(np.uint64) + np.uint64(1 << 40))


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of many parts of an array, one part after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _uniform_seeds(seeds: np.ndarray, *places) -> np.ndarray:
    for place in places:
        seeds = mix(seeds + np.uint64(0x9E3779B97F4A7C15) * (np.atleast_1d(place).astype(np.uint64) + np.uint64(1)))
    return seeds


def _uniform(seeds: np.ndarray, *places) -> np.ndarray:
    """Numbers between 0 and 1 that depend on the seeds and places alone."""
    seeds = _uniform_seeds(seeds, *places)
    return ((seeds >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


class PieceVocabulary:
    """The pieces of a SentencePiece model with byte fallback, ready for lookups by hash."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids, hashes, costs = [], [], []
        self.bytes = np.zeros(256, dtype=np.int64)
        self.texts: list[bytes] = []
        self.longest = 1
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts.append(bytes([int(piece[3:5], 16)]))
                continue
            usable = not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
            self.texts.append(piece.replace(_MARK, " ").encode() if usable else b"")
            within = piece.lstrip(_MARK)
            if usable and _MARK not in within and "\n" not in piece:
                symbols = _symbols(piece).copy()
                symbols[symbols == ord(_MARK)] = _SPACE
                self.longest = max(self.longest, len(symbols))
                ids.append(i)
                hashes.append(part_hashes(running_sums(_hashed(symbols)), np.array([0]), np.array([len(symbols)]))[0])
                costs.append(ZIPF * np.log(10 + min(-model.get_score(i), model.get_piece_size())))
        order = np.argsort(hashes)
        self.hashes = np.array(hashes)[order]
        self.ids = np.array(ids)[order]
        self.weights = -np.array(costs)[order]
        slots = self.hashes >> np.uint64(44)
        self.first = np.full(1 << 20, -1, dtype=np.int32)  # by a hash's first 20 bits: its first piece
        self.first[slots[::-1]] = np.arange(len(slots), dtype=np.int32)[::-1]
        self.most = int(np.unique(slots, return_counts=True)[1].max())
        self.fallback = float(self.weights.min()) - 5
        self.starts = np.concatenate([[0], np.cumsum([len(x) for x in self.texts])])
        self.joined = np.frombuffer(b"".join(self.texts), dtype=np.uint8)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes belong to pieces, and the places of these pieces."""
        places = self.first.take((hashes >> np.uint64(44)).view(np.int64))
        rows = np.flatnonzero(places >= 0)
        places, wanted = places.take(rows), hashes.take(rows)
        found = self.hashes.take(places)
        for _ in range(self.most - 1):  # pieces with the same first bits stand in order
            behind = np.flatnonzero(found < wanted)
            places[behind] = np.minimum(places[behind] + 1, len(self.hashes) - 1)
            found[behind] = self.hashes.take(places[behind])
        same = found == wanted
        return rows[same], places[same]

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text that piece ids stand for."""
        starts = self.starts[ids]
        return self.joined[_gather(starts, self.starts[ids + 1] - starts)].tobytes()[1:]


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> PieceVocabulary:
    return PieceVocabulary(model_file)


class _Lattices:
    """The segmentation lattices of distinct words, end to end.

    For each end position, `chances` has the summed chances of the last piece's length, which is
    all that sampling from the end needs; `pieces` has the ids, or minus the character for one
    that only bytes can express.
    """

    def __init__(self, words: PieceVocabulary, symbols: np.ndarray, sizes: np.ndarray):
        widest = min(words.longest, int(sizes.max()))
        starts = np.cumsum(sizes) - sizes
        into = np.arange(len(symbols)) - np.repeat(starts, sizes)
        weights = np.full((widest, len(symbols)), -np.inf, dtype=np.float32)
        self.pieces = np.zeros((widest, len(symbols)), dtype=np.int32)
        sums = running_sums(_hashed(symbols))
        for width in range(1, widest + 1):
            ends = np.flatnonzero(into >= width - 1)
            rows, found = words.find(part_hashes(sums, ends + 1 - width, ends + 1))
            weights[width - 1, ends[rows]] = words.weights[found]
            self.pieces[width - 1, ends[rows]] = words.ids[found]
        lost = np.flatnonzero(np.isinf(weights[0]))
        codes = np.where(symbols[lost] == _SPACE, 32, symbols[lost]).astype(np.int64)
        weights[0, lost] = words.fallback
        self.pieces[0, lost] = np.where(codes < 128, words.bytes[np.minimum(codes, 127)], -codes)
        total = np.zeros(len(symbols), dtype=np.float32)
        self.chances = weights  # each position's weights give way to its chances
        order = np.argsort(-sizes, kind="stable")
        ordered = -sizes[order]
        for step in range(int(sizes.max())):
            ends = starts[order[: np.searchsorted(ordered, -step)]] + step
            reach = min(step + 1, widest)
            ways = weights[:reach].take(ends, 1)
            for back in range(1, min(step, reach) + 1):
                ways[back - 1] += total.take(ends - back)
            top = ways.max(0)
            summed = np.cumsum(np.exp(ways - top), 0)
            total[ends] = top + np.log(summed[-1])
            self.chances[:reach, ends] = summed / summed[-1]
        self.starts, self.sizes = starts, sizes

    def sample(self, words: np.ndarray, seeds: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Draw a segmentation for each given word: piece ids one after the other, counts, log chances."""
        first = self.starts[words]
        ends = first + self.sizes[words] - 1
        rows = np.arange(len(words))
        counts, chance, logs = np.zeros(len(words), np.int64), np.ones(len(words)), np.zeros(len(words))
        owners, pieces = [], []
        step = 0
        chances, width = self.chances.ravel(), self.chances.shape[1]
        while len(rows):
            random = _uniform(seeds[rows], (turn << 32) + step).astype(np.float32)
            at = ends[rows]
            reached = chances.take(at)
            share, pick = reached.copy(), np.zeros(len(rows), np.int64)
            more = np.flatnonzero(reached < random)
            while len(more):
                pick[more] += 1
                now = chances.take(pick[more] * width + at[more])
                share[more] = now - reached[more]
                reached[more] = now
                more = more[now < random[more]]
            chance[rows] *= np.maximum(share, 1e-12)
            owners.append(rows)
            pieces.append(self.pieces.ravel().take(pick * width + at))
            counts[rows] += 1
            ends[rows] = at = at - pick - 1
            rows = rows[at >= first[rows]]
            step += 1
            if step % 16 == 0:  # before the product of a long word's shares gets too small
                logs[rows] += np.log(chance[rows])
                chance[rows] = 1
        out = np.empty(int(counts.sum()), np.int32)
        last = np.cumsum(counts) - 1
        for back, (owner, piece) in enumerate(zip(owners, pieces)):
            out[last[owner] - back] = piece
        return out, counts, logs + np.log(chance)

    def sample_other(self, word: int, seen: list[np.ndarray], random: np.ndarray) -> tuple[np.ndarray, float]:
        """Draw a segmentation of one word that isn't among those in `seen`; ids and log chance.

        `random` has a number for each character, as there can be as many pieces.
        At each position, what leads to a seen one loses just that one's mass.
        """
        first, last = int(self.starts[word]), int(self.starts[word] + self.sizes[word]) - 1

        def shares(at: int) -> list[float]:
            summed = self.chances[: at - first + 1, at].tolist()
            return [b - a for a, b in zip([0.0, *summed], summed)]

        tails = []
        for ids in seen:
            at, picks, own = last, [], []
            for piece in reversed(ids.tolist()):
                picks.append(self.pieces[:, at].tolist().index(piece))
                own.append(shares(at)[picks[-1]])
                at -= picks[-1] + 1
            tails.append((picks, list(itertools.accumulate(reversed(own), operator.mul))[::-1]))
        chosen, chance, at = [], 0.0, last
        while at >= first:
            own, step = shares(at), len(chosen)
            left = own.copy()
            for picks, rest in tails:
                left[picks[step]] -= rest[step]
            summed = np.cumsum(np.maximum(left, 0))
            pick = int(np.searchsorted(summed, random[step] * summed[-1]))
            chance += math.log(max(own[pick], 1e-12))
            tails = [t for t in tails if t[0][step] == pick]
            chosen.append(int(self.pieces[pick, at]))
            at -= pick + 1
        return np.array(chosen[::-1], np.int32), chance


class _Path:
    """A drawn segmentation of a text, and what is still open around it.

    `bounds` has a value for each word: the best perturbed log chance among the segmentations that
    agree with this one before the word and not in it. That is the log mass of this part of the
    lattice plus Gumbel noise, cut off at the path's own value.
    """

    def __init__(self, ids, cuts, chance, value, noise, begin=0, seen=()):
        self.ids, self.cuts, self.chance = ids, cuts, chance
        self.begin, self.seen = begin, [*seen]
        gone = np.exp(chance)
        if begin < len(chance):
            gone[begin] += sum(np.exp(c) for _, c in self.seen)
        closed = gone > 1 - 1e-6
        closed[:begin] = True
        mass = np.cumsum(chance) - chance + np.log(np.where(closed, 1, 1 - gone))
        self.bounds = -np.log(np.exp(-value) + noise * np.exp(np.minimum(-mass, 700)))
        self.bounds[closed] = -np.inf

    def segment(self, word: int) -> np.ndarray:
        return self.ids[self.cuts[word] : self.cuts[word + 1]]


def _draw(lattices: _Lattices, word: np.ndarray, seed: np.ndarray, drawn: list[tuple]) -> Iterator[tuple]:
    """Distinct segmentations of one text: ids, log chance and log inclusion of each.

    word: the text's words as places in `lattices`. drawn: as many independent segmentations as
    asked for, each as ids, where each word's ids start, and log chances by word. The first one is
    taken as it is. Each further one follows an earlier path up to the word with the best bound,
    differs there, and goes on independently.
    """

    def noise(turn: int) -> np.ndarray:
        return np.random.Generator(np.random.PCG64([int(seed[0]), turn])).standard_exponential(len(word))

    value = -np.log(-np.log(_uniform(seed, 1 << 21)[0]))
    paths = [_Path(*drawn[0], value, noise(0))]
    for turn in range(1, len(drawn) + 1):
        parent = max(paths, key=lambda path: path.bounds.max())
        at = int(parent.bounds.argmax())
        value = parent.bounds[at]
        if turn == len(drawn) or value == -np.inf:
            break
        parent.bounds[at] = -np.inf
        seen = [*(parent.seen if at == parent.begin else ()), (parent.segment(at), parent.chance[at])]
        own, chance = lattices.sample_other(word[at], [ids for ids, _ in seen], _uniform(seed, 1 << 22, turn, np.arange(lattices.sizes[word[at]])))
        ids, cuts, rest = drawn[turn]
        paths.append(
            _Path(
                np.concatenate([parent.ids[: parent.cuts[at]], own, ids[cuts[at + 1] :]]),
                np.concatenate([parent.cuts[: at + 1], cuts[at + 1 :] - cuts[at + 1] + parent.cuts[at] + len(own)]),
                np.concatenate([parent.chance[:at], [chance], rest[at + 1 :]]),
                value, noise(turn), at, seen,
            )
        )
    for path in paths:
        chance = float(path.chance.sum())
        yield path.ids, chance, _log_inclusion(chance - value)


def sample_segmentations(texts: list[str], keys: np.ndarray, words: PieceVocabulary, samples: int) -> Iterator[list]:
    """For each text: up to `samples` distinct segmentations as (ids, log_chance, log_inclusion)."""
    full = [i for i, text in enumerate(texts) if text]
    if not full:
        yield from ([(np.zeros(0, np.int32), 0.0, 0.0)] for _ in texts)
        return
    symbols = _symbols("".join(" " + texts[i] for i in full)).copy()
    edges = np.concatenate([[0], np.cumsum([len(texts[i]) + 1 for i in full])])
    symbols[symbols == 32] = _SPACE
    space, line = symbols == _SPACE, symbols == _NEWLINE
    begins = line | space
    begins[1:] &= ~(space[1:] & space[:-1])
    begins[1:] |= line[:-1]
    begins[edges[:-1]] = True
    starts = np.flatnonzero(begins)
    sizes = np.diff(np.append(starts, len(symbols)))
    places = np.searchsorted(starts, edges)
    hashes = part_hashes(running_sums(_hashed(symbols)), starts, starts + sizes)
    _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    lattices = _Lattices(words, symbols[_gather(starts[first], sizes[first])], sizes[first])
    seeds = mix(keys[full].astype(np.uint64))
    count = np.diff(places)
    by_word = _uniform_seeds(np.repeat(seeds, count), np.arange(len(starts)) - np.repeat(places[:-1], count))
    drawn = [lattices.sample(word, by_word, turn) for turn in range(samples)]
    begins = [np.concatenate([[0], np.cumsum(counts)]) for _, counts, _ in drawn]
    done = 0
    for text in texts:
        if not text:
            yield [(np.zeros(0, np.int32), 0.0, 0.0)]
            continue
        a, b = places[done], places[done + 1]
        own = [(ids[x[a] : x[b]], x[a : b + 1] - x[a], chance[a:b]) for (ids, _, chance), x in zip(drawn, begins)]
        found = _draw(lattices, word[a:b], seeds[done : done + 1], own)
        yield [(_spelled(ids, words), chance, inclusion) for ids, chance, inclusion in found]
        done += 1


def _log_inclusion(excess: float) -> float:
    """Log of the chance that a segmentation is drawn, given the bound of those that weren't."""
    return float(np.log(-np.expm1(-np.exp(excess)))) if -30 < excess < 30 else min(excess, 0.0)


def _spelled(ids: np.ndarray, words: PieceVocabulary) -> np.ndarray:
    """Replace characters that no piece has with the ids of their bytes."""
    if not len(ids) or ids.min() >= 0:
        return ids
    parts = [[i] if i >= 0 else words.bytes[list(chr(-i).encode())] for i in ids.tolist()]
    return np.concatenate(parts).astype(np.int32)


def encode_pieces(docs: DataFrame, model_file: str, samples: int = SAMPLES) -> DataFrame:
    """Sampled segmentations of each document, checked by decoding them.

    Reads doc_id and text. Returns a row for each sample: doc_id, sample (from 0), pieces (ids),
    log_chance of the segmentation, log_inclusion (log chance that it is among those drawn, for
    weighting) and restored (the pieces decode to the text). `model_file` is a SentencePiece merge
    model with byte fallback that every worker can open. The samples of a row are distinct; a text
    with fewer segmentations has fewer rows. Null and empty texts have one without pieces. Rows
    that repeat a doc_id and text get the same samples.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(model_file)
        for batch in batches:
            ids, keys = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            texts = [text or "" for text in batch.column(2).to_pylist()]
            first = 0
            while first < len(texts):
                last, size = first, 0
                while last < len(texts) and (last == first or size + len(texts[last]) < SLICE_CHARS):
                    size += len(texts[last])
                    last += 1
                rows = []
                for i, found in enumerate(sample_segmentations(texts[first:last], keys[first:last], words, samples), first):
                    raw = texts[i].encode()
                    for sample, (pieces, chance, inclusion) in enumerate(found):
                        rows.append((ids[i], sample, pieces, chance, inclusion, words.decode(pieces) == raw))
                columns = list(zip(*rows))
                sizes = np.concatenate([[0], np.cumsum([len(x) for x in columns[2]])]).astype(np.int32)
                pieces = pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate(columns[2]).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pieces]
                    + [pa.array(columns[3]), pa.array(columns[4]), pa.array(columns[5])],
                    names=["doc_id", "sample", "pieces", "log_chance", "log_inclusion", "restored"],
                )
                first = last

    schema = "doc_id long, sample int, pieces array<int>, log_chance double, log_inclusion double, restored boolean"
    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "xxhash64(doc_id) AS key", "text").mapInArrow(run, schema)
