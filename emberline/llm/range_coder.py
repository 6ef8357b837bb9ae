"""Adaptive range coding of token ids, many lanes at a time.

A block's ids are dealt to lanes of consecutive ids, which are coded in step, so that each step is
a few array operations. All lanes share one model, which starts afresh in every block: the id that
last followed the two preceding ids, the one that last followed the preceding id, and how often
each id occurred. How far the first two are trusted depends on how often such predictions came
true before; the rest of the range goes to the frequencies.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Most lanes of a block, and fewest ids in a lane.
LANES, LEAST_IDS = 4096, 64
_MAGIC = 0x31424354
_PART_BITS = 8  # the three predictions share the range in so many bits,
_LEAST_BITS = 18  # and the frequencies in at least so many
_PARTS = 1 << _PART_BITS
_LEAST_RANGE = np.uint64(1 << 32)
_TOP = np.uint64(1 << 48)
_DIGIT = np.uint64(16)
#: Steps after which the predictions' weights and the frequencies are renewed.
_REWEIGH, _REFRESH = 4, 64
_SLOT_BITS = 18
_TRUST_BITS = 3
_MOST_TRUST = (1 << _TRUST_BITS) - 1


class _Model:
    """Predictions from the two, one and no preceding ids, renewed after every step.

    A prediction is kept as one number: the id, and in its last bits how far it is trusted.
    """

    def __init__(self, lanes: int, size: int):
        self.size = size
        self.bits = max(_LEAST_BITS, size.bit_length() + 1)
        self.shift = np.uint64(self.bits + _PART_BITS)
        self.after_two = np.full(1 << _SLOT_BITS, size << _TRUST_BITS, dtype=np.int64 if size >> 27 else np.int32)
        self.after_one = np.full(size + 1, size << _TRUST_BITS, dtype=self.after_two.dtype)
        self.true = np.ones((1 << 2 * _TRUST_BITS, 3), dtype=np.int64)
        self.counts = np.ones(size, dtype=np.int64)
        self.last = self.before = np.full(lanes, size, dtype=np.int32)
        self.new: list[tuple] = []
        self.kinds: list[np.ndarray] = []
        self.steps = 0
        self._weigh()
        self._sum()

    def _weigh(self) -> None:
        """Share the range by how often predictions of each trust came true."""
        hits = self.true * (_PARTS - 3) // self.true.sum(1, keepdims=True) + 1
        self.hits_two, self.hits_one = hits[:, 0].copy(), hits[:, 1].copy()

    def _sum(self) -> None:
        """Scale the frequencies' sums to a power of two, with a share for every id."""
        sums = np.concatenate([[0], np.cumsum(self.counts)])
        spare = (1 << self.bits) - self.size
        self.sums = (sums * (spare / sums[-1])).astype(np.int64) + np.arange(self.size + 1)
        self.sums[-1] = 1 << self.bits
        self.owners = None

    def predict(self, lanes: int) -> None:
        """Look up the predictions for the first `lanes` lanes, and the parts that each one gets."""
        last, before = self.last[:lanes], self.before[:lanes]
        mixed = before.view(np.uint32) * np.uint32(2246822519) + last.view(np.uint32) * np.uint32(2654435761)
        self.slot = (mixed >> np.uint32(32 - _SLOT_BITS)).astype(np.int64)
        self.last_now = last
        two, one = self.after_two[self.slot], self.after_one[last]
        self.two, self.one = two >> _TRUST_BITS, one >> _TRUST_BITS
        self.trust_two, self.trust_one = two & _MOST_TRUST, one & _MOST_TRUST
        self.state = ((self.trust_two << _TRUST_BITS) + self.trust_one).astype(np.int64)
        self.part_two, self.part_one = self.hits_two[self.state], self.hits_one[self.state]

    def intervals(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id's share of the range, out of 2 ** shift."""
        self.by_two = ids == self.two
        self.by_one = (ids == self.one) & ~self.by_two
        known = self.part_two + self.part_one
        rest = (_PARTS - known) * ~(self.by_two | self.by_one)
        begin = self.sums[ids]
        # An id takes the part of the first prediction that names it, or its share of the rest.
        start = ((known * (rest > 0) + self.part_two * self.by_one) << self.bits) + rest * begin
        width = ((self.part_two * self.by_two + self.part_one * self.by_one) << self.bits) + rest * (self.sums[1:][ids] - begin)
        return start.view(np.uint64), width.view(np.uint64)

    def ids_at(self, places: np.ndarray) -> np.ndarray:
        """The ids whose shares hold the given places."""
        if self.owners is None:
            self.owners = np.repeat(np.arange(self.size, dtype=np.int32), np.diff(self.sums))
        known = self.part_two + self.part_one
        rest = np.maximum(places - (known << self.bits), 0)
        ids = self.owners[(rest / (_PARTS - known)).astype(np.int64)]
        part = places >> self.bits
        rows = np.flatnonzero(part < known)
        ids[rows] = np.where(part[rows] < self.part_two[rows], self.two[rows], self.one[rows])
        return ids

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids of a step, after `intervals` was asked for them."""
        for table, place, predicted, trust in (
            (self.after_two, self.slot, self.two, self.trust_two),
            (self.after_one, self.last_now, self.one, self.trust_one),
        ):
            hit = ids == predicted
            # One more if it came true, else half; an id that lost all trust is replaced.
            renewed = np.minimum((trust + hit * (trust + 2)) >> 1, _MOST_TRUST)
            replaced = ~hit & (trust == 0)
            table[place] = ((predicted + replaced * (ids - predicted)) << _TRUST_BITS) + renewed
        self.kinds.append(self.state * 3 + 2 - self.by_one - 2 * self.by_two)
        self.new.append((ids, self.kinds[-1]))
        self.before = self.last_now
        self.last = ids
        self.steps += 1
        early = self.steps & (self.steps - 1) == 0  # often at first, when there is most to learn
        if early or self.steps % _REWEIGH == 0:
            self.true += np.bincount(np.concatenate(self.kinds), minlength=self.true.size).reshape(self.true.shape)
            self.kinds = []
            self._weigh()
        if early or self.steps % _REFRESH == 0:
            ids, kinds = map(np.concatenate, zip(*self.new))
            self.new = []
            self.counts += 8 * np.bincount(ids[np.flatnonzero(kinds % 3 == 2)], minlength=self.size)
            self._sum()


def _settled_lanes(low: np.ndarray, span: np.ndarray, rows: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """The lanes, among `rows` or all, whose first digit is done: lanes, low ends and renewed spans.

    A lane whose range got too small around a digit's edge gives up what lies beyond the edge.
    """
    a, s = (low, span) if rows is None else (low[rows], span[rows])
    settled = (a ^ (a + s)) < _TOP
    done = np.flatnonzero(settled | (s < _LEAST_RANGE))
    a, s, settled = a[done], s[done], settled[done]
    s = np.where(settled, s, (~a + np.uint64(1)) & (_LEAST_RANGE - np.uint64(1)))
    return done if rows is None else rows[done], a, s


def _shape(count: int) -> tuple[int, int]:
    """Lanes and steps for a number of ids; only the last lane may be shorter."""
    steps = -(-count // max(min(LANES, count // LEAST_IDS), 1))
    return -(-count // steps), steps


def _sealed(count: int, size: int, lanes: int, body: bytes) -> bytes:
    """A block with its header, whose checksum covers both."""
    header = np.array([_MAGIC, count, size, lanes], "<u4").tobytes()
    return header + np.array([zlib.crc32(body, zlib.crc32(header))], "<u4").tobytes() + body


def encode_ids(ids: np.ndarray) -> bytes:
    """One block: a header with a checksum, the digits of each lane, and the lanes' lengths."""
    count = len(ids)
    if not count:
        return _sealed(0, 0, 0, b"")
    lanes, steps = _shape(count)
    size = int(ids.max()) + 1
    table = np.zeros(lanes * steps, np.int32)
    table[:count] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    short = steps - (lanes * steps - count)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    digits, used = np.zeros((lanes, 4 * steps + 4), np.uint16), np.zeros(lanes, np.int64)
    model = _Model(lanes, size)
    for step in range(steps):
        now = lanes if step < short else lanes - 1
        model.predict(now)
        start, width = model.intervals(table[step, :now])
        unit = span[:now] >> model.shift
        low[:now] += start * unit
        span[:now] = width * unit
        rows, a, s = _settled_lanes(low[:now], span[:now])
        while len(rows):
            digits[rows, used[rows]] = (a >> np.uint64(48)).astype(np.uint16)
            used[rows] += 1
            low[rows], span[rows] = a << _DIGIT, s << _DIGIT
            rows, a, s = _settled_lanes(low, span, rows)
        model.learn(table[step, :now])
    for shift in (48, 32, 16, 0):
        digits[np.arange(lanes), used] = (low >> np.uint64(shift)).astype(np.uint16)
        used += 1
    body = used.astype("<u4").tobytes() + digits[np.arange(digits.shape[1]) < used[:, None]].astype("<u2").tobytes()
    return _sealed(count, size, lanes, body)


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if it was damaged."""
    if len(block) < 20 or block != _sealed(*np.frombuffer(block, "<u4", 3, 4).tolist(), block[20:]):
        raise ValueError("damaged block of token ids")
    count, size, lanes = np.frombuffer(block, "<u4", 3, 4).tolist()
    body = block[20:]
    if not count:
        return np.zeros(0, np.uint32)
    used = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    digits = np.concatenate([np.frombuffer(body, "<u2", offset=4 * lanes), np.zeros(4, np.uint16)]).astype(np.uint64)
    _, steps = _shape(count)
    short = steps - (lanes * steps - count)
    at = np.cumsum(used) - used
    low, span, code = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64), np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = (code << _DIGIT) | digits[at]
        at += 1
    table = np.zeros((steps, lanes), np.int32)
    model = _Model(lanes, size)
    for step in range(steps):
        now = lanes if step < short else lanes - 1
        model.predict(now)
        unit = span[:now] >> model.shift
        ids = model.ids_at(((code[:now] - low[:now]) // unit).astype(np.int64))
        start, width = model.intervals(ids)
        low[:now] += start * unit
        span[:now] = width * unit
        rows, a, s = _settled_lanes(low[:now], span[:now])
        while len(rows):
            code[rows] = (code[rows] << _DIGIT) | digits[at[rows]]
            at[rows] += 1
            low[rows], span[rows] = a << _DIGIT, s << _DIGIT
            rows, a, s = _settled_lanes(low, span, rows)
        table[step, :now] = ids
        model.learn(ids)
    return table.T.reshape(-1)[:count].view(np.uint32)
