"""Drawing documents that look like a target collection, against a plain version."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

from emberline.llm.resampling import BUCKETS, resample


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(x.encode()) % BUCKETS for x in [*words, *map(" ".join, zip(words, words[1:]))]]


def plain_resample(docs, target, percent, least_words):
    source, wanted = collections.Counter(), collections.Counter()
    for _, text in docs:
        source.update(plain_features(text)[1])
    for text in target:
        wanted.update(plain_features(text)[1])
    size, target_size = source.total() + BUCKETS, wanted.total() + BUCKETS
    rows = []
    for doc_id, text in docs:
        words, features = plain_features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * size / ((source[b] + 1) * target_size))) for b in features]
        weight = sum(gains) // len(gains) if gains else 0
        draw = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))
        rows.append([doc_id, len(features), weight, score, len(words)])
    drawn = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(drawn[: len(drawn) * percent // 100])}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


def test_draws_match_a_plain_version(spark):
    rng = random.Random(11)
    parts = ["The", "cat ", "sat", "\n", "\n\n", " on", "É té", ", ", "x" * 70 + " ", "mat\r\n", "...", "same line\n", "ß", " 7 "]
    texts = ["".join(rng.choices(parts, k=n)) for n in rng.choices(range(80), k=120)]
    texts += [None, "", "\n", "one", "w" * 100_000, "many words\n" * 20_000, *["a copied text of some words\n" * 5] * 30]
    docs = list(enumerate(texts))
    target = ["the cat sat on the mat", None, "", "É té the\ncat sat"]
    schema = "doc_id long, text string, score string, n string, bucket int"
    table = spark.createDataFrame([(*row, "x", None, 1) for row in docs], schema).repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = sorted(map(tuple, resample(table, wanted, percent=30, least_words=5).collect()), key=lambda r: r[0])
    assert got == plain_resample(docs, target, 30, 5)


def test_empty_tables_and_odd_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, None)], "doc_id long, text string")
    target = docs.select("text").limit(0)
    rows = resample(docs, target, percent=100, least_words=3).collect()
    assert sorted(r.rank for r in rows if r.rank) == [1, 2, 3] and len(rows) == 4
    assert resample(docs.limit(0), target).count() == 0
