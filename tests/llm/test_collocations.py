"""Phrases of small made-up texts, against a plain count."""

from __future__ import annotations

import collections
import random
import re

import pytest

from emberline.llm.collocations import mine_phrases


def plain_phrases(rows, least, top):
    counts = collections.defaultdict(collections.Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        n = sum(c for phrase, c in found.items() if len(phrase) == 1)
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, b in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * b >= 80 * found[p[i:j]]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                cuts = [(2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(result)


@pytest.mark.parametrize("ranks", [1 << 20, 25, 0])
def test_phrases_match_a_plain_count(spark, ranks):
    rng = random.Random(8)
    words = ["The", "cat", "sat", "on", "mat", "été", "É", "|", "x", "new york", "in new york city", *[f"w{i}" for i in range(60)]]
    weights = [30, 20, 15, 12, 10, 8, 6, 5, 4, 12, 8] + [1] * 60
    texts = ["".join(w + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n", " ! "]) for w in rng.choices(words, weights, k=rng.randrange(300)))
             for _ in range(150)]
    rows = [(rng.choice(["en", "en", "de", None, "und"]), text) for text in texts]
    rows += [("en", None), ("fr", ""), (None, " .,"), ("de", "same words again " * 40_000), ("sv", "z" * 100_000)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, n int").repartition(5)
    got = mine_phrases(docs, least=10, top=40, ranks=ranks).collect()
    assert sorted(map(tuple, got)) == plain_phrases(rows, 10, 40)


def test_no_documents(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
