"""Personal data in small made-up texts, against plain regular expressions."""

from __future__ import annotations

import hashlib
import random
import re

from emberline.llm.private_data import KINDS, scan_private_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, match):
    digits = [int(d) for d in match if d.isascii() and d.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text or "") if passes(kind, m[0])]


def test_fixed_patterns_match_plain_expressions(spark):
    rng = random.Random(4)
    # Made-up numbers and addresses, whole and broken, run together at random.
    parts = ["4539 1488 0343 6467", "4539148803436467", "4539-1488-0343-6468", "+1 (212) 555-0100", "+49.30.5550100", "+", "@", ".", "-", " ",
             "1.2.3.4", "300.1.1.1", "010.0.0.255", "a.b+c@mail.example.com", "x_y%z@host", "é", "\U0001F600", "\n", "7", "_", "word "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    texts += [None, "", "a" * 900, "7" * 900, "7 " * 900, "+" * 900, "1." * 900, "a@b.c " * 900, "a." * 900 + "@b.c"]
    rows = [(i, text, "x", "y", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "a@b.c", None, None, None)], "doc_id long, text string, kind string, found string, row int")
    for row in scan_private_data(docs.repartition(6)).collect():
        want = plain_spans("a@b.c" if row.doc_id is None else texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s and not s.startswith("context")] == want
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(s.startswith(kind) for s in want) for kind in KINDS]


def test_contexts_reveal_unseen_identifiers(spark):
    # Made-up contacts: "tel:" stands before known numbers, "order" and "the" before anything.
    known = [f"the order {10_000_000 + i} of the day, tel: +1 212 555 {1000 + i}" for i in range(400)]
    hidden = ["write or tel: 0171/5550123 today", "of customer code: 99-12345-X", "order 12345678 of the 20240131"]
    chained = [f"code: {99_000_000 + i}, tel: {99_000_000 + i} or tel: {99_000_000 + i}" for i in range(30)]
    docs = spark.createDataFrame(list(enumerate([*hidden, *known, *chained])), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in scan_private_data(docs).collect()}
    assert spans[0] == "context:14:26"
    assert spans[2] == "" and spans[5].count("context") == 0
    assert all(spans[403 + i].count("context") == 3 for i in range(30))
    assert spans[1] == "context:18:28"  # "code:" became trusted by the numbers that "tel:" revealed


def test_rare_contexts_count_among_many_identifiers(spark):
    # Made-up numbers: 700,000 orders, and a few extensions that only "durchwahl:" gives away.
    orders = spark.range(700).selectExpr("id + 100 AS doc_id", "repeat('order 12345678 ', 1000) AS text")
    known = [(i, f"durchwahl: +49 30 5550{100 + i}") for i in range(1, 13)]
    docs = orders.union(spark.createDataFrame([(0, "durchwahl: 0171/5550123"), *known], "doc_id long, text string"))
    assert scan_private_data(docs).where("doc_id = 0").first().spans == "context:11:23"


def test_long_runs_take_linear_time(spark):
    texts = ["a" * 1_000_000, "7" * 1_000_000, "7 " * 500_000, "+" * 500_000, "1." * 500_000, "a." * 500_000 + "@", "a@b.c " * 5_000]
    rows = scan_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_email for r in rows} == {i: 5_000 * (i == 6) for i in range(7)}


def test_no_documents(spark):
    assert scan_private_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
