"""Mixing, piece sampling, edited token counts and token files."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from emberline.llm import token_files
from emberline.llm.mixture import curriculum, mix_sources
from emberline.llm.piece_sampling import encode_pieces, sample_segmentations, vocabulary
from emberline.llm.range_coder import decode_ids, encode_ids
from emberline.llm.token_counts import count_after_edits, count_tokens
from emberline.llm.token_files import read_token_files, write_token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PIECES, TOKENS, RANKS = (os.path.join(FOLDER, n) for n in ("piece_bpe_32k.model", "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"))
TEXTS = [None, "", " ", "Hello  world\n\nit's ▁ fine, naïve 𝔘𝔫𝔦 <|endoftext|> x", "été  über  niño!?  \n", "ab" * 20_000,
         "the cat sat on the mat " * 300]


def documents(spark):
    rows = [(10 - i, text, "s") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", "s")], "doc_id long, text string, ids string")


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(200), rng.choice(["b", "a", None, "é"])) for i in range(400)]
    rows += [(1000, "w " * 5, "tiny"), (1001, None, "none"), (1002, "", None), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS size", "2 AS target")
    got = mix_sources(docs).selectExpr("document.source AS name", "*").collect()
    names = sorted({r.name for r in got if r.name is not None}) + [None]
    size = {n: sum(r.size for r in got if r.name == n) for n in names}
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    target, free, left = {}, set(names), sum(size.values())
    while free:
        share = left / sum(weight[n] for n in free)
        full = {n for n in free if weight[n] * share > 3 * size[n]}
        target |= {n: 3 * size[n] for n in full} if full else {n: weight[n] * share for n in free}
        left -= sum(target[n] for n in full)
        free = free - full if full else set()
    for n in names:
        assert {round(r.target, 6) for r in got if r.name == n} == {round(target[n], 6)}
        assert sum(r.taken for r in got if r.name == n) == int(target[n] + 0.5)
    assert all(r.taken <= 3 * r.size for r in got)
    firsts = [r.uses[0].position for r in got if r.uses]
    assert firsts == sorted(firsts) and 0 <= firsts[0] and firsts[-1] <= 1
    assert curriculum(docs).columns == docs.columns and curriculum(docs.limit(0)).count() == 0


def test_sampled_pieces_decode_and_follow_their_chances(spark):
    rows = encode_pieces(documents(spark), PIECES, samples=3).collect()
    assert all(r.restored for r in rows)
    for doc_id in range(4, 8):
        found = [tuple(r.pieces) for r in rows if r.doc_id == doc_id]
        assert len(set(found)) >= 3
    n = 3000
    first, weighted = {}, {}
    for found in sample_segmentations(["a cat"] * n, np.arange(n), vocabulary(PIECES), 2):
        first[tuple(found[0][0])] = first.get(tuple(found[0][0]), 0) + 1 / n
        for ids, chance, inclusion in found:
            total, _ = weighted.get(tuple(ids), (0, 0))
            weighted[tuple(ids)] = (total + np.exp(chance - inclusion) / n, np.exp(chance))
    for ids, (estimate, chance) in weighted.items():
        if chance > 0.05:
            assert estimate == pytest.approx(chance, rel=0.1)
            assert first[ids] == pytest.approx(chance, abs=0.04)


def test_chances_equal_an_enumeration_of_all_segmentations():
    known = vocabulary(PIECES)
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    weights = {model.id_to_piece(int(i)): (int(i), float(w)) for i, w in zip(known.ids, known.weights)}

    def segmentations(text):
        if not text:
            yield (), 0.0
        for size in range(1, len(text) + 1):
            if text[:size] in weights:
                piece, weight = weights[text[:size]]
                for rest, total in segmentations(text[size:]):
                    yield (piece, *rest), weight + total

    for word in ("cats", "tokens", "therein"):
        found = dict(segmentations("\u2581" + word))
        mass = np.logaddexp.reduce(list(found.values()))
        for drawn in sample_segmentations([word] * 200, np.arange(200), known, 3):
            for ids, chance, _ in drawn:
                assert chance == pytest.approx(found[tuple(ids.tolist())] - mass, abs=1e-3)


def test_long_words_have_whole_chances():
    rng = random.Random(3)
    word = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=40_000))
    drawn = next(iter(sample_segmentations([word], np.arange(1), vocabulary(PIECES), 2)))
    assert len(drawn) == 2 and all(np.isfinite([chance, inclusion]).all() for _, chance, inclusion in drawn)
    assert all(chance < -1_000 for _, chance, _ in drawn)


def test_counts_after_edits_match_a_full_encode(spark):
    rng = random.Random(8)
    rows = []
    for i in range(200):
        text = rng.choice(TEXTS[1:5]) * rng.randrange(1, 9)
        edits = [(rng.randrange(-2, 400), rng.randrange(0, 420), rng.choice(["", " ", "'s", "x y", "\n\n", None])) for _ in range(3)]
        rows.append((i, text, [*edits, None]))
    rows += [(500, None, None), (501, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,replacement:string>>")
    got = {r.doc_id: r for r in count_after_edits(count_tokens(docs, RANKS), RANKS).collect()}
    tokenizer = Tokenizer.from_file(TOKENS)
    tokenizer.encode_special_tokens = True
    for i, text, edits in rows:
        text = text or ""
        assert got[i].n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)
        for start, end, new in (e for e in edits or () if e):
            start = min(max(start, 0), len(text))
            text = text[:start] + (new or "") + text[min(max(end, start), len(text)):]
        assert (got[i].n_tokens_after, got[i].n_chars_after) == (len(tokenizer.encode(text, add_special_tokens=False).ids), len(text))


def test_range_coder_round_trips():
    rng = np.random.default_rng(0)
    for count in (0, 1, 2, 63, 64, 129, 5000, 70_001):
        for most in (1, 2, 300, 50_257, 2**20):
            ids = rng.integers(0, most, count).astype(np.uint32)
            assert np.array_equal(decode_ids(encode_ids(ids)), ids)
    repeated = np.resize(rng.integers(0, 50_000, 500), 200_000).astype(np.uint32)
    block = encode_ids(repeated)
    assert len(block) < repeated.nbytes / 8
    with pytest.raises(ValueError, match="damaged"):
        decode_ids(block[:-1] + bytes([block[-1] ^ 1]))
    with pytest.raises(ValueError, match="damaged"):
        decode_ids(block[:4] + bytes([block[4] ^ 1]) + block[5:])  # one id more or less


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch):
    write_token_files(documents(spark), TOKENS, f"{scratch}/corpus")
    rows = read_token_files(spark, f"{scratch}/corpus", checksums=True).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(TOKENS)
    docs = sorted(documents(spark).collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    start = 0
    for row, doc in zip(rows, docs, strict=True):
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_remembered_words_keep_their_ids(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_IDS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ours, library = token_files.CorpusTokenizer(path), Tokenizer.from_file(path)
    texts = ["one two three", "two  three\nfour", "", "ein Öl, zwei Öle", "one", "three two one " * 20, " two", "naïve 12 12", "two three"]
    for text in texts * 2:
        data = np.frombuffer(text.encode(), np.uint8)
        ids, places = ours.encode(data, np.array([0, len(data)]))
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert places.tolist() == [0, len(ids)]
