"""Near-duplicate texts and embeddings against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from emberline.llm import embedding_dedup, minhash_dedup
from emberline.llm.embedding_dedup import link_embeddings
from emberline.llm.minhash_dedup import link_near_duplicates, remove_near_duplicates
from emberline.operators.components import connected_components


def components(nodes, links):
    """Smallest node reachable from each node, by plain search."""
    near = {n: [] for n in nodes}
    for a, b in links:
        near[a].append(b)
        near[b].append(a)
    found = {}
    for start in sorted(nodes):
        stack = [start] if start not in found else []
        while stack:
            n = stack.pop()
            if n not in found:
                found[n] = start
                stack += near[n]
    return found


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (300, 200), (200, 300)]
    rng.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == components({n for link in links for n in link}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block", [2048, 16])
def test_similar_texts_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(minhash_dedup, "BLOCK_ROWS", block)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(5000)]
    texts = [None, "", " \n", "one", "one", "One two"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randrange(20, 150))
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    base = rng.choices(words, k=200)  # a large group of near copies
    for _ in range(60):
        texts.append(" ".join(w if rng.random() > 0.01 else rng.choice(words) for w in base).upper())
    sets = []
    for text in texts:
        found = (text or "").lower().split()
        sets.append({tuple(found[i:i + 3]) for i in range(max(len(found) - 2, min(len(found), 1)))})
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    want = components(range(len(texts)), links)
    docs = spark.createDataFrame([(i, t, "k", i) for i, t in enumerate(texts)], "doc_id long, text string, kept string, node long")
    got = {r.doc_id: r for r in link_near_duplicates(docs, 85, 3).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(got[i].n_shingles == len(s) for i, s in enumerate(sets))


def test_one_text_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text, "a"), (2, text + " more", "b"), (3, "other text", "c"), (3, "other text", "c"), (4, None, "d"), (None, text, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone string")
    left = remove_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.gone for r in left.collect()) == ["a", "c", "d", "e"]
    assert remove_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2048, 16])
def test_similar_embeddings_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 48))
    vectors = [*base, *(base[:100] + rng.normal(size=(100, 48)) * 0.2), *(base[:1] + rng.normal(size=(60, 48)) * 0.05), *base[:10]]
    vectors = np.array(vectors, np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [1.0] * 5]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in link_embeddings(table).collect()}
    assert len(got) == len(rows) and all(got[1000 + i].kept and not got[1000 + i].n_links for i in range(len(odd)))
    links = np.array([got[i].n_links for i in range(len(vectors))])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.9 * near.sum()
    want = components(range(len(vectors)), [*zip(*np.nonzero(near))])
    assert np.mean([got[i].component_id == want[i] for i in want]) > 0.95
    assert link_embeddings(table.limit(0)).count() == 0


def test_pairs_just_above_the_cosine_are_found(spark):
    rng = np.random.default_rng(6)
    pairs = 2000
    first, other = rng.normal(size=(2, pairs, 64))
    first /= np.linalg.norm(first, axis=1)[:, None]
    other -= (other * first).sum(1)[:, None] * first
    other /= np.linalg.norm(other, axis=1)[:, None]
    cosine = rng.uniform(0.9001, 0.92, pairs)[:, None]
    second = cosine * first + np.sqrt(1 - cosine**2) * other
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([first, second]))]
    got = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = got.where(f"vec_id >= {pairs} AND component_id = vec_id - {pairs}").count()
    assert found >= 0.99 * pairs, found


def test_codes_estimate_products_without_bias():
    rng = np.random.default_rng(8)
    a, b = rng.normal(size=(2, 20_000, 64))
    b = a + b * 0.6
    a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in (a, b))
    rough, _, _ = embedding_dedup.decode(embedding_dedup.encode(a))
    _, signs, factors = embedding_dedup.decode(embedding_dedup.encode(b))
    errors = (rough * signs).sum(1) / factors - (a * b).sum(1)
    assert abs(errors.mean()) < 0.005 and errors.std() < 0.08


@pytest.mark.parametrize("neighbours, partitions", [(0, "5"), (2, "1")])
def test_texts_of_a_crowded_region_match_brute_force(spark, monkeypatch, neighbours, partitions):
    monkeypatch.setattr(minhash_dedup, "NEIGHBOURS", neighbours)  # with 0, rare shingles must find all pairs
    rng = random.Random(8)
    words = [f"w{i}" for i in range(100_000)]
    form = rng.choices(words, k=120)  # what all texts have in common: half of their shingles
    own = [rng.choices(words, k=60) for _ in range(300)]
    texts = [" ".join(form + part) for part in own]
    for part in own:  # as different as near duplicates can be: 161 of 191 shingles are shared
        texts.append(" ".join(form + [rng.choice(words) if i in (10, 25, 40) else w for i, w in enumerate(part)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.doc_id: r.component_id for r in link_near_duplicates(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == {i: i % 300 for i in range(600)}
