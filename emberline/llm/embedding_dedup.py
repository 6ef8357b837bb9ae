"""Near-duplicate embeddings: binary codes of rotated vectors decide which pairs to compute.

A vector is rotated at random and reduced to the signs of its coordinates. One correction factor
per vector turns products with such a code into unbiased estimates of inner products, with a known
spread. Candidate pairs share a stretch of signs of one of several rotations. Only the stored codes
travel to them; whole vectors follow for those that have a partner whose estimate could still
reach the similarity asked for, and these are computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.components import local_components
from emberline.llm.tables import map_batches
from emberline.operators.components import connected_components
from emberline.sinks import stored

#: Vectors that share a key, on average. Keys get longer as the table grows, so that this stays.
KEY_ROWS = 1_024
#: Largest share of pairs just at the similarity asked for that may have no key in common.
MISSED = 0.004
#: Pairs are skipped if their estimate is this many standard deviations too low.
CONFIDENCE = 4.0
#: Vectors that share a key are compared in blocks of this many.
BLOCK_ROWS = 4_096
_TILE = 512


def key_plan(vectors: int, cosine: float) -> tuple[int, int]:
    """How many keys each of so many vectors gets, and their length in signs.

    A pair with cosine c shares a given key of b signs with chance (1 - acos(c) / pi) ** b.
    """
    bits = min(max(round(math.log2(max(vectors, 1) / KEY_ROWS)), 6), 30)
    shared = (1 - math.acos(cosine) / math.pi) ** bits
    return (math.ceil(math.log(MISSED) / math.log1p(-shared)) if shared < 1 else 1), bits


def _rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A random rotation: three rounds of random signs and a Walsh-Hadamard transform."""
    width = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    out = np.zeros((len(vectors), width), dtype=np.float32)
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.Generator(np.random.PCG64(seed)).choice(np.array([-1, 1], np.float32), (3, width))
    for row in signs:
        out = out * row
        step = 1
        while step < width:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), width)
            step *= 2
        out /= np.float32(np.sqrt(width))
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def _keys(unit: np.ndarray, bands: int, bits: int) -> np.ndarray:
    """The sign stretches of each vector, one number for each band."""
    width = 1 << max(unit.shape[1] - 1, 1).bit_length()
    turns = -(-bands * bits // width)
    signs = np.concatenate([_rotate(unit, seed) for seed in range(1, turns + 1)], 1)[:, : bands * bits] > 0
    return signs.reshape(len(unit), bands, bits) @ (1 << np.arange(bits))


def encode(unit: np.ndarray) -> np.ndarray:
    """Each unit vector's code: four bits for each rotated coordinate, then its correction factor.

    The first of the four bits is the sign, which makes the binary code. The others are only read
    where the vector is compared with another one's binary code.
    """
    rotated = _rotate(unit, 0)
    width = rotated.shape[1]
    steps = np.clip(np.floor(rotated * np.float32(2 * math.sqrt(width))) + 8, 0, 15).astype(np.uint8)
    factors = (np.abs(rotated).sum(1) / math.sqrt(width)).astype(np.float32)
    return np.concatenate([steps[:, ::2] << 4 | steps[:, 1::2], factors[:, None].view(np.uint8)], 1)


def decode(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From codes: the rotated vectors roughly, their binary codes, and the correction factors."""
    packed = codes[:, :-4]
    steps = np.stack([packed >> 4, packed & 15], 2).reshape(len(codes), -1)
    scale = np.float32(1 / math.sqrt(steps.shape[1]))
    rough = (steps.astype(np.float32) - np.float32(7.5)) * (scale / 2)
    return rough, np.where(steps > 7, scale, -scale), np.ascontiguousarray(codes[:, -4:]).view(np.float32)[:, 0]


def _matrix(column: pa.ChunkedArray, first: int, last: int) -> np.ndarray:
    """Binary values of equal length as rows of bytes."""
    return np.frombuffer(b"".join(column[first:last].to_pylist()), np.uint8).reshape(last - first, -1)


def _regions(table: pa.Table) -> Iterator[tuple[int, int, int]]:
    """Rows with a common key in a table sorted by region and side: first row, first of the second side, end."""
    region, side = table["region"].to_numpy(), table["side"].to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], region[1:] != region[:-1], [True]]))
    for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
        middle = first + int(np.searchsorted(side[first:last], 2))
        if not side[first] or first < middle < last:  # else one of two blocks is empty
            yield first, middle, last


def _tiles(first: int, middle: int, last: int) -> Iterator[tuple[slice, slice]]:
    """Pairs of row ranges, counted from `first`, that cover each pair of a region once.

    Only a region of two blocks has a second side; there, rows of different sides are compared.
    """
    crossed = first < middle < last
    for a in range(0, (middle if crossed else last) - first, _TILE):
        for b in range(middle - first if crossed else a, last - first, _TILE):
            yield slice(a, min(a + _TILE, (middle if crossed else last) - first)), slice(b, min(b + _TILE, last - first))


def _likely(table: pa.Table, cosine: float) -> pa.Table:
    """The places where a vector has a partner whose estimated cosine may be high enough."""
    table = table.sort_by([("region", "ascending"), ("side", "ascending")])
    found = np.zeros(len(table), dtype=bool)
    for first, middle, last in _regions(table):
        rough, signs, factors = decode(_matrix(table["code"], first, last))
        spread = np.sqrt((1 - np.minimum(factors, 1) ** 2) / (signs.shape[1] - 1)) * math.sqrt(1 - cosine**2)
        least = factors * np.float32(cosine) - np.float32(CONFIDENCE) * spread
        for a, b in _tiles(first, middle, last):
            near = rough[a] @ signs[b].T >= least[b]
            if a == b:
                np.fill_diagonal(near, False)
            found[first:last][a] |= near.any(1)
            found[first:last][b] |= near.any(0)
    return table.filter(pa.array(found)).select(["vec_id", "band", "region", "side", "bucket"])


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """Per vector of one bucket: the copies it links with, and a vector that the links connect it to.

    A pair that shares several keys counts for the first of them only.
    """
    table = table.sort_by([("region", "ascending"), ("side", "ascending"), ("vec_id", "ascending")])
    ids, band, copies = (table[c].to_numpy() for c in ("vec_id", "band", "copies"))
    links, left, right = np.zeros(len(ids), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, middle, last in _regions(table):
        exact = _unit(_matrix(table["vector"], first, last).view(np.float32))
        keys = _matrix(table["keys"], first, last).view(np.int32)
        for a, b in _tiles(first, middle, last):
            i, j = np.nonzero(exact[a] @ exact[b].T >= cosine - 1e-9)
            i, j = i + a.start, j + b.start
            i, j = (x[(i < j) & ((keys[i] == keys[j]).argmax(1) == band[first])] for x in (i, j))
            near = np.einsum("ij,ij->i", exact[i], exact[j]) >= cosine
            i, j = i[near] + first, j[near] + first
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            nodes, places = np.unique(np.concatenate([i, j]), return_inverse=True)
            left.append(nodes)
            right.append(nodes[local_components(len(nodes), places[: len(i)], places[len(i) :])])
    label = local_components(len(ids), np.concatenate(left), np.concatenate(right))
    found = np.flatnonzero(links)
    return pa.table({"vec_id": ids[found], "n_links": links[found], "other": ids[label[found]]})


def _checked(vectors: DataFrame) -> DataFrame:
    """vec_id, and for usable vectors also vector (its bytes as 32-bit floats)."""

    def work(batch: pa.RecordBatch) -> dict:
        column = batch.column(1)
        offsets = np.concatenate([[0], np.cumsum(np.asarray(column.value_lengths().fill_null(0)))])
        values = np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float32)
        bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])[offsets]
        filled = np.concatenate([[0], np.cumsum(values != 0)])[offsets]
        usable = (np.diff(bad) == 0) & (np.diff(filled) > 0)
        blobs = [values[a:b].tobytes() if ok else None for a, b, ok in zip(offsets[:-1], offsets[1:], usable)]
        return {"vec_id": batch.column(0), "vector": pa.array(blobs, pa.binary())}

    rows = vectors.selectExpr("CAST(vec_id AS long) AS vec_id", "CAST(embedding AS array<float>) AS embedding")
    return map_batches(rows, work, "vec_id long, vector binary")


def _coded(distinct: DataFrame, bands: int, bits: int) -> DataFrame:
    """The distinct vectors with their codes, and their keys as 32-bit numbers."""

    def work(batch: pa.RecordBatch) -> dict:
        blobs = batch["vector"].to_pylist()
        lengths = np.array([len(x) for x in blobs])
        codes, keys = [None] * len(blobs), [None] * len(blobs)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            unit = _unit(np.frombuffer(b"".join(blobs[i] for i in rows), np.float32).reshape(len(rows), -1))
            for row, code, key in zip(rows, encode(unit), _keys(unit, bands, bits).astype(np.int32)):
                codes[row], keys[row] = code.tobytes(), key.tobytes()
        names = ("digest", "vec_id", "copies", "vector")
        return {name: batch[name] for name in names} | {"code": pa.array(codes, pa.binary()), "keys": pa.array(keys, pa.binary())}

    schema = "digest binary, vec_id long, copies long, vector binary, code binary, keys binary"
    return map_batches(distinct.select("digest", "vec_id", "copies", "vector"), work, schema)


def link_embeddings(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Group embeddings by cosine similarity.

    Reads vec_id and embedding (32-bit floats; similarity is computed in double precision). Returns
    per row vec_id, n_links (other vectors with at least this cosine that were found), component_id
    (the smallest vec_id reachable by links, itself included) and kept (vec_id is component_id).
    Vectors that are null, empty or zero, or that hold null or non-finite components, link with
    nothing; nor do vectors of different lengths. Rows without vec_id have no links and are kept.
    A vec_id should be unique; a repeated row counts as a copy of itself.

    Equal vectors are compared as one and counted as often as they occur. Vectors that share a key
    are split into blocks that are compared in pairs, so no task holds more than two blocks of them.
    """
    checked = stored(
        _checked(vectors).selectExpr("vec_id", "vector", "if(vec_id IS NULL, NULL, unhex(sha2(vector, 256))) AS digest"),
        "vectors",
    )
    distinct = checked.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    bands, bits = key_plan(checked.count(), cosine)
    distinct = stored(_coded(distinct, bands, bits), "vector-codes")
    slots = distinct.withColumn("band", F.explode(F.expr(f"sequence(0, {bands - 1})"))).selectExpr(
        "vec_id", "code", "band", "xxhash64(length(vector), band, substring(keys, 4 * band + 1, 4)) AS slot"
    )
    shared = slots.groupBy("slot").agg(F.count("*").alias("n")).where("n > 1")
    buckets = distinct.count() * bands // (4 * BLOCK_ROWS) + 1
    placed = (
        slots.join(shared, "slot")
        .withColumn("blocks", F.expr(f"CAST(ceil(n / {BLOCK_ROWS}) AS int)"))
        .withColumn("block", F.expr("CAST(pmod(xxhash64(vec_id), blocks) AS int)"))
        .withColumn("o", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumn("region", F.expr("if(blocks = 1, slot, xxhash64(slot, least(o, block), greatest(o, block)))"))
        .withColumn("bucket", F.expr(f"if(blocks = 1, pmod(slot, {buckets}), region)"))
        .selectExpr("vec_id", "code", "band", "region", "CASE WHEN o = block THEN 0 WHEN block < o THEN 1 ELSE 2 END AS side", "bucket")
    )
    likely = placed.groupBy("bucket").applyInArrow(
        lambda t: _likely(t, cosine), "vec_id long, band int, region long, side int, bucket long"
    )
    chosen = stored(likely, "likely-vectors").join(distinct.select("vec_id", "copies", "vector", "keys"), "vec_id")
    found = chosen.groupBy("bucket").applyInArrow(lambda t: _compare(t, cosine), "vec_id long, n_links long, other long")
    found = stored(found, "vector-links")
    components = connected_components(found.selectExpr("vec_id AS a", "other AS b"))
    linked = found.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    linked = linked.join(components, F.col("vec_id") == F.col("node"), "left").select("vec_id", "others", "component")
    groups = distinct.select("digest", "vec_id", "copies").join(linked, "vec_id", "left").selectExpr(
        "digest", "copies - 1 + coalesce(others, 0) AS n_links", "coalesce(component, vec_id) AS component_id"
    )
    grouped = checked.where("digest IS NOT NULL").select("vec_id", "digest").join(groups, "digest")
    alone = checked.where("digest IS NULL").selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id")
    return grouped.select("vec_id", "n_links", "component_id").union(alone).selectExpr(
        "vec_id", "n_links", "component_id", "vec_id IS NULL OR vec_id = component_id AS kept"
    )
