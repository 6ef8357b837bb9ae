"""Near-duplicate texts by word shingles, found with an LSH forest and confirmed exactly.

Texts with equal shingle sets are one text from the start. The others get a MinHash signature,
which is sorted in several orders. Neighbours with a long common prefix are candidates; in dense
regions neighbours share longer prefixes, so the depth adapts to the region. Regions too crowded to
compare each text with all others go by their rarest shingles instead: similar texts share one of
these. Candidates whose signatures agree well enough are gathered in groups, and only within a group
whole shingle sets are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.components import local_components
from emberline.llm.tables import map_batches
from emberline.llm.text_arrays import NOT_SPACE, mix, shingle_sets, text_slices, word_bounds, word_hashes
from emberline.operators.components import connected_components
from emberline.sinks import stored

#: Sorted orders, and the number of minima that each of them sorts by.
TREES, LEVELS = 12, 8
#: Neighbours are candidates if this many leading minima agree.
LEAST_PREFIX = 4
#: Each text is compared with this many of the next ones in an order; texts with more such
#: neighbours are also compared by their rarest shingles.
NEIGHBOURS = 48
#: Share of agreeing minima that makes candidates a group, this much below the similarity asked for.
MARGIN = 0.2
#: Larger groups are compared in pairs of blocks of this many texts.
BLOCK_ROWS = 2_048
#: Shingles of crowded regions are counted in this many bins, to tell rare ones from common ones.
BINS = 1 << 22

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**32, TREES * LEVELS, dtype=np.uint32) | np.uint32(1)


def _signatures(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Big-endian minima, one row per set; empty sets get those of another one."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    starts = np.minimum(places[:-1], max(len(values) - 1, 0))
    minima = np.empty((len(places) - 1, len(_FACTORS)), dtype=">u4")
    for i, factor in enumerate(_FACTORS):
        minima[:, i] = np.minimum.reduceat(short * factor, starts) if len(short) else 0
    return minima


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, mark (equal for equal sets) and signature of each document."""

    def work(batch: pa.RecordBatch) -> dict:
        sizes, marks, signatures = [], [], []
        for _, data, offsets in text_slices(batch.column(1)):
            starts, ends, places = word_bounds(data, offsets, NOT_SPACE)
            values, places = shingle_sets(word_hashes(data, starts, ends), places, width)
            sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(np.stack([values, mix(values)], 1), 0, np.uint64)])
            sizes.append(np.diff(places))
            marks += [row.tobytes() for row in sums[places[1:]] - sums[places[:-1]]]
            signatures += [row.tobytes() for row in _signatures(values, places)]
        return {
            "doc_id": batch.column(0),
            "n_shingles": np.concatenate(sizes),
            "mark": pa.array(marks, pa.binary()),
            "signature": pa.array(signatures, pa.binary()),
        }

    rows = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    return map_batches(rows, work, "doc_id long, n_shingles long, mark binary, signature binary")


def _alike(region: np.ndarray, minima: np.ndarray, reach: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one region, at most `reach` apart, of whose minima a share of `least` agrees."""
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    rows = np.arange(len(region))
    for step in range(1, reach + 1):
        rows = rows[rows + step < len(region)]
        rows = rows[region[rows] == region[rows + step]]
        if not len(rows):
            break
        found = rows[(minima[rows] == minima[rows + step]).mean(1) >= least]
        left.append(found)
        right.append(found + step)
    return np.concatenate(left), np.concatenate(right)


def _bytes(column: pa.ChunkedArray | pa.Array, kind: str = "u1") -> np.ndarray:
    """Binary values of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1)


def _candidate_links(texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect texts whose signatures look similar enough; reads doc_id, short, signature.

    A task sees a stretch of one sorted order. Among its rows it emits links that keep connected
    what its comparisons connect, at most one per row. A row without b says that not all of a's
    neighbours were compared with it: there are too many, or another task may hold some.
    """
    key_bytes = 4 * LEVELS
    keys = F.array(*[F.expr(f"substring(signature, {1 + t * key_bytes}, {key_bytes})") for t in range(TREES)])
    orders = texts.select("doc_id", "short", F.posexplode(keys).alias("tree", "key"))
    parts = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    orders = orders.repartitionByRange(parts, "tree", "key", "doc_id").sortWithinPartitions("tree", "key", "doc_id")

    def run(batches):
        last = None
        for batch in batches:
            at_edge = last is None
            if last is not None:  # neighbours may lie in two batches
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            n = batch.num_rows
            if not n:
                continue
            last = batch.slice(max(n - NEIGHBOURS, 0))
            ids = batch.column("doc_id").to_numpy()
            tree = batch.column("tree").to_numpy()
            key = _bytes(batch.column("key"), ">u4")
            same = (key[1:, :LEAST_PREFIX] == key[:-1, :LEAST_PREFIX]).all(1) & (tree[1:] == tree[:-1])
            region = np.concatenate([[0], np.cumsum(~same)])
            left, right = _alike(region, _bytes(batch.column("short")), NEIGHBOURS, similarity - MARGIN)
            label = local_components(n, left, right)
            linked = np.flatnonzero(label != np.arange(n))
            yield pa.RecordBatch.from_pydict({"a": ids[linked], "b": ids[label[linked]]})
            open_regions = np.bincount(region) > NEIGHBOURS
            open_regions[0] |= at_edge
            crowded = ids[open_regions[region]]
            yield pa.RecordBatch.from_pydict({"a": crowded, "b": pa.nulls(len(crowded), pa.int64())})
            ending = ids[region == region[-1]]
        if last is not None:
            yield pa.RecordBatch.from_pydict({"a": ending, "b": pa.nulls(len(ending), pa.int64())})

    return orders.mapInArrow(run, "a long, b long")


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, as many as it takes for similar sets to have one in common.

    Reads doc_id, group and shingles; returns shingle, doc_id and group. A set of n shingles shares
    at least `percent` percent of them with a similar one, so not all of its first n - that + 1 are
    missing there, in any order that is the same for all sets. The order goes by counts in a fixed
    number of bins, which only serve to put common shingles last. Shingles alone in their bin are left out.
    """

    def count(batches):
        totals = np.zeros(BINS, dtype=np.int64)
        for batch in batches:
            for blob in batch.column("shingles").to_pylist():
                np.add.at(totals, np.frombuffer(blob, np.uint64) % np.uint64(BINS), 1)
        used = np.flatnonzero(totals)
        for first in range(0, len(used), 1 << 16):
            some = used[first : first + (1 << 16)]
            yield pa.RecordBatch.from_pydict({"bin": some, "n": totals[some]})

    counts = sets.select("shingles").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))
    repeated = counts.where("n > 1").selectExpr("CAST(bin AS int) AS bin", f"CAST(least(n, {2**31 - 1}) AS int) AS n").toArrow()
    often = np.ones(BINS, dtype=np.int32)
    often[repeated["bin"].to_numpy()] = repeated["n"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(often)

    def pick(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "group", "shingles")))
            for doc_id, group, blob in rows:
                own = np.frombuffer(blob, np.uint64)
                counts = shared.value[own % np.uint64(BINS)]
                first = np.lexsort((own, counts))[: len(own) - (percent * len(own) + 99) // 100 + 1]
                first = first[counts[first] > 1]
                if len(first):
                    yield pa.RecordBatch.from_pydict(
                        {"shingle": own[first].view(np.int64), "doc_id": np.full(len(first), doc_id), "group": np.full(len(first), group)}
                    )

    return sets.select("doc_id", "group", "shingles").mapInArrow(pick, "shingle long, doc_id long, group long")


def _crowded_links(sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between groups of texts that share a rare shingle and whose signatures look similar.

    Reads doc_id, group and shingles of the texts in crowded regions. A shingle that is in very many
    of them links them all without a look at the signatures.
    """
    rare = stored(_rare_shingles(sets, percent), "rare-shingles")
    across = rare.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"))
    found = stored(rare.join(across.where("low != high").drop("high"), "shingle"), "shared-rare-shingles")
    buckets = found.count() // (8 * BLOCK_ROWS) + 1
    lists = found.where(F.col("n") <= BLOCK_ROWS).join(texts.select("doc_id", "short"), "doc_id")

    def work(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("shingle", "ascending"), ("doc_id", "ascending")])
        group = table["group"].to_numpy()
        left, right = _alike(table["shingle"].to_numpy(), _bytes(table["short"]), len(table), percent / 100 - MARGIN)
        links = np.unique(np.stack([group[left], group[right]], 1)[group[left] != group[right]], axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    compared = lists.withColumn("bucket", F.expr(f"pmod(xxhash64(shingle), {buckets})")).groupBy("bucket").applyInArrow(work, "a long, b long")
    return compared.union(found.where(F.col("n") > BLOCK_ROWS).selectExpr("group", "low"))


def _linked(codes: np.ndarray, bounds: np.ndarray, label: np.ndarray, percent: int) -> np.ndarray:
    """Join the components in `label` that a pair of similar sets connects.

    Compares one set with all others at a time, and always one from outside the largest component
    so far: pairs inside it can't connect anything new. So a group of near copies takes few turns.
    """
    sizes = np.diff(bounds)
    waiting = np.ones(len(sizes), dtype=bool)
    present = np.zeros(codes.max() + 1, dtype=bool)
    while True:
        largest = np.bincount(label).argmax()
        rest = np.flatnonzero(waiting & (label != largest))
        if not len(rest):
            return label
        pivot = rest[0]
        waiting[pivot] = False
        own = codes[bounds[pivot] : bounds[pivot + 1]]
        present[own] = True
        shared = np.add.reduceat(present[codes], bounds[:-1], dtype=np.int64)
        present[own] = False
        found = np.unique(label[100 * shared >= percent * (sizes + sizes[pivot] - shared)])
        if len(found) > 1:
            label[np.isin(label, found)] = found[0]


def _confirmed_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between texts of a group, such that exactly the similar ones are connected.

    Reads bucket, group, joined (the component known so far), doc_id and shingles. Each bucket is
    one task's work and holds whole groups or a pair of blocks of a large one.
    """

    def work(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("group", "ascending"), ("doc_id", "ascending")])
        ids, joined, group = (table[c].to_numpy() for c in ("doc_id", "joined", "group"))
        blobs = table["shingles"].to_pylist()
        edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
        left, right = [], []
        for first, last in zip(edges[:-1], edges[1:]):
            values = np.frombuffer(b"".join(blobs[first:last]), dtype=np.uint64)
            bounds = np.concatenate([[0], np.cumsum([len(b) // 8 for b in blobs[first:last]])])
            codes = np.unique(values, return_inverse=True)[1]
            known = np.unique(joined[first:last], return_inverse=True)[1]
            label = _linked(codes, bounds, known, percent)
            lowest = np.full(label.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(lowest, label, ids[first:last])
            left.append(ids[first:last])
            right.append(lowest[label])
        a, b = np.concatenate(left), np.concatenate(right)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return sets.groupBy("bucket").applyInArrow(work, "a long, b long")


def _shingles(docs: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """The rows of `chosen` with the whole shingle sets of their documents."""
    rows = chosen.join(docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").dropDuplicates(["doc_id"]), "doc_id")
    names = [c for c in rows.columns if c != "text"]

    def run(batches):
        for batch in batches:
            blobs = []
            for _, data, offsets in text_slices(batch.column("text")):
                starts, ends, places = word_bounds(data, offsets, NOT_SPACE)
                values, places = shingle_sets(word_hashes(data, starts, ends), places, width)
                blobs += [values[a:b].tobytes() for a, b in zip(places[:-1], places[1:])]
            yield pa.RecordBatch.from_pydict({**{n: batch.column(n) for n in names}, "shingles": pa.array(blobs, pa.binary())})

    schema = ", ".join(f"`{n}` {t}" for n, t in rows.dtypes if n != "text")
    return rows.mapInArrow(run, f"{schema}, shingles binary")


def link_near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Group documents whose sets of word shingles are similar.

    Reads doc_id and text. Words lie between ASCII white space, without regard to ASCII case; a
    text with fewer than `width` words has its whole sequence as its one shingle. Two documents
    are linked if they share at least `percent` percent of the shingles they have together.
    Returns per row doc_id, n_shingles (distinct), component_id (the smallest doc_id reachable by
    links, itself included) and kept (doc_id is component_id). Null, empty and blank texts have no
    shingles and no links. A row without doc_id has no component and is kept. Rows that repeat a
    doc_id get the same answer if their texts are equal.
    """
    sketches = stored(_sketches(docs, width), "text-sketches")
    texts = (
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("mark", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
        # The last byte of every minimum, enough to estimate how many agree.
        .withColumn("short", F.expr("unhex(regexp_replace(hex(signature), '.{6}(..)', '$1'))"))
    )
    texts = stored(texts, "distinct-texts")
    links = stored(_candidate_links(texts, percent / 100), "forest-links")
    groups = connected_components(links)
    crowded = links.where("b IS NULL").selectExpr("a AS node").distinct().join(groups, "node", "left")
    crowded = crowded.selectExpr("node AS doc_id", "coalesce(component, node) AS group")
    crowded = stored(_shingles(docs, crowded, width), "crowded-shingles")
    more = _crowded_links(crowded, texts, percent)
    groups = connected_components(more.union(groups)).selectExpr("node AS doc_id", "component AS group")
    sizes = groups.groupBy("group").agg(F.count("*").alias("n"))
    buckets = groups.count() // BLOCK_ROWS + 1
    blocks = f"CAST(ceil(n / {BLOCK_ROWS}) AS int)"
    chosen = groups.join(sizes, "group").selectExpr(
        "doc_id", "group", f"{blocks} AS blocks", f"CAST(pmod(xxhash64(doc_id), {blocks}) AS int) AS block"
    )
    sets = stored(_shingles(docs, chosen, width), "candidate-shingles")
    alone = f"if(blocks = 1, concat('', pmod(xxhash64(group), {buckets})), concat(group, '/', block))"
    links = _confirmed_links(sets.selectExpr(f"{alone} AS bucket", "group", "doc_id AS joined", "doc_id", "shingles"), percent)
    components = connected_components(links)
    large = sets.where("blocks > 1")
    if not large.isEmpty():
        # What blocks of a large group have in common: only blocks that aren't yet one component.
        large = large.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        large = large.withColumn("joined", F.coalesce("component", "doc_id"))
        split = large.groupBy("group").agg(F.min("joined").alias("x"), F.max("joined").alias("y")).where("x != y")
        pairs = "transform(sequence(0, blocks - 1), o -> concat(group, '/', least(o, block), '/', greatest(o, block)))"
        across = large.join(split.select("group"), "group").selectExpr(
            f"explode(filter({pairs}, p -> p != concat(group, '/', block, '/', block))) AS bucket",
            "group", "joined", "doc_id", "shingles",
        )
        more = _confirmed_links(across, percent)
        components = connected_components(more.union(components.select("node", "component")))
    leaders = texts.select("mark", "n_shingles", F.col("doc_id").alias("node")).join(components, "node", "left")
    leaders = leaders.selectExpr("mark", "n_shingles", "coalesce(component, node) AS component_id")
    return (
        sketches.drop("signature")
        .join(leaders, ["mark", "n_shingles"], "left")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "if(doc_id IS NULL, NULL, coalesce(component_id, doc_id)) AS component_id",
            "doc_id IS NULL OR doc_id = coalesce(component_id, doc_id) AS kept",
        )
    )


def remove_near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """One document of each group of near duplicates, with all columns.

    The smallest doc_id stays. Of rows that repeat a doc_id one stays; rows without doc_id all stay.
    """
    names = docs.columns
    gone = link_near_duplicates(docs, percent, width).where("NOT kept").select(F.col("doc_id").alias("gone")).distinct()
    rows = docs.select(F.col("doc_id").cast("long").alias("key"), F.struct(*names).alias("row"))
    kept = rows.where("key IS NOT NULL").join(gone, F.col("key") == F.col("gone"), "left_anti")
    return kept.dropDuplicates(["key"]).union(rows.where("key IS NULL")).select("row.*")
