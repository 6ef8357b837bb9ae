"""Mix sources to target weights along a curriculum whose weights change during training.

Every source has a weight schedule over training time. Its integral is the source's share of
all words; inverting the cumulative demand gives each document the time at which it is due.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from emberline.sinks import stored


#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: How each weight changes from the start of training to its end, as factors; repeating likewise.
#: The first sources come early on, the third ones late.
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
#: A document is used at most this many times.
MOST_PASSES = 3
#: Documents of a source are counted up in parts, on average of at most this many.
PART_ROWS = 10_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: name, source_size, target, and its schedule's bend.

    Reads name and size. The sources share all words by weight, in order of code points with null
    last; none gives more than `MOST_PASSES` times its size, and what it can't give is shared out
    again. Ordered by how soon they run out, the sources that do are a prefix, and the words per
    weight that the others get are the largest that any prefix leaves.
    """
    weights = F.array(*map(F.lit, WEIGHTS))
    bends = F.array(*[F.lit((b - a) / (a + b)) for a, b in SCHEDULES])
    by_name = Window.orderBy(F.col("name").asc_nulls_last())
    sources = (
        sizes.groupBy("name")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(weights, F.col("place") % len(WEIGHTS)))
        .withColumn("bend", F.get(bends, F.col("place") % len(SCHEDULES)))
        .withColumn("most", MOST_PASSES * F.col("source_size"))
    )
    everything = Window.partitionBy()
    by_end = Window.orderBy(F.col("most") / F.col("weight"), "place")
    used = F.sum("most").over(by_end) - F.col("most")
    left = F.sum("weight").over(everything) - F.sum("weight").over(by_end) + F.col("weight")
    return (
        sources.withColumn("level", (F.sum("source_size").over(everything) - used) / left)
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything)))
        .select("name", "source_size", "target", "bend")
    )


def mix_sources(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """How often, and when, the mix takes each document; in order of its first use.

    Reads doc_id, source and text. Returns per row document (the columns in `keep`, or all), size (words
    between ASCII white space), source_size, target (words the mix takes from its source), taken
    (words it takes from this document, repeats counted) and uses: pass, position from 0 to 1 in
    training time, and words of each use. The use that fills a source's target may take only part
    of a document's words, so a source's taken words add up to its target, rounded. Null and empty
    texts have no words and no use. Which documents come first depends on a hash of their ids and
    texts alone, so reruns agree.

    A source is counted up in parts whose number follows the number of rows, so that no source,
    however large, is ordered in one task.
    """
    return _uses(docs, keep or ["*"]).orderBy(F.expr("get(uses, 0).position"), "turn").drop("turn")


def _uses(docs: DataFrame, keep: list[str]) -> DataFrame:
    """What `mix_sources` returns, in no order, and turn, by which equal positions are ordered."""
    size = F.expr(r"CAST(regexp_count(coalesce(text, ''), '[^\\x20\\x09-\\x0D]+') AS long)")
    name = F.col("source").cast("string")
    rows = docs.select(
        F.struct(*keep).alias("document"), name.alias("name"), size.alias("size"), F.xxhash64("doc_id", "text").alias("turn")
    )
    rows = stored(rows, "sized-documents")
    parts = rows.count() // PART_ROWS + 1
    # A key without null, so that joins and windows share one partitioning.
    rows = rows.withColumn("source_key", F.expr("coalesce('=' || name, '')")).withColumn("part", F.pmod("turn", F.lit(parts)))
    by_part = rows.groupBy("source_key", "name", "part").agg(F.sum("size").alias("size"))
    targets = source_targets(by_part).withColumn("goal", F.round("target").cast("long"))
    earlier = Window.partitionBy("source_key").orderBy("part")
    offsets = (
        by_part.withColumn("offset", F.sum("size").over(earlier) - F.col("size"))
        .select("source_key", "part", "offset")
        .join(targets.withColumn("source_key", F.expr("coalesce('=' || name, '')")).drop("name"), "source_key")
    )
    within = Window.partitionBy("source_key", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    due = rows.withColumn("before", F.sum("size").over(within) - F.col("size")).join(offsets, ["source_key", "part"])
    # Demand up to time t is (1 - bend) t + bend t^2 of the target; this is its inverse.
    uses = f"""filter(
        transform(sequence(0, {MOST_PASSES - 1}), k -> named_struct(
            'pass', k,
            'share', (offset + before + k * source_size) / goal,
            'words', greatest(0L, least(size, goal - offset - before - k * source_size)))),
        x -> x.words > 0)"""
    position = "2 * x.share / (1 - bend + sqrt((1 - bend) * (1 - bend) + 4 * bend * x.share))"
    return (
        due.withColumn("uses", F.expr(f"CASE WHEN goal > 0 THEN {uses} ELSE array() END"))
        .withColumn("uses", F.expr(f"transform(uses, x -> struct(x.pass, {position} AS position, x.words AS words))"))
        .withColumn("taken", F.expr("aggregate(uses, 0L, (a, x) -> a + x.words)"))
        .select("document", "size", "source_size", "target", "taken", "uses", "turn")
    )


def curriculum(docs: DataFrame) -> DataFrame:
    """The documents in training order: a row for each use that takes at least half of the words.

    Documents without words have no use and are left out.
    """
    return (
        _uses(docs, ["*"])
        .select("document", "size", "turn", F.explode("uses").alias("use"))
        .where("2 * use.words >= size")
        .orderBy("use.position", "turn")
        .select("document.*")
    )
