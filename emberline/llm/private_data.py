"""Personal data in texts: fixed patterns, and identifiers found by the words before them.

E-mail, IP, card and phone numbers follow patterns of their own. Other identifiers (a customer number, a
phone number without its country) look like any number, but stand where known ones stand: after "tel:", say.
The matches of the fixed patterns are the seeds. The words before them become contexts, each trusted as far
as known identifiers follow it; identifiers that stand in trusted contexts become known in turn, and so on
until no more are found. All of it is DataFrame work in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from emberline.sinks import stored


_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DOUBLED = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)"  # digit sums of twice each digit
#: Kinds in reporting order: pattern, and which matches count, as SQL over `entity` and its `digits`. The
#: patterns start only where a match can start, and never step back, so long runs take linear time.
KINDS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", rf"entity RLIKE r'^{_BYTE}(\.{_BYTE}){{3}}$'"),
    "card": (
        r"[0-9](?:[ -]?[0-9]){15,}+",
        f"""length(digits) <= 19 AND aggregate(
                transform(regexp_extract_all(reverse(digits), '[0-9]', 0),
                          (d, i) -> if(i % 2 = 1, {_DOUBLED}[CAST(d AS int)], CAST(d AS int))),
                0, (a, d) -> a + d) % 10 = 0""",
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "length(digits) BETWEEN 8 AND 15"),
}
#: What may be an identifier, given the right words before it: five digits or more, with letters and signs.
CANDIDATE = r"(?<![\w./+-])(?=(?:[A-Za-z_./+-]*+[0-9]){5})[\w./+-]*\w"
#: A context needs so many identifiers, however many texts there are.
LEAST_USES = 5
#: Identifiers count as known if their occurrences stand in contexts with this mean trust.
TRUST = 0.5


def _matches(kind: str, pattern: str) -> F.Column:
    """All matches of a pattern in `text`, in order, each with the length and end of the text before it."""
    found = F.zip_with(
        F.split("text", pattern, -1),
        F.regexp_extract_all("text", F.lit(pattern), F.lit(0)),
        lambda gap, entity: F.struct(
            F.lit(kind).alias("kind"), entity.alias("entity"), F.length(gap).alias("gap"), F.right(gap, F.lit(80)).alias("before")
        ),
    )
    return F.when(F.col("text").rlike(pattern), F.filter(found, lambda m: m["entity"].isNotNull()))


def _contexts(text: str) -> str:
    """SQL for the last word and the last two words of a text."""
    word = rf"regexp_extract(lower({text}), r'(\S+)\s*$', 1)"
    two = rf"regexp_extract(lower({text}), r'(\S+)\s+\S+\s*$', 1)"
    return f"array({word}, if({two} = '', NULL, concat_ws(' ', {two}, {word})))"


def _spans(rows: DataFrame) -> DataFrame:
    """The places of all valid matches, and of the candidates that lie outside them."""
    within = "PARTITION BY row, kind ORDER BY place"
    valid = " ".join(f"WHEN '{kind}' THEN {check}" for kind, (_, check) in KINDS.items())
    spans = (
        rows.selectExpr("row", "posexplode(found) AS (place, m)")
        .selectExpr("row", "place", "m.*")
        .withColumn("end", F.expr(f"sum(gap + length(entity)) OVER ({within})"))
        .withColumn("start", F.expr("end - length(entity)"))
        .withColumn("digits", F.expr("regexp_replace(entity, '[^0-9]', '')"))
        .where(f"CASE kind {valid} ELSE true END")
    )
    known = "if(kind = 'context', NULL, {})"
    return (
        spans.withColumn("earlier", F.expr(f"max({known.format('end')}) OVER (PARTITION BY row ORDER BY start)"))
        .withColumn("later", F.expr(f"min({known.format('start')}) OVER (PARTITION BY row ORDER BY start DESC)"))
        .where("kind != 'context' OR (coalesce(earlier, start) <= start AND coalesce(later, end) >= end)")
        .selectExpr("row", "kind", "start", "end", "entity", f"{_contexts('before')} AS contexts")
    )


def _context_sizes(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """How often each context occurs in all texts, whatever follows it."""
    words = docs.select(F.split(F.lower("text"), r"\s+").alias("words"))
    both = "inline(transform(words, (w, i) -> struct(w AS one, concat(get(words, i - 1), ' ', w) AS two)))"
    pairs = words.selectExpr(both).selectExpr("explode(array(one, two)) AS context")
    # Spark filters before it counts if the contexts fit a broadcast, and joins the counts otherwise.
    return pairs.groupBy("context").agg(F.count("*").alias("size")).join(contexts, "context", "left_semi")


def known_identifiers(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """entity: the candidates that stand in trusted contexts.

    A context's trust is the share of its occurrences that a known identifier follows, as if
    `LEAST_USES` more had none; an identifier's is the mean over its occurrences. Those that reach
    `TRUST` are known in the next turn. What is known only grows, so the turns end.
    """
    common = (
        spans.selectExpr("explode(contexts) AS context")
        .where("context != ''")
        .groupBy("context")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= LEAST_USES)
        .select("context")
    )
    sizes = stored(_context_sizes(docs, stored(common, "contexts")), "context-sizes")
    edges = (
        spans.selectExpr("entity", "kind != 'context' AS seed", "explode(contexts) AS context")
        .join(sizes.select("context"), "context")
        .groupBy("entity", "seed", "context")
        .agg(F.count("*").alias("n"))
    )
    edges = stored(edges, "context-edges")
    totals = stored(spans.where("kind = 'context'").groupBy("entity").agg(F.count("*").alias("total")), "candidates")
    known, before, count = totals.select("entity").limit(0), -1, 0
    while count > before:
        hits = edges.join(known.withColumn("found", F.lit(True)), "entity", "left").where("seed OR found")
        trust = hits.groupBy("context").agg(F.sum("n").alias("hits")).join(sizes, "context")
        trust = trust.selectExpr("context", f"hits / (size + {LEAST_USES}) AS trust")
        scores = edges.where("NOT seed").join(trust, "context").groupBy("entity").agg(F.sum(F.expr("n * trust")).alias("s"))
        known = stored(scores.join(totals, "entity").where(f"s >= {TRUST} * total").select("entity"), "known-identifiers")
        before, count = count, known.count()
    return known


def scan_private_data(docs: DataFrame) -> DataFrame:
    """Personal data in each text.

    Reads doc_id and text. Returns per row doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the
    spans that the fixed patterns find) and spans, which also has those found by context. A span is
    kind:start:end in characters, the end excluded; spans are ordered by kind, then start, and joined by
    commas. Null and empty texts have none; rows that repeat a doc_id each get their result.
    """
    docs = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "coalesce(text, '') AS text")
    patterns = {**{kind: pattern for kind, (pattern, _) in KINDS.items()}, "context": CANDIDATE}
    none = F.expr("CAST(array() AS array<struct<kind: string, entity: string, gap: int, before: string>>)")
    found = F.concat(*[F.coalesce(_matches(kind, pattern), none) for kind, pattern in patterns.items()])
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", found.alias("found")), "private-matches")
    spans = stored(_spans(rows), "private-spans")
    known = known_identifiers(docs, spans)
    kept = spans.where("kind != 'context'").select("row", "kind", "start", "end").union(
        spans.where("kind = 'context'").join(known, "entity", "left_semi").select("row", "kind", "start", "end")
    )
    order = f"array_position(array({', '.join(map(repr, patterns))}), kind)"
    joined = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    listed = kept.groupBy("row").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS],
        F.expr(f"sort_array(collect_list(struct({order} AS o, start, end, kind)))").alias("all"),
    )
    counts = [f"coalesce(n_{kind}, 0L) AS n_{kind}" for kind in KINDS]
    base = joined.format("filter(all, s -> s.kind != 'context')")
    return rows.select("row", "doc_id").join(listed, "row", "left").selectExpr(
        "doc_id", *counts, f"sha2(coalesce({base}, ''), 256) AS base_sha256", f"coalesce({joined.format('all')}, '') AS spans"
    )
