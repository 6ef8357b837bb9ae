"""Quality rules whose cutoffs come with a guarantee on how many good texts they reject.

Each rule rejects a text when a measure of it reaches a cutoff. The cutoffs are chosen per language,
or group of small languages, from labelled texts: the strictest ones for which an exact binomial test
shows that all rules together reject at most `RISK` of the good texts. All of it is DataFrame work in
the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from emberline.sinks import stored


#: Of the good texts of a language, or of a group of small ones, all rules together may reject at most this share,
RISK = 0.01
#: and the chance that any of them exceeds it is at most this.
ERROR_LEVEL = 0.05
#: Rules: name, and measure as SQL over the columns of `text_measures`. All lie between 0 and 1.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "exclamations": "n_exclamations / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}
#: Cutoffs that each rule can take: 0, 1/40, ..., 1; the last one rejects nothing.
CUTOFFS = 40

#: Bits of a packed window key that hold its position.
_PLACE_BITS = 30
_WORD = r"[^\\x20\\x09-\\x0D]+"
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclamations", "n_capitals")


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang and counts for each document.

    n_words (between ASCII white space), word_chars (characters in them), n_symbols (of
    ``#*$%&|<>``), n_lines and n_dup_lines (lines with a word, and those equal to an earlier line),
    n_repeat_words (words covered by 3-word windows that the text has twice or more),
    n_exclamations and n_capitals (A to Z). A null text counts as empty.

    Repeated windows are found by sorting, so the cost stays near a text's length however often it
    repeats itself: first part of each window's hash, packed with its position into one number, then
    the whole hashes of those windows whose parts are equal.
    """
    texts = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(lang AS string) AS lang", "coalesce(text, '') AS text")
    split = texts.selectExpr(
        "doc_id",
        "lang",
        f"regexp_extract_all(text, '{_WORD}', 0) AS words",
        r"filter(split(text, '\n'), x -> x RLIKE '[^\\x20\\x09-\\x0D]') AS lines",
        "CAST(regexp_count(text, '[#*$%&|<>]') AS long) AS n_symbols",
        "CAST(regexp_count(text, '!') AS long) AS n_exclamations",
        "CAST(regexp_count(text, '[A-Z]') AS long) AS n_capitals",
    )
    counted = split.selectExpr(
        "doc_id",
        "lang",
        "n_symbols",
        "n_exclamations",
        "n_capitals",
        "CAST(size(words) AS long) AS n_words",
        "CAST(length(array_join(words, '')) AS long) AS word_chars",
        "CAST(size(lines) AS long) AS n_lines",
        "CAST(size(lines) - size(array_distinct(lines)) AS long) AS n_dup_lines",
        "words",
        f"""sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
                (w, i) -> shiftleft(xxhash64(w, words[i + 1], words[i + 2]), {_PLACE_BITS}) | i)) AS keys""",
    )
    likely = counted.withColumn(
        "likely",
        F.expr(
            f"""filter(
                    transform(keys, (k, j) ->
                        if(shiftright(k ^ get(keys, j - 1), {_PLACE_BITS}) <=> 0L
                               OR shiftright(k ^ get(keys, j + 1), {_PLACE_BITS}) <=> 0L,
                           CAST(k & {(1 << _PLACE_BITS) - 1}L AS int), NULL)),
                    i -> i IS NOT NULL)"""
        ),
    )
    windows = "sort_array(transform(likely, i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS h, i AS i)))"
    repeated = likely.withColumn("windows", F.expr(windows)).withColumn(
        "places",
        F.expr(
            """sort_array(filter(
                   transform(windows, (w, j) ->
                       if(w.h <=> get(windows, j - 1).h OR w.h <=> get(windows, j + 1).h, w.i, NULL)),
                   i -> i IS NOT NULL))"""
        ),
    )
    return repeated.withColumn(
        "n_repeat_words",
        F.expr(
            """CAST(aggregate(places, struct(0 AS total, -3 AS last),
                   (a, i) -> struct(a.total + least(3, i - a.last) AS total, i AS last)).total AS long)"""
        ),
    ).select("doc_id", "lang", *_MEASURES)


def _chance_of_fewer(rejected: str, texts: str, share: float) -> str:
    """SQL for the chance that at most `rejected` of `texts` are hit if `share` of them are on average.

    Sums the binomial terms in order, on a logarithmic scale, where they can't underflow.
    """
    odds = f"ln({share} / (1 - {share}))"
    return f"""exp(aggregate(
        CASE WHEN {rejected} > 0 THEN sequence(1L, {rejected}) ELSE array() END,
        struct({texts} * ln(1 - {share}) AS term, {texts} * ln(1 - {share}) AS total),
        (a, i) -> struct(
            a.term + ln(({texts} - i + 1) / i) + {odds} AS term,
            greatest(a.total, a.term + ln(({texts} - i + 1) / i) + {odds})
                + ln(1 + exp(-abs(a.total - a.term - ln(({texts} - i + 1) / i) - {odds}))) AS total)).total)"""


def controlled_cutoffs(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """Per language (lang, null included) and rule: the strictest cutoff with a controlled risk.

    `labels` has doc_id and quality (1: good). Languages are judged one by one; those with too few
    good texts form one group, which the next larger languages join until it has enough. Where all
    texts together are too few for any proof, no rule has a row.

    The cutoffs of a group's rules are tightened together, and all texts that any rule rejects
    count. They pass if, were they to reject more than `RISK`, so few rejected texts among the good
    ones would have a chance of at most `ERROR_LEVEL`, divided by the number of languages. Which
    rule is tightened next depends on the good texts of the other groups only (the cutoff that
    rejects fewest of them, the looser one of equals), so testing until one fails needs no further
    correction.
    """
    steps = ", ".join(f"CAST(least(floor({m} * {CUTOFFS}), {CUTOFFS - 1}) AS int)" for m in RULES.values())
    good = labels.where("quality = 1").selectExpr("CAST(doc_id AS long) AS doc_id", "1L AS good").distinct()
    texts = measures.join(good, "doc_id", "left").selectExpr("lang", f"array({steps}) AS steps", "coalesce(good, 0L) AS good")
    texts = stored(texts.groupBy("lang", "steps").agg(F.sum("good").alias("n")), "labelled-measures")
    languages = (
        texts.groupBy("lang")
        .agg(F.sum("n").alias("size"))
        .withColumn("level", F.expr(f"{ERROR_LEVEL} / greatest(count_if(size > 0) OVER (), 1)"))
        .withColumn("least", F.expr(f"ln(level) / ln(1 - {RISK})"))
        .withColumn("place", F.expr("row_number() OVER (ORDER BY size, lang)"))
        .withColumn("smaller", F.expr("sum(size) OVER (ORDER BY place) - size"))
        .withColumn("part", F.expr("if(size < least OR smaller < least, 0, place)"))
        .selectExpr("lang AS of_lang", "part", "level", "least", "sum(size) OVER (PARTITION BY part) AS size")
        .where("size >= least")
    )
    languages = stored(languages, "language-groups")
    texts = texts.where("n > 0").join(F.broadcast(languages), F.col("lang").eqNullSafe(F.col("of_lang")))
    beyond = f"transform(sequence(0, {CUTOFFS - 1}), c -> aggregate(found, 0L, (a, x) -> a + if(x.step >= c, x.n, 0L)))"
    order = (
        texts.selectExpr("part", "n", "posexplode(steps) AS (rule, step)")
        .groupBy("part", "rule", "step")
        .agg(F.sum("n").alias("n"))
        .groupBy("part", "rule")
        .agg(F.collect_list(F.struct("step", "n")).alias("found"))
        .selectExpr("part", "rule", f"posexplode({beyond}) AS (cutoff, own)")
        .selectExpr(
            "part", "rule", "cutoff", f"(sum(own) OVER (PARTITION BY rule, cutoff) - own) * {CUTOFFS} + {CUTOFFS} - cutoff AS turn"
        )
    )
    order = stored(order, "cutoff-order")
    turns = order.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("rule", "cutoff", "turn"))).alias("turns"))
    chance = _chance_of_fewer("rejected", "size", RISK)
    stops = (
        texts.join(F.broadcast(turns), "part")
        .withColumn("turn", F.expr(f"array_min(transform(steps, (x, i) -> turns[i * {CUTOFFS} + x].turn))"))
        .groupBy("part", "turn", "size", "level")
        .agg(F.sum("n").alias("n"))
        .withColumn("rejected", F.expr("sum(n) OVER (PARTITION BY part ORDER BY turn)"))
        .where(f"CASE WHEN rejected > {RISK} * size THEN true ELSE {chance} > level END")
        .groupBy("part")
        .agg(F.min("turn").alias("stop"))
    )
    names = ", ".join(f"'{r}'" for r in RULES)
    cutoffs = order.join(stops, "part").where("turn < stop").groupBy("part", "rule").agg(F.min("cutoff").alias("cutoff"))
    return languages.join(cutoffs, "part").selectExpr("of_lang AS lang", f"array({names})[rule] AS rule", "cutoff")


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts of each document and whether it is kept.

    Reads doc_id, text and lang of `docs` and doc_id and quality of `labels`. Returns per row
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer than 50
    words, or more than half of them repeated), kept (false if base_failed or any controlled rule
    rejects the text) and broken_rules (names, comma-joined). Null and empty texts fail for want of
    words; repeated rows each get their result. Small languages share their cutoffs; only where all
    labelled texts together are too few are there just the fixed limits.
    """
    measures = stored(text_measures(docs), "text-measures")
    cutoffs = controlled_cutoffs(measures, labels).groupBy(F.col("lang").alias("of_lang"))
    cutoffs = cutoffs.agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    broken = ", ".join(f"if(floor({m} * {CUTOFFS}) >= cutoffs['{r}'], '{r}', NULL)" for r, m in RULES.items())
    return (
        measures.join(cutoffs, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
        .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
        .withColumn("broken_rules", F.expr(f"concat_ws(',', {broken})"))
        .withColumn("kept", F.expr("NOT base_failed AND broken_rules = ''"))
        .select("doc_id", *_MEASURES[:5], "base_failed", "kept", "broken_rules")
    )
