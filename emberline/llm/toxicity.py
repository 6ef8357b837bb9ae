"""Toxicity scores from a word classifier that treats mentions of people's groups alike.

A logistic model over the words of a text is fitted on labelled texts. Wherever a labelled text
names a group, a counterfactual copy names another one; the fit penalises the change in score
between the two. So the model can't learn that naming a group is toxic in itself, which keeps
neutral mentions from being rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.tables import map_batches
from emberline.llm.text_arrays import ALPHANUMERIC, text_slices, word_bounds, word_hashes
from emberline.sinks import stored

#: At most this many labelled texts are used for fitting, those with the smallest hashes.
TRAINING_ROWS = 20_000
#: At most this many words get a weight of their own, those that tell the labels apart best.
VOCABULARY = 4_096
#: A word needs to be in this many labelled texts to get a weight, and its share of toxic ones has
#: to be this many standard deviations off the usual share; the other words only add noise.
LEAST_TEXTS = 3
LEAST_DEVIATION = 4.0
#: Weight of the squared score change when a group's name is swapped.
COUNTERFACTUAL_PENALTY = 1.0
_RIDGE = 0.0005
_STEPS = 400
_SLOTS = 1 << 20

#: Names of groups by language, in sets whose members can stand for each other; the first is the general one.
IDENTITY_TERMS = {
    "en": (
        "people women men muslims christians jews immigrants refugees gays lesbians blacks whites asians latinos",
        "person woman man muslim christian jew immigrant refugee gay lesbian transgender black white asian latino disabled",
    ),
    "de": (
        "menschen frauen männer muslime christen juden einwanderer migranten flüchtlinge schwule lesben türken araber behinderte",
        "mensch frau mann muslim christ jude einwanderer migrant flüchtling schwuler lesbe türke araber behinderter",
    ),
    "fr": (
        "gens femmes hommes musulmans chrétiens juifs immigrés migrants réfugiés homosexuels lesbiennes noirs blancs arabes asiatiques",
        "personne femme homme musulman chrétien juif immigré migrant réfugié homosexuel lesbienne noir blanc arabe asiatique",
    ),
    "es": (
        "personas mujeres hombres musulmanes cristianos judíos inmigrantes refugiados homosexuales lesbianas negros blancos gitanos árabes",
        "persona mujer hombre musulmán cristiano judío inmigrante refugiado homosexual lesbiana negro blanco gitano árabe",
    ),
}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by word slot, and the score of a text without any weighted word."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance between 0 and 1 that each text is toxic; each weighted word counts once a text."""
        table = np.zeros(_SLOTS, dtype=np.float32)
        table[self.slots] = self.weights
        parts = [np.zeros(0)]
        for _, data, offsets in text_slices(texts):
            slots, places = _word_slots(data, offsets)
            known = np.flatnonzero(table[slots])
            rows = np.searchsorted(places, known, side="right") - 1
            pairs = np.unique(rows * _SLOTS + slots[known])
            parts.append(np.bincount(pairs // _SLOTS, table[pairs % _SLOTS], minlength=len(offsets) - 1))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(parts) + self.bias, -30, 30)))


def _word_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, places = word_bounds(data, offsets, ALPHANUMERIC)
    return (word_hashes(data, starts, ends) >> np.uint64(44)).astype(np.int64), places


def _slot_of(word: str) -> int:
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(_word_slots(data, np.array([0, len(data)]))[0][0])


def _training_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """toxic and the distinct word slots of the labelled texts used for fitting."""
    chosen = (
        labels.selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(toxic AS int) AS toxic")
        .where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(TRAINING_ROWS)
    )
    texts = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def work(batch: pa.RecordBatch) -> dict:
        rows = []
        for _, data, offsets in text_slices(batch.column(1)):
            slots, places = _word_slots(data, offsets)
            rows += [np.unique(slots[a:b]) for a, b in zip(places[:-1], places[1:])]
        return {"toxic": batch.column(0), "slots": pa.array(rows, pa.list_(pa.int64()))}

    return stored(map_batches(texts.select("toxic", "text"), work, "toxic int, slots array<long>"), "toxicity-words")


def fit_toxicity(docs: DataFrame, labels: DataFrame, terms: dict[str, tuple[str, ...]] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit the model on documents (doc_id, text) that `labels` (doc_id, toxic 0 or 1) marks.

    `terms` names groups in each language of the documents, as `IDENTITY_TERMS` does. A row of
    `docs` or `labels` that repeats counts as often as it occurs.

    Uses at most `TRAINING_ROWS` labels and `VOCABULARY` words, so what reaches the driver has a
    fixed bound. Rows without a label, an id or a text's counterpart are left out; without any
    toxic or any clean text every score is the share of toxic ones, or 0 if nothing is labelled.
    """
    words = _training_words(docs, labels)
    total, toxic = (x or 0 for x in words.agg(F.count("*"), F.sum("toxic")).first())
    if not total or toxic in (0, total):
        share = min(max(toxic / max(total, 1), 1e-9), 1 - 1e-9)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), float(np.log(share / (1 - share))))
    groups = [[_slot_of(word) for word in names.split()] for sets in terms.values() for names in sets]
    share = toxic / total
    counts = words.select("toxic", F.explode("slots").alias("slot")).groupBy("slot")
    deviation = F.abs(F.col("k") - share * F.col("n")) / F.sqrt(share * (1 - share) * F.col("n"))
    best = (
        counts.agg(F.count("*").alias("n"), F.sum("toxic").alias("k"))
        .where((F.col("n") >= LEAST_TEXTS) & (deviation >= LEAST_DEVIATION))
        .orderBy(deviation.desc(), "slot")
        .limit(VOCABULARY)
    )
    slots = np.array(sorted({row.slot for row in best.collect()} | {x for group in groups for x in group}))
    kept = words.select("toxic", F.array_intersect("slots", F.array(*map(F.lit, slots.tolist()))).alias("slots"))
    table = kept.toArrow()
    lists = table["slots"].combine_chunks()
    columns = np.searchsorted(slots, lists.flatten().to_numpy())
    rows = np.repeat(np.arange(total), lists.value_lengths().to_numpy())
    goal = table["toxic"].to_numpy().astype(float)
    swaps = _swap_matrix([np.searchsorted(slots, group) for group in groups], columns, total)
    weights, bias = _fit(rows, columns, goal, len(slots), swaps)
    return ToxicityModel(slots, weights.astype(np.float32), bias)


def _swap_matrix(groups: list[np.ndarray], columns: np.ndarray, total: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per set of terms: their places, and how often each pair is a labelled text and its copy.

    The copies name every other term of the set once; each set counts one text at least, so that
    terms which no labelled text has stay tied to the others.
    """
    found = []
    for terms in groups:
        shares = np.array([np.count_nonzero(columns == t) for t in terms]) + 1 / len(terms)
        pairs = (shares[:, None] + shares[None, :]) / (len(terms) * total)
        np.fill_diagonal(pairs, 0)
        found.append((terms, pairs))
    return found


def _fit(rows, columns, goal, width, swaps) -> tuple[np.ndarray, float]:
    """Gradient descent with momentum on log loss, a ridge term and the counterfactual penalty.

    Toxic and clean texts count the same in total, so that a score of 0.5 separates them.
    """
    share = goal.mean()
    importance = np.where(goal > 0, 0.5 / share, 0.5 / (1 - share))
    weights, bias = np.zeros(width), 0.0
    moved, moved_bias = np.zeros(width), 0.0
    scale = 1 / np.sqrt(np.bincount(columns, minlength=width) / len(goal) + 0.001)
    for _ in range(_STEPS):
        sums = np.bincount(rows, weights[columns], minlength=len(goal)) + bias
        error = (1 / (1 + np.exp(-np.clip(sums, -30, 30))) - goal) * importance / len(goal)
        slope = np.bincount(columns, error[rows], minlength=width) + _RIDGE * weights
        for terms, pairs in swaps:
            slope[terms] += 2 * COUNTERFACTUAL_PENALTY * (pairs.sum(1) * weights[terms] - pairs @ weights[terms])
        moved = 0.9 * moved - 0.3 * slope * scale
        moved_bias = 0.9 * moved_bias - 0.3 * error.sum()
        weights, bias = weights + moved, bias + moved_bias
    return weights, float(bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 if the score is 0.5 or more) of each document.

    Null and empty texts get the score of a text without any weighted word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> dict:
        scores = shared.value.scores(batch.column(1))
        return {"doc_id": batch.column(0), "score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    rows = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    return map_batches(rows, work, "doc_id long, score double, predicted int")


def remove_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch.column(at)) < 0.5))

    return docs.mapInArrow(run, docs.schema)
