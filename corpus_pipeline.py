"""Prepare a document table for training a language model.

Each stage takes (session, documents, tables folder) and returns the documents it keeps, with the
same columns; the last one returns their token ids. `run` stores every stage's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.llm.jobs import vocabulary_file
from emberline.llm.minhash_dedup import remove_near_duplicates
from emberline.llm.mixture import curriculum
from emberline.llm.piece_sampling import encode_pieces
from emberline.llm.secrets import remove_secrets
from emberline.llm.toxicity import fit_toxicity, remove_toxic
from emberline.sinks import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a classifier fitted on the folder's labels finds toxic."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return remove_toxic(docs, fit_toxicity(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return remove_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials and random keys in the texts."""
    return remove_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put documents in training order, each as often as its source's weight asks for."""
    return curriculum(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the texts as SentencePiece ids, with sampled segmentations."""
    return encode_pieces(docs, vocabulary_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mixture", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
