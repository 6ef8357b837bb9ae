"""Each operator applied to a folder of corpus tables.

The functions take a session and the folder with documents.parquet, embeddings.parquet,
benchmark.parquet and labels.parquet. Those that need a vocabulary read it from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.collocations import mine_phrases
from emberline.llm.embedding_dedup import link_embeddings
from emberline.llm.licenses import scan_licenses
from emberline.llm.minhash_dedup import link_near_duplicates
from emberline.llm.mixture import mix_sources
from emberline.llm.piece_sampling import encode_pieces
from emberline.llm.private_data import scan_private_data
from emberline.llm.quality import judge_quality
from emberline.llm.resampling import resample
from emberline.llm.secrets import scan_secrets
from emberline.llm.token_files import read_token_files, write_token_files
from emberline.llm.toxicity import fit_toxicity, score_toxicity
from emberline.sinks import shared_folder


def vocabulary_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(_table(spark, tables, "documents"))


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return link_embeddings(_table(spark, tables, "embeddings"), cosine=0.9)


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 percent of their 3-word shingles."""
    return link_near_duplicates(_table(spark, tables, "documents"), percent=85, width=3)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(_table(spark, tables, "documents"))


def held_out(doc_id) -> F.Column:
    """Whether a document's label is kept back from fitting, to measure the scores with."""
    return F.crc32(doc_id.cast("long").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on four fifths of the labels."""
    docs = _table(spark, tables, "documents")
    model = fit_toxicity(docs, _table(spark, tables, "labels").where(~held_out(F.col("doc_id"))))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    return judge_quality(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes from every document, and when it first uses it."""
    mixed = mix_sources(_table(spark, tables, "documents"), keep=["doc_id"])
    return mixed.selectExpr(
        "document.doc_id", "size", "source_size", "target", "taken", "get(uses, 0).position AS position"
    )


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Sampled SentencePiece segmentations of every document."""
    return encode_pieces(_table(spark, tables, "documents"), vocabulary_file("piece_bpe_32k.model"))


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents, and read them back with their places and checksums."""
    folder = shared_folder(spark, "token-files")
    write_token_files(_table(spark, tables, "documents"), vocabulary_file("byte_bpe_50k.json"), folder)
    return read_token_files(spark, folder, checksums=True)


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a quarter of the documents, those like the benchmark texts likelier."""
    return resample(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def document_private_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document."""
    return scan_private_data(_table(spark, tables, "documents"))


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_phrases(_table(spark, tables, "documents"))
