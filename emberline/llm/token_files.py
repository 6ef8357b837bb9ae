"""Tokenized corpora in compressed binary files, and reading them back.

A corpus is a folder of Parquet files whose rows are blocks. A block holds the token ids of whole
documents, range-coded by `range_coder`, with a checksum; it can be read on its own. Blocks are in
order of doc_id, so training can stream the ids as they come.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emberline.llm.range_coder import decode_ids, encode_ids
from emberline.llm.text_arrays import BYTE_VALUES, part_hashes, running_sums, text_slices

#: A block is closed after the document that fills it to this many ids.
BLOCK_IDS = 1 << 20
#: Ids of distinct stretches that a worker remembers, to bound its memory.
REMEMBERED_IDS = 1 << 23
#: Texts are encoded in slices of about this many bytes.
SLICE_BYTES = 1 << 21
#: Appended to each document.
END_ID = 0
#: A space before one of these bytes begins a new pre-token, whatever precedes it.
_AFTER_SPACE = np.array([0x21 <= i <= 0x7E or i == 0xC3 for i in range(256)])
_BATCH_BYTES, _BATCH_TEXTS = 1 << 10, 256
_SCHEMA = "file int, block int, before long, doc_ids array<long>, sizes array<long>, ids binary"


class CorpusTokenizer:
    """A byte-level tokenizer that encodes each distinct stretch between spaces once.

    Stretches are known by their hashes. Those of earlier texts are remembered until their ids exceed
    `REMEMBERED_IDS`; then the memory starts afresh.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        words = self.tokenizer.get_vocab(with_added_tokens=True)
        self.lengths = np.zeros(max(words.values()) + 1, dtype=np.int64)
        for token, i in words.items():  # such vocabularies write a character for each byte
            self.lengths[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.places = self.counts = np.zeros(0, np.int32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a slice, and each text's place among them."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        begins = np.zeros(len(data), dtype=bool)
        begins[:-1] = (data[:-1] == 0x20) & _AFTER_SPACE[data[1:]]
        edges = offsets[offsets < len(data)]
        begins[edges[edges > 0] - 1] = False
        begins[edges] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        hashes = part_hashes(running_sums(BYTE_VALUES[data]), starts, ends)
        distinct, first, unit = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.ids) > REMEMBERED_IDS:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.searchsorted(self.hashes, distinct, side="right") == at
        if new.any():
            places, counts = self._encoded(data, starts[first[new]], ends[first[new]])
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.places = np.insert(self.places, at[new], places)
            self.counts = np.insert(self.counts, at[new], counts)
            at += np.cumsum(new) - new
        unit = at[unit]
        counts = self.counts[unit].astype(np.int64)
        total = np.cumsum(counts)
        out = self.ids[np.arange(total[-1]) + np.repeat(self.places[unit] - total + counts, counts)]
        return out, np.concatenate([[0], total])[np.searchsorted(starts, offsets)]

    def _encoded(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode stretches of the data; returns where the ids of each begin in `ids`, and their number."""
        # Stretches that begin with a space can be encoded one after the other as one text.
        joined = (data[starts] == 0x20) & (ends - starts > 1)
        joined[joined] = _AFTER_SPACE[data[starts[joined] + 1]]
        order = np.argsort(~joined, kind="stable")
        starts, ends = starts[order], ends[order]
        sizes = ends - starts
        done = np.cumsum(sizes)
        raw = data[np.arange(done[-1]) + np.repeat(starts - done + sizes, sizes)].tobytes()
        count = int(joined.sum())
        full = int(done[count - 1]) if count else 0
        cuts = np.unique(np.searchsorted(done[:count], np.arange(_BATCH_BYTES, full, _BATCH_BYTES)))
        cuts = [0, *done[cuts[cuts < count]].tolist(), *([full] if full else []), *done[count:].tolist()]
        ids = [np.zeros(0, np.uint32)]
        for i in range(0, len(cuts) - 1, _BATCH_TEXTS):  # encodings take far more memory than their ids
            part = cuts[i : i + _BATCH_TEXTS + 1]
            texts = [raw[a:b].decode() for a, b in zip(part, part[1:])]
            ids += [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(ids)
        edges = np.concatenate([[0], np.searchsorted(np.cumsum(self.lengths[ids]), done, side="right")])
        places, counts = np.empty((2, len(order)), np.int32)
        places[order] = edges[:-1] + len(self.ids)
        counts[order] = np.diff(edges)
        self.ids = np.concatenate([self.ids, ids])
        return places, counts


@lru_cache(maxsize=2)
def corpus_tokenizer(tokenizer_file: str) -> CorpusTokenizer:
    return CorpusTokenizer(tokenizer_file)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str) -> None:
    """Encode all documents and write their ids to a new folder, in ascending order of doc_id.

    Reads doc_id and text; `tokenizer_file` is a byte-level tokenizer of the tokenizers library that
    every worker can open. `END_ID` follows each document, so null and empty texts have just that.
    Rows without doc_id come first; rows that repeat one are in order of their texts.
    """
    rows = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = corpus_tokenizer(tokenizer_file)
        file, block, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, texts, count = [], [], 0

        def closed() -> pa.RecordBatch:
            sizes = [len(x) for x in texts]
            values = [[file], [block], [before], [doc_ids], [sizes], [encode_ids(np.concatenate(texts))]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["file", "block", "before", "doc_ids", "sizes", "ids"]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=names)

        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                ids, places = tokenizer.encode(data, offsets)
                for i, (a, b) in enumerate(zip(places[:-1], places[1:]), first):
                    doc_ids.append(keys[i])
                    texts.append(np.append(ids[a:b], np.uint32(END_ID)))
                    count += len(texts[-1])
                    if count >= BLOCK_IDS:
                        yield closed()
                        block, before = block + 1, before + count
                        doc_ids, texts, count = [], [], 0
        if texts:
            yield closed()

    rows.mapInArrow(run, _SCHEMA).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, checksums: bool = False) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of each document of a corpus.

    With `checksums`, ids_crc32 takes the place of ids: the CRC-32 of a document's ids as
    little-endian 32-bit numbers. Fails on a block whose own checksum doesn't fit.
    """
    blocks = spark.read.schema(_SCHEMA).parquet(folder)
    # One row for each file that was written, so this stays small.
    files = blocks.groupBy("file").agg(F.sum(F.expr("aggregate(sizes, 0L, (a, x) -> a + x)")).alias("n")).collect()
    starts, total = {}, 0
    for row in sorted(files):
        starts[row.file] = total
        total += row.n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                file, _, before, doc_ids, sizes, block = (column[row] for column in batch.columns)
                sizes = np.asarray(sizes.values)
                ends = np.cumsum(sizes)
                ids = decode_ids(block.as_py()).astype("<u4")
                if len(ids) != ends[-1]:
                    raise ValueError("a block's ids don't match the sizes of its documents")
                if checksums:
                    last = pa.array([zlib.crc32(ids[b - n : b]) for b, n in zip(ends.tolist(), sizes.tolist())], pa.int64())
                else:
                    edges = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                    last = pa.ListArray.from_arrays(edges, pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.values,
                        pa.array(starts[file.as_py()] + before.as_py() + ends - sizes),
                        pa.array(sizes),
                        last,
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32" if checksums else "ids"],
                )

    return blocks.mapInArrow(run, f"doc_id long, start long, n_tokens long, {'ids_crc32 long' if checksums else 'ids array<int>'}")
