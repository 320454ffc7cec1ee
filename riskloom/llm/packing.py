"""Packing of tokenised documents into fixed-length training sequences.

All documents are laid end to end and cut every ``length`` tokens, so only the
very last sequence needs padding. No task sees the whole stream: the first pass
tokenises each partition and totals its tokens, prefix sums over those totals give
every document its global offset, and the second pass cuts each document where a
sequence ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.shingles import text_slices, word_hashes
from riskloom.llm.stored import in_arrow, read_text_table, stored

SEQUENCE_TOKENS = 2048
END_ID = 1
REMEMBERED_WORDS = 2_000_000


class WordTokens:
    """Token ids of texts, put together from the remembered ids of their words.

    Valid for tokenizers that drop white space, ignore the case of A-Z and never
    join text across white space: a text's ids are then the ids of its words in
    turn. Words are looked up by a 64-bit hash; the memory is emptied when full.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.forget()

    def forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember words that are new; ``hashes`` is sorted."""
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.ids = np.concatenate([self.ids, np.fromiter(
            chain.from_iterable(coded), np.uint32, int(lengths.sum()))])

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.known):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return at, self.known[at] == hashes

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice of texts, and where each text's ids begin and end."""
        hashes, starts, ends, first = word_hashes(data, offsets)
        distinct, sample, place = np.unique(hashes, return_index=True, return_inverse=True)
        at, found = self._find(distinct)
        if not found.all():
            if len(self.known) + (~found).sum() > REMEMBERED_WORDS:
                self.forget()
                found[:] = False
            new = sample[~found]
            self._learn(distinct[~found], [data[a:b].tobytes().decode()
                                           for a, b in zip(starts[new], ends[new])])
            at, _ = self._find(distinct)
        lengths = self.lengths[at][place]
        stops = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[at][place] - stops + lengths, lengths)
                       + np.arange(stops[-1] if len(stops) else 0)]
        return ids, np.concatenate([[0], stops])[first]


_remembered: dict[int, WordTokens] = {}


def _word_tokens(tokenizer_json: str) -> WordTokens:
    """The worker's own memory for this tokenizer, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    key = hash(tokenizer_json)
    if key not in _remembered:
        _remembered.clear()
        _remembered[key] = WordTokens(tokenizer_json)
    return _remembered[key]


def _tokenise(tokenizer_json: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId()
        tokens, total = _word_tokens(tokenizer_json), 0
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                ids, ends = tokens.encode(data, offsets)
                ids = np.insert(ids, ends[1:], np.uint32(end_id)).astype("<u4")
                ends = ends + np.arange(len(ends))
                rows = len(ends) - 1
                column = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), rows, [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, rows), pa.array(np.full(rows, block, np.int64)),
                     pa.array(total + ends[:-1]), pa.array(np.diff(ends)), column.cast(pa.binary())],
                    ["doc_id", "block", "first", "doc_tokens", "ids"])
                total += int(ends[-1])
    return run


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Lay documents end to end and cut them into sequences of ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text`` (null counts as empty); other columns are
    ignored. Each document is its token ids followed by ``end_id``. Returns one row
    per piece: ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence and
    ``ids`` (little-endian unsigned 32-bit). Every token lies in exactly one piece;
    all sequences but the last are full. Repeated rows are packed as often as they
    occur. ``tokenizer_json`` describes a tokenizer that drops white space.
    """
    rows = in_arrow(docs.select("doc_id", "text"), _tokenise(tokenizer_json, end_id),
                    "doc_id long, block long, first long, doc_tokens long, ids binary")
    rows = stored(rows, "tokens", compression="zstd")
    totals = rows.groupBy("block").agg(F.sum("doc_tokens").alias("tokens"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("block", F.coalesce(F.sum("tokens").over(before), F.lit(0))
                            .alias("block_start"))
    begin = F.col("block_start") + F.col("first")
    last = F.floor((F.col("begin") + F.col("doc_tokens") - 1) / length)
    # One row per task of the first pass: small enough for every executor.
    placed = (rows.join(F.broadcast(offsets), "block").withColumn("begin", begin)
              .withColumn("sequence_id", F.explode(F.sequence(F.floor(F.col("begin") / length), last))))
    from_ = F.greatest(F.col("begin"), F.col("sequence_id") * length)
    to = F.least(F.col("begin") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length)
    return (placed.withColumn("start", from_ - F.col("begin")).withColumn("length", to - from_)
            .select("doc_id", "start", "length", "doc_tokens", "sequence_id",
                    (from_ - F.col("sequence_id") * length).alias("offset"),
                    F.substring("ids", (F.col("start") * 4 + 1).cast("int"),
                                (F.col("length") * 4).cast("int")).alias("ids")))


def tokenizer_json(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Read a tokenizer description; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2,048 tokens, with a checksum of their ids."""
    pieces = pack_documents(read_text_table(spark, data_dir, "documents"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
