"""Benchmark items that leaked into training documents.

A short test item inside a long document has a small Jaccard similarity with it,
so plain MinHash would miss it. Items are therefore partitioned by the size of
their shingle set, and each size class reads the documents in windows of twice
its largest size, overlapping by half: every passage of that size lies whole in
one window, and its similarity to the window stays high. One shared minhash makes
a candidate; the exact share of the item's shingles found in the document decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.shingles import seeded, shingle_hashes, shingle_sets, text_slices, word_hashes
from riskloom.llm.stored import in_arrow, read_text_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
HASHES = 48
ITEMS_PER_PASS = 20_000
_MASK_BITS = 22


class ItemIndex:
    """MinHash tables over the items of one pass, one per size class and hash function."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = pa.array([text for _, text in items], pa.large_string())
        sets = list(shingle_sets(texts, SHINGLE_WORDS))
        known = [i for i, s in enumerate(sets) if len(s)]
        self.ids = [items[i][0] for i in known]
        self.sets = [sets[i] for i in known]
        self.factors = seeded(HASHES, 11)
        sizes = np.array([len(s) for s in self.sets], int)
        classes = np.ceil(np.log2(np.maximum(sizes, 8))).astype(int)
        self.tables = {}
        for size_class in np.unique(classes):
            own = np.flatnonzero(classes == size_class)
            tables = []
            for factor in self.factors:
                keys = np.array([(self.sets[i] * factor).min() for i in own], np.uint64)
                order = np.argsort(keys)
                mask = np.zeros(1 << _MASK_BITS, bool)
                mask[keys >> np.uint64(64 - _MASK_BITS)] = True
                # A bit a place: there are many masks, and every task holds them all.
                tables.append((keys[order], own[order], np.packbits(mask, bitorder="little")))
            self.tables[1 << int(size_class)] = tables

    def candidates(self, hashes: np.ndarray, ends: np.ndarray) -> set[tuple[int, int]]:
        """Pairs (text, item) that share a minhash; ``ends`` delimits each text's shingles."""
        found = set()
        lengths = np.diff(ends)
        for size, tables in self.tables.items():
            blocks = -(-lengths // size)
            text = np.repeat(np.arange(len(lengths)), blocks)
            if not len(text):
                continue
            number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            starts = ends[:-1][text] + number * size
            follows = np.flatnonzero(text[1:] == text[:-1])
            for factor, (keys, items, mask) in zip(self.factors, tables):
                low = np.minimum.reduceat(hashes * factor, starts)
                pair = low.copy()
                pair[follows] = np.minimum(low[follows], low[follows + 1])
                place = pair >> np.uint64(64 - _MASK_BITS)
                hit = np.flatnonzero(mask[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                left = np.searchsorted(keys, pair[hit], "left")
                right = np.searchsorted(keys, pair[hit], "right")
                for at, a, b in zip(hit, left, right):
                    found.update((int(text[at]), int(i)) for i in items[a:b])
        return found


def _leaks(items: list[tuple[int, str]], containment: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items)
        for batch in batches:
            rows, found, shares = [], [], []
            for row, data, offsets in text_slices(batch.column(1)):
                words, _, _, first = word_hashes(data, offsets)
                parts = [shingle_hashes(words[a:b], SHINGLE_WORDS)
                         for a, b in zip(first[:-1], first[1:])]
                ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
                if not ends[-1]:
                    continue
                for text, item in sorted(index.candidates(np.concatenate(parts), ends)):
                    wanted = index.sets[item]
                    share = float(np.isin(wanted, parts[text]).mean())
                    if share >= containment:
                        rows.append(row + text)
                        found.append(index.ids[item])
                        shares.append(share)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(found, pa.int64()),
                 pa.array(shares, pa.float64())], ["doc_id", "item_id", "containment"])
    return search


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame,
                    containment: float = CONTAINMENT) -> DataFrame:
    """One row ``(doc_id, item_id, containment)`` per benchmark item found in a document.

    An item is found when at least ``containment`` of its distinct five-word
    shingles occur in the document. ``docs`` needs ``doc_id`` and ``text``,
    ``benchmark`` needs ``item_id`` and ``text``; other columns are ignored. Texts
    that are null or hold no words match nothing; an item of fewer than five words
    matches only a document made of just those words. Repeated rows give repeated
    results, and a document without an id is reported with a null ``doc_id``.

    Documents are never shuffled. The items travel to the tasks, at most
    ``ITEMS_PER_PASS`` at a time, so a larger benchmark takes more passes over the
    documents instead of more memory.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text")
    items = ((r["item_id"], r["text"])
             for r in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator())
    schema = "doc_id long, item_id long, containment double"
    passes = [in_arrow(rows, _leaks(list(some), containment), schema)
              for some in batched(items, ITEMS_PER_PASS)]
    return reduce(DataFrame.unionByName, passes, spark.createDataFrame([], schema))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; every row is judged on its own text.

    The leaking texts are few next to the documents, yet their number grows with
    the corpus, so the join is left to the optimiser.
    """
    text_key = F.xxhash64("text")
    leaking = (benchmark_leaks(docs.select(text_key.alias("doc_id"), "text"), benchmark)
               .select(F.col("doc_id").alias("leaking_text")).distinct())
    return docs.join(leaking, text_key == F.col("leaking_text"), "left_anti")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document of the corpus."""
    return benchmark_leaks(read_text_table(spark, data_dir, "documents"),
                           read_text_table(spark, data_dir, "benchmark"))
