"""Near-duplicate documents by tensored MinHash banding.

Each document's set of word shingles gets two small collections of keys, every
key hashing a few minhashes. A table exists for each pair (key of the first
collection, key of the second), so ``groups`` squared tables need only
``2 * groups * width`` minhashes. Documents that meet in a table are candidates;
candidates become links only after their full shingle sets were compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.near_vectors import _roots
from riskloom.llm.repeated_passages import _groups
from riskloom.llm.shingles import mix, seeded, shingle_sets
from riskloom.llm.stored import in_arrow, read_text_table, stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
TRAINING_PERCENT = 80
GROUPS = 12
BLOCK_ROWS = 512
_COLUMNS = 4096


def group_keys(hashes: np.ndarray, width: int, groups: int = GROUPS) -> np.ndarray:
    """``2 * groups`` keys of a non-empty shingle set, each over ``width`` minhashes."""
    factors = seeded(2 * groups * width, 7)
    lowest = np.full(len(factors), 2**64 - 1, np.uint64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096, None] * factors
        lowest = np.minimum(lowest, part.min(axis=0))
    rows = mix(lowest).reshape(2 * groups, width) * seeded(width, 8)
    return mix(rows.sum(axis=1, dtype=np.uint64) + np.arange(2 * groups, dtype=np.uint64))


def key_width(percent: int) -> int:
    """The most minhashes a key can have so that similar sets share it half of the time."""
    return max(w for w in range(1, 9) if w == 1 or (percent / 100) ** w >= 0.5)


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, keys = [], [], []
            for hashes in shingle_sets(batch.column(1), SHINGLE_WORDS):
                sizes.append(len(hashes))
                ids.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()
                           if len(hashes) else None)
                keys.append(group_keys(hashes, width).view(np.int64) if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "set_id", "keys"])
    return run


def _similar(percent: int):
    """Keep the candidate pairs whose full shingle sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, centre = None, None
        for batch in batches:
            keep = []
            ids = batch.column(1).to_pylist()
            centre_texts = batch.column(3)
            for row, hashes in enumerate(shingle_sets(batch.column(2), SHINGLE_WORDS)):
                if ids[row] != last:
                    last = ids[row]
                    centre = next(shingle_sets(centre_texts.slice(row, 1), SHINGLE_WORDS))
                shared = len(np.intersect1d(hashes, centre, assume_unique=True))
                keep.append(100 * shared >= percent * (len(hashes) + len(centre) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)],
                                             ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def similar_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of the given shingle sets that are similar enough."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = n > 1
    owner, shingle = owner[common[shingle]], (np.cumsum(common) - 1)[shingle[common[shingle]]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    shared = np.zeros((len(sets), len(sets)))
    for first in range(0, int(common.sum()), _COLUMNS):
        a, b = np.searchsorted(shingle, [first, first + _COLUMNS])
        holds = np.zeros((len(sets), min(_COLUMNS, int(shingle[b - 1]) - first + 1)), np.float32)
        holds[owner[a:b], shingle[a:b] - first] = 1
        shared += holds @ holds.T
    return np.nonzero(np.triu(100 * shared >= percent * (sizes[:, None] + sizes - shared), 1))


def _tie(percent: int):
    """Tie each set of a cell to the first one that it reaches over similar pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            cell = pa.Table.from_batches(rows).combine_chunks()
            sets = list(shingle_sets(cell["text"].combine_chunks(), SHINGLE_WORDS))
            root = _roots(len(sets), *similar_sets(sets, percent))
            tied = np.flatnonzero(root != np.arange(len(sets)))
            ids = cell["set_id"].combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(tied)), ids.take(pa.array(root[tied]))], ["a", "b"])
    return run


def _centres(tables: DataFrame) -> DataFrame:
    """The two members of each shared bucket that all its members are compared with."""
    return (tables.groupBy("bucket")
            .agg(F.count("*").alias("n"), F.min("set_id").alias("low"),
                 F.max(F.struct("weight", "set_id"))["set_id"].alias("hub"))
            .where("n > 1").select("bucket", F.array("low", "hub").alias("centres")))


def _unsettled(tables: DataFrame, roots: DataFrame) -> DataFrame:
    """Cells ``(cell, set_id)`` in which all sets that meet but are not yet linked come together.

    A bucket's centres were compared with all others and are left out; if the rest are all
    linked, the bucket is settled. Buckets of the same members count once. Large ones are
    cut into blocks, each pair of blocks a cell.
    """
    rest = tables.join(_centres(tables), "bucket").where("NOT array_contains(centres, set_id)").select("bucket", "set_id")
    members = rest.join(roots, "set_id", "left").select("bucket", "set_id", F.coalesce("root", "set_id").alias("root"))
    same = [F.sum(F.xxhash64("set_id", F.lit(seed)).cast("decimal(38,0)")).alias(f"told_{seed}") for seed in (0, 1)]
    open_ = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"), *same)
             .where("low != high").groupBy("n", "told_0", "told_1").agg(F.min("bucket").alias("bucket"))
             .select("bucket", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks")))
    own = F.pmod(F.xxhash64("set_id"), "blocks")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (F.col("blocks") == 1) | (x != F.col("own")))
    return (rest.join(open_, "bucket").withColumn("own", own).withColumn("other", F.explode(others))
            .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "set_id"))


def _candidates(tables: DataFrame) -> DataFrame:
    """Pairs (member, centre) of sets that meet in at least one table.

    A table bucket proposes each member against two centres: the member whose
    keys are shared most often, which in a family of edited copies is the text
    they derive from, and the smallest one. The work is linear in the bucket,
    however large it is, and links most members of a family; ``_unsettled`` finds
    the others.
    """
    return (tables.join(_centres(tables), "bucket")
            .select(F.col("set_id").alias("a"), F.explode("centres").alias("b"))
            .where("a != b").distinct())


def _tables(sets: DataFrame) -> DataFrame:
    """The table buckets of each set that shares a key with another."""
    single = sets.select("set_id", F.posexplode("keys").alias("at", "key"))
    shared = single.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    popular = (single.join(shared, "key").groupBy("set_id")
               .agg(F.sum("n").alias("weight"), F.collect_list(F.struct("at", "key")).alias("own")))
    first = F.filter("own", lambda k: k["at"] < GROUPS)
    second = F.filter("own", lambda k: k["at"] >= GROUPS)
    tables = (popular.select("set_id", "weight", F.explode(first).alias("x"), second.alias("ys"))
              .select("set_id", "weight", "x", F.explode("ys").alias("y"))
              .select("set_id", "weight", F.xxhash64("x.key", "y.key").alias("bucket")))
    return stored(tables, "tables")


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    ``doc_id`` reachable over links), ``kept`` (whether the row is that
    document) and ``text_key`` (a hash of the text). Equal sets count as one node, so thousands of exact copies add no
    work. Texts that are null or hold no words link with nothing. A row without an
    id links with nothing either: its ``component_id`` is null and it is kept.
    """
    rows = stored(in_arrow(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")),
                           _signatures(key_width(percent)),
                           "doc_id long, text_key long, n_shingles long, set_id binary, "
                           "keys array<long>"), "signatures")
    sets = (rows.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id")
            .agg(F.min(F.struct("doc_id", "text_key")).alias("first"),
                 F.first("keys").alias("keys"))
            .select("set_id", "first.*", "keys"))
    tables = _tables(sets.select("set_id", "keys"))
    pairs = stored(_candidates(tables), "pairs")
    wanted = (pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
              .join(sets.drop("keys"), "set_id"))
    texts = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
                   .join(wanted, ["doc_id", "text_key"])
                   .select("set_id", "text").dropDuplicates(["set_id"]), "texts")
    members = texts.select(F.col("set_id").alias("a"), F.col("text").alias("a_text"))
    centres = texts.select(F.col("set_id").alias("b"), F.col("text").alias("b_text"))
    both = pairs.join(members, "a").join(centres, "b").select("a", "b", "a_text", "b_text")
    links = in_arrow(both, _similar(percent), "a binary, b binary")
    roots = connected_components(links, "a", "b").withColumnRenamed("node", "set_id")
    cells = (_unsettled(tables, roots).join(texts, "set_id").select("cell", "set_id", "text")
             .repartition("cell").sortWithinPartitions("cell"))
    links = roots.select(F.col("set_id").alias("a"), F.col("root").alias("b")).unionByName(
        in_arrow(cells, _tie(percent), "a binary, b binary"))
    roots = connected_components(links, "a", "b").withColumnRenamed("node", "set_id")
    named = roots.join(sets.select("set_id", "doc_id"), "set_id")
    lowest = named.groupBy("root").agg(F.min("doc_id").alias("lowest"))
    groups = (sets.select("set_id", F.col("doc_id").alias("first_id"))
              .join(named.join(lowest, "root").select("set_id", "lowest"), "set_id", "left")
              .select("set_id", F.coalesce("lowest", "first_id").alias("group_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id"))
    return (rows.join(groups, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), "text_key")
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
                    "text_key"))


def drop_near_duplicates(docs: DataFrame, percent: int = TRAINING_PERCENT) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    Texts count as near copies from a similarity of ``percent`` on.
    Repeated rows of equal id and text count as one document.
    """
    kept = (near_duplicates(docs, percent).where("kept")
            .select(F.struct("doc_id", "text_key").alias("kept_key")).distinct())
    key = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    return (docs.select(F.struct("*").alias("doc"), key.alias("key"))
            .join(kept, F.col("key").eqNullSafe(F.col("kept_key")), "left_semi")
            .dropDuplicates(["key"]).select("doc.*"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_duplicates(read_text_table(spark, data_dir, "documents"))
