"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A learned rotation turns vectors into balanced binary codes. Each code is cut into
short keys, one table per key: vectors within the wanted cosine differ in few bits,
so they almost surely agree on a whole key somewhere. What meets in a table is
compared by the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.shingles import mix, seeded
from riskloom.llm.stored import in_arrow, read_text_table, stored

MIN_COSINE = 0.93
SAMPLE_ROWS = 10_000
MISSED = 0.01
BLOCK_ROWS = 512


def learn_rotation(vectors: np.ndarray, rng: np.random.Generator, rounds: int = 20) -> np.ndarray:
    """A rotation under which the signs of ``vectors`` lie close to their values."""
    rotation = np.linalg.qr(rng.normal(size=(vectors.shape[1],) * 2))[0]
    for _ in range(rounds):
        turned = vectors @ rotation
        left, _, right = np.linalg.svd(vectors.T @ np.where(turned > 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


class HammingTables:
    """Rotations and key length, with enough tables for pairs right at the threshold.

    Keys grow with the logarithm of the number of vectors, so that buckets stay
    small at any size. Tables are added until at most ``MISSED`` of artificial
    neighbours, made from the sample at exactly the wanted cosine, share no key.

    Vectors that share a direction would all get the same signs along it. Codes are
    therefore taken from the sample's mean, unless it is small or the vectors lie so close
    together that little is left without it.
    """

    def __init__(self, unit: np.ndarray, rows: int, cosine: float, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.bits = int(np.clip(np.ceil(np.log2(max(rows, 2))), 8, 32))
        aside = rng.normal(size=unit.shape)
        aside -= (aside * unit).sum(axis=1, keepdims=True) * unit
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        near = cosine * unit + np.sqrt(1 - cosine**2) * aside
        mean = unit.mean(axis=0)
        self.centre = mean if 0.05 < mean @ mean < 0.5 else np.zeros_like(mean)
        self.rotations: list[np.ndarray] = []
        missed = np.ones(len(unit), bool)
        while missed.mean() > MISSED:
            self.rotations.append(learn_rotation(unit - self.centre, rng))
            missed &= (self._keys(unit, self.rotations[-1:])
                       != self._keys(near, self.rotations[-1:])).all(axis=1)

    def _keys(self, vectors: np.ndarray, rotations: list[np.ndarray]) -> np.ndarray:
        """One key per table. Each rotation's code fills whole keys; a short code fills one."""
        width = min(self.bits, vectors.shape[1])
        tables = vectors.shape[1] // width
        places = np.uint64(1) << np.arange(width, dtype=np.uint64)
        codes = [((vectors - self.centre) @ r > 0)[:, :tables * width].reshape(-1, tables, width) @ places
                 for r in rotations]
        return np.concatenate(codes, axis=1)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        keys = self._keys(vectors, self.rotations)
        return mix(keys * np.uint64(2) + seeded(keys.shape[1], 5)).view(np.int64)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.asarray(column.flatten(), kind).reshape(len(column), -1)


def _units(column: pa.Array) -> np.ndarray:
    """Vectors scaled to length one, in double precision."""
    vectors = _matrix(column, np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _index(tables: HammingTables):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = tables.keys(_units(batch.column("vector")))
            column = pa.ListArray.from_arrays(
                np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())
            yield batch.append_column("keys", column)
    return run


def _roots(rows: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest row that each row reaches over the pairs ``a``, ``b``."""
    root = np.arange(rows)
    while True:
        low = np.minimum(root[a], root[b])
        if (low == root[a]).all() and (low == root[b]).all():
            return root
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)


def _cell_links(rows: pa.RecordBatch, cosine: float) -> pa.RecordBatch:
    """Links inside each cell: how many each vector has, and a vector that ties them together.

    Within one block all pairs count, between two blocks only those across. A pair that
    meets in several tables counts in the first.
    """
    cell, table, side, node, copies = (rows.column(name).to_numpy() for name in
                                       ("cell", "table", "side", "node", "copies"))
    vectors, keys = _units(rows.column("vector")), _matrix(rows.column("keys"), np.int64)
    links, step = [np.empty((2, 0), int)], 1
    while len(a := np.flatnonzero(cell[step:] == cell[:-step])):
        a = a[(side[a] == 0) | (side[a] != side[a + step])]
        a = a[np.einsum("ij,ij->i", vectors[a], vectors[a + step]) >= cosine]
        a = a[(keys[a] == keys[a + step]).argmax(axis=1) == table[a]]
        links.append(np.array([a, a + step]))
        step += 1
    a, b = np.concatenate(links, axis=1)
    n = np.zeros(len(cell), np.int64)
    np.add.at(n, a, copies[b])
    np.add.at(n, b, copies[a])
    linked = np.flatnonzero(n)
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (node[linked], node[_roots(len(cell), a, b)[linked]], n[linked])],
        ["node", "tied_to", "n"])


def _compare(cosine: float):
    """Compare the vectors of each cell; rows arrive sorted by cell and may span batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*rest, batch])
            cell = rows.column("cell").to_numpy()
            ended = np.flatnonzero(cell != cell[-1:])
            end = int(ended[-1]) + 1 if len(ended) else 0
            rest = [rows.slice(end)]
            if end:
                yield _cell_links(rows.slice(0, end), cosine)
        if rest and rest[0].num_rows:
            yield _cell_links(rest[0], cosine)
    return run


def _cells(indexed: DataFrame) -> DataFrame:
    """Rows for each table bucket of several vectors, large buckets as pairs of blocks."""
    probes = indexed.select("node", "label", "size", F.posexplode("keys").alias("table", "key"))
    probes = probes.select("node", "table", F.xxhash64("label", "size", "table", "key").alias("bucket"))
    shared = (probes.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
              .select("bucket", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks")))
    own = F.pmod(F.xxhash64("node"), "blocks")
    low, high = F.least("own", "other"), F.greatest("own", "other")
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    return (probes.join(shared, "bucket").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("node", "table", side.alias("side"), F.xxhash64("bucket", low, high).alias("cell")))


def near_vectors(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of equal label whose cosine is ``cosine`` or more, and group them.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` (whether
    the row has that id). Equal vectors count as one node with a number of copies. A
    row links with nothing if its label, id or vector is null, or the vector is empty,
    zero, or holds null or non-finite components; vectors of different lengths never
    link. A row without an id is kept, with a null component.

    The index is learned from about ``SAMPLE_ROWS`` vectors and holds all of them.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.select("vec_id", "embedding", "label").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
        & F.exists("embedding", lambda x: x != 0))
    nodes = stored(usable.groupBy("label", "embedding")
                   .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                   .withColumn("node", F.monotonically_increasing_id()), "nodes")
    seen = nodes.agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("size")).first()
    padded = nodes.select("node", "label", "copies", F.size("embedding").alias("size"), F.concat(
        "embedding", F.array_repeat(F.lit(0).cast("float"), F.lit(seen["size"] or 0) - F.size("embedding")))
        .alias("vector"))
    share = min(1.0, SAMPLE_ROWS / max(seen["rows"], 1))
    sample = padded.select("vector").sample(share, seed=0).toArrow()
    if not len(sample):
        sample = pa.table({"vector": [[1.0]]})
    tables = HammingTables(_units(sample["vector"].combine_chunks()), seen["rows"], cosine)
    indexed = stored(in_arrow(padded, _index(tables), "node long, label int, copies long, size int, "
                              "vector array<float>, keys array<long>"), "indexed")
    cells = (_cells(indexed).join(indexed.select("node", "copies", "vector", "keys"), "node")
             .repartition("cell").sortWithinPartitions("cell"))
    links = stored(in_arrow(cells, _compare(cosine), "node long, tied_to long, n long"), "links")
    roots = connected_components(links, "node", "tied_to")
    groups = roots.join(nodes.select("node", "first_id"), "node")
    lowest = groups.groupBy("root").agg(F.min("first_id").alias("lowest"))
    found = (nodes.join(links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
             .join(groups.join(lowest, "root").select("node", "lowest"), "node", "left")
             .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("lowest", "first_id").alias("group_id")))
    known = F.col("vec_id").isNotNull()
    n_links = F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0)
    component = F.when(known, F.coalesce("group_id", "vec_id"))
    return (vectors.select("vec_id", "embedding", "label").join(found, ["label", "embedding"], "left")
            .select("vec_id", n_links.alias("n_links"), component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the group it belongs to."""
    return near_vectors(read_text_table(spark, data_dir, "embeddings"))
