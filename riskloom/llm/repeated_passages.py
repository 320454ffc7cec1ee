"""Removal of passages that already occur in an earlier document.

Every string of ``length`` bytes falls to the smallest hash among its short
substrings, so neighbouring strings form runs and equal strings meet under one key.
Runs that repeat whole are settled by a second hash of 64 bits over all their bytes. Where runs under one key overlap
only in part, a Burrows-Wheeler transform of their texts is built, and its intervals
are extended backwards breadth first: after ``length`` steps, suffixes that still
share an interval share that many bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.shingles import mix, text_slices
from riskloom.llm.stored import in_arrow, read_text_table, stored

MATCH_BYTES = 50
KEY_BYTES = 16
BUCKET_BYTES = 8_000_000
TRANSFORMS_PER_BUCKET = 4  # a transform that fits a processor's cache is built faster
_LAST_ID = 2**63 - 1
_RUN = np.dtype([("key", "<u8"), ("run", "<u8"), ("doc_id", "<i8"), ("text_key", "<i4"),
                 ("start", "<i4"), ("n", "<u1")])


def _windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data.tobytes(), 0, (1,))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def passage_runs(data: np.ndarray, offsets: np.ndarray, length: int = MATCH_BYTES
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one key: ``(keys, hashes of the runs' bytes, first byte, strings)``.

    ``offsets`` separates texts; no string crosses them. Periodic text repeats its key
    without end, so a run is cut after ``length + 1`` strings.
    """
    if len(data) < length:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    eight = _windows(data)
    hashes = mix(eight[:-8] * np.uint64(0x9E3779B97F4A7C15) + mix(eight[8:]))
    keys = _smallest(hashes, length - KEY_BYTES + 1)
    inside = np.ones(len(keys), bool)
    for back in range(1, length):
        ends = offsets[1:-1] - back
        inside[ends[(ends >= 0) & (ends < len(keys))]] = False
    cut = np.ones(len(keys), bool)
    cut[1:] = (keys[1:] != keys[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(cut)
    since = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
    starts = np.flatnonzero(since % (length + 1) == 0)
    n = np.diff(np.append(starts, len(keys)))
    starts, n = starts[inside[starts]], n[inside[starts]]
    # The bytes of a run are told by its length and by overlapping pieces of eight bytes.
    last = starts + n + length - 1 - 8
    told = n.astype(np.uint64)
    for at in range(0, 2 * length, 8):
        told = mix(told * np.uint64(0xD6E8FEB86659FD93) + eight[np.minimum(starts + at, last)])
    return keys[starts], told, starts, n


def _keyed(docs: DataFrame, *columns) -> DataFrame:
    return docs.select(F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc_id"),
                       F.hash("text").alias("text_key"), "text", *columns)


def _send_runs(buckets: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, text_keys = (batch.column(i).to_numpy() for i in (0, 1))
            for row, data, offsets in text_slices(batch.column(2)):
                keys, told, starts, n = passage_runs(data, offsets, length)
                text = np.searchsorted(offsets, starts, "right") - 1
                runs = np.empty(len(keys), _RUN)
                for name, values in zip(_RUN.names, (keys, told, ids[row + text], text_keys[row + text],
                                                     starts - offsets[text], n)):
                    runs[name] = values
                bucket = (mix(keys) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
                runs = runs[order]
                full = np.flatnonzero(np.diff(ends))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full), pa.array([runs[ends[i]:ends[i + 1]].tobytes() for i in full], pa.binary())],
                    ["bucket", "runs"])
    return run


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """The rows of each bucket; rows arrive sorted by their first column."""
    rows, last = [], None
    for batch in batches:
        bucket = batch.column(0).to_numpy()
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(bucket)]):
            if a == b:
                continue
            if rows and bucket[a] != last:
                yield rows
                rows = []
            last = bucket[a]
            rows.append(batch.slice(a, b - a))
    if rows:
        yield rows


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs found whole in an earlier document, and runs that may overlap others in part."""
    for rows in _groups(batches):
        runs = np.frombuffer(b"".join(x.as_py() for r in rows for x in r.column(1)), _RUN)
        runs = runs[np.lexsort((runs["doc_id"], runs["run"], runs["key"]))]
        new_key = np.append(True, runs["key"][1:] != runs["key"][:-1])
        new_run = new_key | np.append(True, runs["run"][1:] != runs["run"][:-1])
        first = np.flatnonzero(new_run)
        number = np.cumsum(new_run) - 1
        whole = runs["doc_id"] > runs["doc_id"][first][number]
        kinds = np.add.reduceat(new_run.astype(int), np.flatnonzero(new_key))
        partly = ~whole & (kinds > 1)[np.cumsum(new_key) - 1]
        kept = runs[whole | partly]
        yield pa.RecordBatch.from_arrays(
            [pa.array(kept["doc_id"]), pa.array(kept["text_key"]), pa.array(kept["start"]),
             pa.array(kept["n"].astype(np.int32)), pa.array(kept["key"].view(np.int64)), pa.array(whole[whole | partly])],
            ["doc_id", "text_key", "start", "n", "key", "whole"])


def shared_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in sorted order, and whether each begins a new interval of depth ``length``."""
    text = np.append(text.astype(np.int64) + 1, 0)  # a last character below all others
    n = len(text)
    # Sort suffixes by doubling, as far as the wanted depth needs.
    padded = np.append(text, np.zeros(8, np.int64))
    rank = np.zeros(n, np.int64)
    for i in range(7):
        rank = rank * 257 + padded[i:i + n]
    depth = 7
    while True:
        order = np.argsort(rank)
        new = np.append(False, rank[order][1:] != rank[order][:-1])
        if depth >= length or new[1:].all():
            break
        place = np.empty(n, np.int64)
        place[order] = np.cumsum(new) + 1
        rank = place * (n + 2)
        rank[:max(n - depth, 0)] += place[depth:]
        depth *= 2
    before = text[order - 1].astype(np.int16)
    # An occurrence of a character in the transform leads to the suffix that starts with it.
    following = np.argsort(before, kind="stable").astype(np.int32)
    begins = np.append(True, np.diff(before[following]) != 0)
    open_ = np.flatnonzero(~begins).astype(np.int32)
    for _ in range(length - 1):
        interval = np.cumsum(begins, dtype=np.int32)
        ends = interval[following[open_]] != interval[following[open_ - 1]]
        begins[open_[ends]] = True
        open_ = open_[~ends]
    return order[1:], begins[1:]


def _overlaps(length: int):
    """Strings of partly repeated runs that occur in an earlier document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            table = pa.Table.from_batches(rows).combine_chunks()
            doc_id, start, n = (table[c].to_numpy() for c in ("doc_id", "start", "n"))
            text = np.frombuffer(b"".join(table["passage"].to_pylist()), np.uint8)
            sizes = n + length - 1
            of = np.repeat(np.arange(len(n)), sizes)
            at = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            order, begins = shared_prefixes(text, length)
            usable = at[order] < n[of[order]]
            owner = np.where(usable, doc_id[of[order]], _LAST_ID)
            earliest = np.minimum.reduceat(owner, np.flatnonzero(begins))[np.cumsum(begins) - 1]
            found = np.sort(order[usable & (owner > earliest)])
            new = np.append(True, (np.diff(found) != 1) | (np.diff(of[found]) != 0))[:len(found)]
            first = np.flatnonzero(new)
            rows_at = of[found[first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id[rows_at]), table["text_key"].combine_chunks().take(pa.array(rows_at)),
                 pa.array((start[rows_at] + at[found[first]]).astype(np.int32)),
                 pa.array(np.diff(np.append(first, len(found))).astype(np.int32))],
                ["doc_id", "text_key", "start", "n"])
    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest, spans = [], []
            for text, starts, ns in zip(*(batch.column(c) for c in ("text", "starts", "ns"))):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if starts.is_valid:
                    a, n = starts.values.to_numpy(), ns.values.to_numpy()
                    np.add.at(change, a, 1)
                    np.add.at(change, a + n + length - 1, -1)
                covered = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]])))
                spans.append(edges.reshape(-1, 2).tolist())
                rest.append(data[~covered].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("original_id"), pa.array(rest, pa.binary()),
                 pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                 pa.array([len(t.as_py().encode()) if t.is_valid else 0 for t in batch.column("text")], pa.int64())],
                ["doc_id", "rest", "spans", "n_bytes"])
    return run


def remove_repeats(docs: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string found in an earlier document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Earlier means a
    smaller ``doc_id``; rows without one come last. Texts count as UTF-8 bytes and are
    judged as given, not by what is left. Returns per row ``doc_id``, ``rest`` (the
    remaining bytes), ``spans`` (removed runs as pairs of first and end byte) and
    ``n_bytes``. A null text counts as empty. Rows of equal id never affect each other.
    """
    keyed = _keyed(docs)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + 2 * total // BUCKET_BYTES
    sent = in_arrow(keyed, _send_runs(buckets, length), "bucket long, runs binary")
    runs = stored(in_arrow(sent.repartition(buckets, "bucket").sortWithinPartitions("bucket"), _settle,
                           "doc_id long, text_key int, start int, n int, key long, whole boolean"), "runs")
    document = ["doc_id", "text_key"]
    wanted = (runs.where("NOT whole").groupBy(*document)
              .agg(F.collect_set(F.struct("key", "start", "n")).alias("runs")))
    data = F.encode("text", "UTF-8")
    passages = (keyed.withColumn("data", data).join(wanted, document).dropDuplicates(document)
                .select(*document, "data", F.inline("runs"))
                .select(F.pmod(F.xxhash64("key"), F.lit(buckets * TRANSFORMS_PER_BUCKET)).alias("bucket"), *document, "start", "n",
                        F.substring("data", F.col("start") + 1, F.col("n") + length - 1).alias("passage")))
    partly = in_arrow(passages.repartition(buckets, "bucket").sortWithinPartitions("bucket"),
                      _overlaps(length), "doc_id long, text_key int, start int, n int")
    marks = stored(runs.where("whole").select(*document, "start", "n").unionByName(partly)
                   .groupBy(*document).agg(F.collect_list("start").alias("starts"),
                                           F.collect_list("n").alias("ns")), "marks")
    found = _keyed(docs, F.col("doc_id").alias("original_id")).join(marks, document, "left")
    return in_arrow(found.select("original_id", "text", "starts", "ns"), _cut(length),
                    "doc_id long, rest binary, spans array<array<long>>, n_bytes long")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    found = remove_repeats(read_text_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span[1] - span[0])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("rest", 256).alias("kept_sha256"))
