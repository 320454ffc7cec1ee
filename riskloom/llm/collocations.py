"""Phrases whose words occur together far more often than their parts would by chance.

Phrases grow by one word a round. In each block of text, frequent words are ranked by how
often they occur there, and neighbouring ranks form pairs. As common words have small ranks,
pairs fall into tiles of a grid: a tile that many pairs hit is counted by direct address in a
dense array, and all other pairs are sorted. Pairs are ranked in turn, and two of them that
overlap make the next round's pair. Spark adds up the blocks' counts after each round.

A phrase can only be frequent if both its halves are. Between rounds, tasks therefore get a
bit map of the frequent phrases so far, of fixed size. It may let rare ones pass, which costs
work but changes no count. Within a round, phrases are first counted by their place in such a
map alone. Phrases that share a place add up, so a place below the minimum holds no frequent
phrase, and only the others are counted by their full keys.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.blocks import block_numbers, listed_keys, packed, stored_blocks, unpacked
from riskloom.llm.shingles import SPACES, mix, text_slices, word_hashes
from riskloom.llm.stored import in_arrow, read_text_table, stored

MIN_COUNT = 100
MAX_WORDS = 5
REPORTED = 2000
RANKED_PARTS = 64  # parts of a language that are ranked apart first
TILE = 1024       # ids along a tile's side
TILED = 8 * TILE  # ids that may fall into dense tiles
MAP_BITS = 28     # the bit map of frequent phrases takes 32 MB
_MAP_ROW = 15     # bits of the places in one row of the map, as Spark builds it
_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of small ids, how often each occurs, and each pair's place among them.

    A pair is ``first << 32 | second``.
    """
    keys, counts = [], []
    place = np.empty(len(first), np.int64)
    side = TILED // TILE
    tile = np.where((first < TILED) & (second < TILED), first // TILE * side + second // TILE, side * side)
    sizes = np.bincount(tile, minlength=side * side + 1)[:-1]
    sparse, found = np.ones(len(first), bool), 0
    for number in np.flatnonzero(sizes > TILE * TILE // 16):
        inside = tile == number
        cell = first[inside] % TILE * TILE + second[inside] % TILE
        dense = np.bincount(cell, minlength=TILE * TILE)
        used = np.flatnonzero(dense)
        keys.append(number // side * TILE + used // TILE << 32 | number % side * TILE + used % TILE)
        counts.append(dense[used])
        dense[used] = np.arange(found, found + len(used))
        place[inside] = dense[cell]
        sparse[inside] = False
        found += len(used)
    rest, at, n = np.unique(first[sparse] << 32 | second[sparse], return_inverse=True, return_counts=True)
    place[sparse] = found + at
    return np.concatenate([*keys, rest]), np.concatenate([*counts, n]), place


def _lang_hash(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of words: a sequence of places in the block's list, with gaps (-1) between pieces."""
    numbers = block_numbers()
    for batch in batches:
        langs = batch.column(1).dictionary_encode()
        lang, names = langs.indices.to_numpy(), langs.dictionary.to_pylist()
        lang_hashes = np.array([_lang_hash(name) for name in names], np.uint64)
        for row, data, offsets in text_slices(batch.column(0)):
            hashes, starts, ends, first = word_hashes(data, offsets, SPACES | _ENDS)
            if not len(hashes):
                continue
            of = np.repeat(lang[row:row + len(offsets) - 1], np.diff(first))
            ids, sample, place, n = np.unique(mix(hashes + lang_hashes[of]), return_index=True,
                                              return_inverse=True, return_counts=True)
            words = [data[a:b].tobytes().lower().decode() for a, b in zip(starts[sample], ends[sample])]
            breaks = np.append(0, np.cumsum(_ENDS[data]))
            apart = breaks[starts[1:]] != breaks[ends[:-1]]
            apart[first[(first > 0) & (first < len(starts))] - 1] = True
            sequence = np.insert(place, np.flatnonzero(apart) + 1, -1)
            keys = pa.StructArray.from_arrays(
                [pa.array([names[i] for i in of[sample]]), pa.array(words), pa.array(ids.view(np.int64)), pa.array(n)],
                ["lang", "word", "id", "n"])
            state = packed(sequence=sequence.astype(np.int32), ids=ids, counts=n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([next(numbers)]), pa.array([state], pa.binary()),
                 pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys)], ["block", "state", "keys"])


def pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The id of a phrase from those of its first and of its last words."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + mix(second + np.uint64(1)))


def _frequent(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each id may be that of a frequent phrase."""
    place = (ids & np.uint64(2**MAP_BITS - 1)).astype(np.int64)
    return bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0


def _grown(state: dict[str, np.ndarray], size: int, bits: np.ndarray) -> tuple[np.ndarray, ...]:
    """A block's phrases of ``size`` words whose shorter phrases may all be frequent.

    Returns their ids, those of their first and of their last words, and their counts.
    """
    sequence, ids, counts = state["sequence"], state["ids"], state["counts"]
    for _ in range(2, size + 1):
        # Rank by frequency; rare phrases become gaps, and a run of gaps one gap.
        order = np.argsort(-counts, kind="stable")
        order = order[_frequent(bits, ids[order])]
        rank = np.full(len(ids) + 1, -1, np.int64)
        rank[order] = np.arange(len(order))
        sequence, ids = rank[sequence], ids[order]
        sequence = sequence[(sequence >= 0) | np.append(True, sequence[:-1] >= 0)[:len(sequence)]]
        first, second = sequence[:-1], sequence[1:]
        pair = (first >= 0) & (second >= 0)
        keys, counts, place = count_pairs(first[pair], second[pair])
        halves = ids[keys >> 32], ids[keys & 0xFFFFFFFF]
        sequence = np.full(len(pair), -1, np.int64)
        sequence[pair] = place
        ids = pair_ids(*halves)
    return ids, *halves, counts


def _count_places(size: int, sent: Broadcast):
    """How often phrases of ``size`` words fall on each place of the map, given as ``id``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, _, _, counts = _grown(unpacked(batch.column(0).slice(i, 1)), size, sent.value)
                places = (ids & np.uint64(2**MAP_BITS - 1)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(counts)], ["id", "n"])
    return run


def _count_phrases(size: int, sent: Broadcast, likely: Broadcast):
    """Counts of phrases of ``size`` words on the places marked in ``likely``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                found = _grown(unpacked(batch.column(0).slice(i, 1)), size, sent.value)
                kept = _frequent(likely.value, found[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[kept].view(np.int64)) for x in found], ["id", "first", "second", "n"])
    return run


def _add_to_map(bits: np.ndarray, phrases: DataFrame) -> None:
    """Mark the ids of ``phrases``; Spark builds the map's rows, so what comes back is bounded."""
    place = F.col("id").bitwiseAND(F.lit(2**MAP_BITS - 1))
    rows = (phrases.groupBy(F.shiftright(place, _MAP_ROW).alias("row"))
            .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(2**_MAP_ROW - 1))).alias("bits")).toLocalIterator())
    size = 2**_MAP_ROW // 8
    for row in rows:
        bits[row["row"] * size:(row["row"] + 1) * size] |= np.frombuffer(row["bits"], np.uint8)


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """All phrases of 2 to ``max_words`` words that occur at least ``min_count`` times in a language.

    ``docs`` needs ``text`` and ``lang``. Words are separated by spaces and tabs; phrases
    never cross ``. , ; : ! ?`` or a line end. A-Z count as a-z. Returns ``lang``,
    ``phrase``, ``words``, ``count``, ``n`` (words in the language), ``starts`` and
    ``ends`` (counts of its first and last 1, 2, ... words, itself included), and
    ``longer``, the highest count of a frequent phrase that is one word longer and
    contains it. Such phrases of ``max_words + 1`` words are not looked for.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    blocks = stored_blocks(in_arrow(
        texts, _count_words, "block long, state binary, keys array<struct<lang: string, word: string, id: long, n: long>>"), "words")
    words = stored(listed_keys(blocks).groupBy("lang", "word", "id").agg(F.sum("n").alias("count")), "words")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    known = words.where(F.col("count") >= min_count).select(
        "id", "lang", F.col("word").alias("phrase"), "count", F.array("count").alias("starts"), F.array("count").alias("ends"))
    context = docs.sparkSession.sparkContext
    bits, found = np.zeros(2**MAP_BITS // 8, np.uint8), []
    for size in range(2, max_words + 1):
        _add_to_map(bits, known)
        sent = context.broadcast(bits)
        places = stored(in_arrow(blocks.select("state"), _count_places(size, sent), "id long, n long")
                        .groupBy("id").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "places")
        marked = np.zeros_like(bits)
        _add_to_map(marked, places)
        likely = context.broadcast(marked)
        pairs = stored(in_arrow(blocks.select("state"), _count_phrases(size, sent, likely),
                                "id long, first long, second long, n long")
                       .groupBy("id", "first", "second").agg(F.sum("n").alias("count"))
                       .where(F.col("count") >= min_count), "pairs")
        for used in (sent, likely):
            used.destroy()  # the counts are stored, so no task needs these maps again
        head = known.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("head"), "starts")
        tail = known.select(F.col("id").alias("second"), F.substring_index("phrase", " ", -1).alias("tail"), "ends")
        longer = stored(pairs.join(head, "first").join(tail, "second").select(
            "id", "first", "second", "lang", F.concat_ws(" ", "head", "tail").alias("phrase"), "count",
            F.array_append("starts", F.col("count")).alias("starts"),
            F.array_append("ends", F.col("count")).alias("ends")), "phrases")
        if size > 2:
            found.append(_with_longer(known, size - 1, longer))
        known = longer
    found.append(known.withColumns({"words": F.lit(max_words), "longer": F.lit(None).cast("long")}))
    columns = ["lang", "phrase", "words", "count", "starts", "ends", "longer"]
    every = found[0].select(columns)
    for more in found[1:]:
        every = every.unionByName(more.select(columns))
    return every.join(totals, "lang")


def _with_longer(known: DataFrame, words: int, longer: DataFrame) -> DataFrame:
    """``known`` with the highest count among the phrases that extend each by one word."""
    extended = (longer.select(F.explode(F.array("first", "second")).alias("id"), "count")
                .groupBy("id").agg(F.max("count").alias("longer")))
    return known.join(extended, "id", "left").withColumn("words", F.lit(words))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, percent: int = 100) -> DataFrame:
    """Score every frequent phrase by its weakest cut into two parts.

    A cut into parts with counts ``l`` and ``r`` scores ``floor(1000 * a * n / (l * r))``
    for a phrase that occurs ``a`` times among ``n`` words; the first of the lowest cuts
    counts. A phrase goes if a longer frequent one contains it and occurs at least
    ``percent`` percent as often. Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    and ``score``. A null ``lang`` counts as ``und``; null and empty texts hold no words;
    repeated rows count as often as they occur.
    """
    phrases = frequent_phrases(docs, min_count, max_words)
    whole = phrases.where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("count")))

    def cut(k):
        left, right = F.get("starts", k - 1), F.get("ends", F.col("words") - k - 1)
        score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * F.col("count").cast("decimal(15,0)")
                                * F.col("n").cast("decimal(17,0)"),
                                left.cast("decimal(18,0)") * right.cast("decimal(18,0)"))
        return F.struct(score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))
    lowest = F.array_min(F.transform(F.sequence(F.lit(1), F.col("words") - 1), cut))
    return (whole.withColumn("cut", lowest)
            .select("lang", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "n", "cut.score"))


def best_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 strongest collocations of two to five words.

    Parts of a language are ranked first, so the last ranking reads a bounded number of rows.
    """
    strongest = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    found = collocations(read_text_table(spark, data_dir, "documents")).withColumn("part", part)
    for keys in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(*strongest)
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= REPORTED)
    return found.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
