"""Which tokens of one tokenizer cover the same text as which tokens of another.

Both tokenizations of a text are byte ranges. Sorted by start, a group of tokens ends
where the next start reaches the running maximum of the ends: both tokenizers break there,
and tokens that overlap stay together. The last two tokens of a group end together and are
linked; how often two ids are linked over all documents tells which ids stand for each other.

A word, taken with the space before it, has the same tokens wherever it occurs, so each task
tokenises and aligns a word once and puts documents together from remembered words.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.blocks import (
    block_numbers, joined_runs, listed_keys, packed, scattered, stored_blocks, unpacked, with_values,
)
from riskloom.llm.shingles import mix, seeded, text_slices
from riskloom.llm.stored import in_arrow, read_text_table, stored

REMEMBERED_WORDS = 250_000
LEARNED_AT_ONCE = 5_000
SENT_PAIRS = 4_000_000  # up to this many linked pairs of ids, every task gets all their counts
SPACE = 32
_LETTER = seeded(256, 11)
_ASCII_SPACES = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_LONG_SPACE_ENDS = np.isin(np.arange(256), [0x85, 0xA0])


def token_groups(a_starts: np.ndarray, a_ends: np.ndarray, b_starts: np.ndarray, b_ends: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """The group of each A and of each B token, numbered in text order.

    Both tokenizations must cover the same bytes; tokens are not empty.
    """
    starts, ends = np.append(a_starts, b_starts), np.append(a_ends, b_ends)
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(np.append(False, starts[order][1:] >= reach[:-1]))
    return groups[:len(a_starts)], groups[len(a_starts):]


def space_led_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of words that begin with their space; together they cover all bytes.

    A cut lies before a space that follows no white space of any script. Both kinds of
    tokenizer always break there. A single space at a text's end stays with its word.
    """
    one, two, three = (np.append(np.full(n, SPACE, np.uint8), data)[:len(data)] for n in (1, 2, 3))
    spaces = _ASCII_SPACES[one] | (two == 0xC2) & _LONG_SPACE_ENDS[one]
    spaces |= (three >= 0xE1) & (three <= 0xE3) & np.isin(two, [0x80, 0x81, 0x9A])
    cut = (data == SPACE) & ~spaces
    cut[offsets[1:] - 1] = False
    cut[offsets[:-1]] = True
    return np.flatnonzero(cut)


def _byte_values() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(c): b for b, c in [*zip(shown, shown), *zip(hidden, range(256, 512))]}


class _Vocabulary:
    """The bytes of each id, and its number as text with a separator after it."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)


class WordAlignments:
    """Aligned tokens of words, looked up by the words' 64-bit hashes; emptied when full.

    ``texts`` holds the words' groups as text, ``links`` their linked ids (A's above B's).
    A row of ``words`` has a word's number of A tokens, B tokens and links, its bytes of
    text, and where its links and text begin; words that a tokenizer changes have -1 tokens.
    """

    def __init__(self, byte_level_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.a = Tokenizer.from_str(byte_level_json)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        value, tokens = _byte_values(), self.a.get_vocab()
        special = {t["content"] for t in json.loads(byte_level_json)["added_tokens"]}
        a_bytes = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            a_bytes[i] = token.encode() if token in special else bytes(value[c] for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the piece vocabulary joins words, so words cannot be aligned one by one")
        b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                   for i, piece in enumerate(pieces)]
        self.vocabularies = _Vocabulary(a_bytes), _Vocabulary(b_bytes)
        self.numbers = _Vocabulary([f"{i},".encode() for i in range(max(len(a_bytes), len(b_bytes)))])
        self.forget()

    def forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.words = np.empty((0, 6), np.int64)
        self.texts = np.empty(0, np.uint8)
        self.links = np.empty(0, np.int64)

    def _tokens(self, words: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Both sides' ids, the word of each id, and whether a word's tokens spell it on both sides."""
        texts, n = [word.decode() for word in words], len(words)
        coded = ([e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)],
                 self.b.encode([text[1:] for text in texts], num_threads=1))
        ids = [np.fromiter(chain.from_iterable(side), np.int64) for side in coded]
        of = [np.repeat(np.arange(n), np.fromiter(map(len, side), np.int64, n)) for side in coded]
        sizes = np.fromiter(map(len, words), np.int64, n)
        as_long = np.ones(n, bool)
        for v, i, w in zip(self.vocabularies, ids, of):
            as_long &= np.bincount(w, v.lengths[i], n) == sizes
        letters = np.frombuffer(b"".join(words), np.uint8)[np.repeat(as_long, sizes)]
        letter_of, same = np.repeat(np.arange(n), sizes * as_long), as_long.copy()
        for v, i, w in zip(self.vocabularies, ids, of):
            i = i[as_long[w]]
            same[letter_of[joined_runs(v.bytes, v.starts[i], v.lengths[i]) != letters]] = False
        return [i[same[w]] for i, w in zip(ids, of)], [w[same[w]] for w in of], same

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Align words that are new; ``hashes`` is sorted."""
        ids, of, same = self._tokens(words)
        lengths = [v.lengths[i] for v, i in zip(self.vocabularies, ids)]
        ends = [np.cumsum(x) for x in lengths]
        groups = token_groups(ends[0] - lengths[0], ends[0], ends[1] - lengths[1], ends[1])
        last = [np.append(g[1:] != g[:-1], True)[:len(g)] for g in groups]

        def total(of: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(of, weights, len(words)).astype(np.int64)
        # The groups as text: A's numbers, then B's, each with the separator that follows it.
        side = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
        order = np.lexsort((side, np.concatenate(groups)))
        number = np.concatenate(ids)[order]
        digits = self.numbers.lengths[number]
        text = joined_runs(self.numbers.bytes, self.numbers.starts[number], digits)
        text[np.cumsum(digits) - 1] = np.where(np.concatenate(last)[order], np.where(side[order], ord(";"), ord("|")), ord(","))
        n_links, n_bytes = total(of[0][last[0]]), total(np.concatenate(of)[order], digits)
        rows = np.stack([np.where(same, total(of[0]), -1), total(of[1]), n_links, n_bytes,
                         len(self.links) + np.cumsum(n_links) - n_links, len(self.texts) + np.cumsum(n_bytes) - n_bytes], 1)
        at = np.searchsorted(self.known, hashes)
        self.known, self.words = np.insert(self.known, at, hashes), np.insert(self.words, at, rows, 0)
        self.links = np.append(self.links, ids[0][last[0]] << 32 | ids[1][last[1]])
        self.texts = np.append(self.texts, text)

    def find(self, hashes: np.ndarray, word: Callable[[int], bytes]) -> np.ndarray:
        """The rows of ``words`` for distinct sorted hashes; ``word(i)`` gives the i-th word."""
        new = ~np.isin(hashes, self.known, assume_unique=True)
        if len(self.known) + new.sum() > REMEMBERED_WORDS:
            self.forget()
            new[:] = True
        missing = np.flatnonzero(new)
        for begin in range(0, len(missing), LEARNED_AT_ONCE):
            part = missing[begin:begin + LEARNED_AT_ONCE]
            self._learn(hashes[part], [word(i) for i in part])
        return self.words[np.searchsorted(self.known, hashes)]


_remembered: dict[int, WordAlignments] = {}


def _word_alignments(byte_level_json: str, piece_model: bytes) -> WordAlignments:
    """The worker's own memory for these tokenizers, kept between tasks."""
    key = hash((byte_level_json, piece_model))
    if key not in _remembered:
        _remembered.clear()
        _remembered[key] = WordAlignments(byte_level_json, piece_model)
    return _remembered[key]


def _hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    lengths = np.diff(np.append(starts, len(data)))
    within = np.arange(len(data)) - np.repeat(starts, lengths)
    power = np.multiply.accumulate(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
    return mix(np.add.reduceat(_LETTER[data] * power[within], starts))


def _totals(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring places in ``first``."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[first])


def _align_words(byte_level_json: str, piece_model: bytes):
    """Blocks of documents as sequences of distinct aligned words, with the ids these link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, numbers = _word_alignments(byte_level_json, piece_model), block_numbers()
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                data = np.insert(data, offsets[:-1], np.uint8(SPACE))
                offsets = offsets + np.arange(len(offsets))
                starts = space_led_words(data, offsets)
                distinct, sample, word = np.unique(_hashes(data, starts), return_index=True, return_inverse=True)
                a, b = starts[sample], np.append(starts, len(data))[1:][sample]
                words = known.find(distinct, lambda i: data[a[i]:b[i]].tobytes())
                first = np.searchsorted(starts, offsets)
                usable = np.repeat(_totals(words[word, 0] < 0, first) == 0, np.diff(first))
                word, first = word[usable], np.append(0, np.cumsum(usable))[first]
                pairs, link = np.unique(joined_runs(known.links, words[:, 4], words[:, 2]), return_inverse=True)
                times = np.repeat(np.bincount(word, minlength=len(words)), words[:, 2])
                keys = pa.StructArray.from_arrays(
                    [pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF),
                     pa.array(np.bincount(link, times, len(pairs)).astype(np.int64))], ["a", "b", "n"])
                state = packed(first=first, word=word.astype(np.int32), sizes=words[:, :4].astype(np.int32),
                               link=link.astype(np.int32), pairs=pairs,
                               texts=joined_runs(known.texts, words[:, 5], words[:, 3]))
                ids = batch.column(0).slice(row, len(offsets) - 1).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([next(numbers)]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                     pa.array([state], pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys)],
                    ["block", "doc_ids", "state", "keys"])
    return run


def _documents(doc_ids: pa.Array, state: dict[str, np.ndarray], count: np.ndarray, best: np.ndarray) -> pa.RecordBatch:
    """A block's documents, given the corpus-wide count of each linked pair and whether it leads."""
    first, word, link = state["first"], state["word"], state["link"]
    n_a, n_b, n_links, n_bytes = state["sizes"].astype(np.int64).T
    of_word = np.append(0, np.cumsum(n_links))
    totals = [_totals(x[word], first) for x in
              (n_a, n_b, n_links, _totals(best[link], of_word), _totals(count[link], of_word), n_bytes)]
    text = joined_runs(state["texts"], (np.cumsum(n_bytes) - n_bytes)[word], n_bytes[word]).tobytes()
    # A text's last separator goes.
    groups = [text[end - n:end - 1].decode() if n else "" for end, n in
              zip(np.cumsum(totals[-1]).tolist(), totals[-1].tolist())]
    return pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, totals[:-1]), pa.array(groups, pa.string())],
                                      ["doc_id", "n_a", "n_b", "n_groups", "n_best", "count_sum", "groups"])


def _with_own_counts(block: pa.Table, values: pa.Table) -> pa.Table:
    state = unpacked(block["state"])
    count, best = (scattered(values, c, len(state["pairs"]), 0) for c in ("count", "best"))
    return pa.Table.from_batches([_documents(block["doc_ids"].combine_chunks().flatten(), state, count, best)])


def _with_all_counts(sent: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, count, best = sent.value
        for batch in batches:
            for i in range(len(batch)):
                state = unpacked(batch.column("state").slice(i, 1))
                at = np.searchsorted(pairs, state["pairs"])
                yield _documents(batch.column("doc_ids").slice(i, 1).flatten(), state, count[at], best[at])
    return run


def align_tokenizers(docs: DataFrame, byte_level_json: str, piece_model: bytes, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Align two tokenizations of every text and weigh the links between their ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Both tokenizers read
    the text with one space before it. Returns per row ``doc_id``; ``n_a`` and ``n_b``
    tokens; ``n_groups``; ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``; ``count_sum``, the
    corpus-wide counts of its links added up; and ``n_best``, its links with the highest
    count among those of the same B id. Null and empty texts, and texts that a tokenizer
    changes, have no tokens. Repeated rows count as often as they occur.

    Up to ``sent_pairs`` different links, every task gets all counts; beyond, each block of
    documents is sent those of its own links.
    """
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_best long, count_sum long, groups string"
    blocks = stored_blocks(in_arrow(
        docs.select("doc_id", "text"), _align_words(byte_level_json, piece_model),
        "block long, doc_ids array<long>, state binary, keys array<struct<a: long, b: long, n: long>>"), "aligned")
    keys = listed_keys(blocks)
    pairs = keys.groupBy("a", "b").agg(F.sum("n").alias("count"))
    # One row per id of the second vocabulary.
    highest = pairs.groupBy("b").agg(F.max("count").alias("highest"))
    judged = stored(pairs.join(highest, "b").select(
        "a", "b", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")), "links")
    if judged.count() > sent_pairs:
        values = keys.join(judged, ["a", "b"]).select("block", "at", "count", "best")
        return with_values(blocks.select("block", "doc_ids", "state"), values, _with_own_counts, schema)
    table = judged.select(F.shiftleft("a", 32).bitwiseOR(F.col("b")).alias("pair"), "count", "best").toArrow().sort_by("pair")
    sent = docs.sparkSession.sparkContext.broadcast(tuple(column.to_numpy() for column in table.columns))
    return in_arrow(blocks.select("doc_ids", "state"), _with_all_counts(sent), schema)


def read_tokenizers(folder: str | None = None, byte_level: str = "byte_bpe_50k.json",
                    pieces: str = "piece_bpe_32k.model") -> tuple[str, bytes]:
    """Both tokenizer files; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_level), encoding="utf-8") as a, open(os.path.join(folder, pieces), "rb") as b:
        return a.read(), b.read()


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies fall together in each document, with a digest of the groups."""
    found = align_tokenizers(read_text_table(spark, data_dir, "documents"), *read_tokenizers())
    return found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
                        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
