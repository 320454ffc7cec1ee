"""Vectorised hashing of words and word shingles, straight from Arrow text buffers.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Everything works on slices of a few
megabytes of text, so memory does not grow with the batch; only one single text
that is longer than a slice makes its slice larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeded(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return np.random.default_rng(seed).integers(0, 2**64, n, dtype=np.uint64) | np.uint64(1)


_BYTE = seeded(256, 1)
_BYTE[65:91] = _BYTE[97:123]
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def _powers(n: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, bytes, offsets)`` slices; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash each word of a slice: ``(hashes, first byte, end byte, first word of each text)``.

    ``breaks`` marks the byte values that separate words.
    """
    inside = ~breaks[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    first_word = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), starts, ends, first_word
    lengths = ends - starts
    at = np.cumsum(lengths) - lengths
    letters = data[inside]
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    hashes = np.add.reduceat(_BYTE[letters] * _powers(int(lengths.max()))[place], at)
    return mix(hashes), starts, ends, first_word


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash every run of ``n`` words; fewer words than ``n`` give one hash of them all."""
    if not len(words):
        return words
    n = min(n, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for k, factor in enumerate(_powers(n + 1, 0xD6E8FEB86659FD93)[1:]):
        out += words[k:len(words) - n + 1 + k] * factor
    return mix(out)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order."""
    for _, data, offsets in text_slices(texts):
        words, _, _, first = word_hashes(data, offsets)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(shingle_hashes(words[a:b], n))
