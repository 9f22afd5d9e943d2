"""Vectorised word hashing over Arrow text batches.

Words are found and hashed on the raw UTF-8 bytes of a whole batch, without a
Python object per word. A word's 64-bit hash depends only on its bytes, so
hashes agree between tasks and can be grouped, joined and counted in place of
the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = 32
#: Bytes of text that are worked on at once; a longer text is still taken whole.
PIECE_BYTES = 8 << 20
_BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1


def _normaliser(is_word) -> np.ndarray:
    """Byte map that lower-cases A-Z and turns every byte outside words into a space."""
    table = np.array([b if is_word(b) else SPACE for b in range(256)], np.uint8)
    table[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return table


#: Words are runs of anything but the ASCII white space characters.
NON_SPACE = _normaliser(lambda b: b != SPACE and not 9 <= b <= 13)
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
LETTERS_DIGITS = _normaliser(lambda b: b >= 128 or chr(b).isalnum())


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray  # normalised bytes of all texts
    offsets: np.ndarray  # byte bounds of each text
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts together and each text's bounds in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * kind().itemsize).astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, normaliser: np.ndarray = NON_SPACE) -> Words:
    """Find and hash the words of every text."""
    raw, offsets = text_bytes(texts)
    data = normaliser[raw]
    inside = data != SPACE
    full = offsets[:-1] < offsets[1:]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    first_bytes, last_bytes = offsets[:-1][full], offsets[1:][full] - 1
    begins[first_bytes], stops[last_bytes] = inside[first_bytes], inside[last_bytes]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, offsets, np.searchsorted(starts, offsets), starts, ends, hash_spans(data, starts, ends))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``starts[i]:ends[i]``, which lie in order and do not overlap.

    A polynomial over each span, read off a running sum of a whole block.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = int(np.searchsorted(ends, at + _BLOCK, side="right"))
        if j <= i:  # one span longer than a block: fold its blocks into one value
            h = np.uint64(0)
            for k in range(at, ends[i], _BLOCK):
                part = data[k:min(k + _BLOCK, ends[i])].astype(np.uint64) + np.uint64(1)
                h = mix(np.atleast_1d(h + (part * _UP[:len(part)]).sum()))[0]
            out[i] = h
            i += 1
            continue
        part = data[at:ends[j - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _UP[:len(part)], out=sums[1:])
        s, e = starts[i:j] - at, ends[i:j] - at
        out[i:j] = (sums[e] - sums[s]) * _DOWN[s]
        i = j
    return mix(out)


def hash_word(word: str, normaliser: np.ndarray = NON_SPACE) -> int:
    """The hash that ``split_words`` gives to a single word."""
    return int(split_words(pa.array([word]), normaliser).hashes[0])


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with at most ``limit`` bytes of text, or a single row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def sum_runs(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values[first[i]:first[i + 1]]``; 0 for empty runs."""
    sums = np.zeros(len(values) + 1, np.result_type(values.dtype, np.int64 if values.dtype.kind in "iub" else np.float64))
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]
