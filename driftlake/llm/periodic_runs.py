"""Stretches of text that repeat themselves with a fixed period.

Texts are read word by word, and two equal stretches side by side (a square) are
found as soon as the second one is complete. Whenever a block of a power of two
words is complete, it becomes a catcher: each word appended later ends a stretch as
long as the block, and where the two are equal, their distance may be the period of
a square. Words before and behind are then compared to see how far the period holds,
so that all squares of one period side by side merge into one run.

With catchers of ``b`` words at every multiple of ``b``, each square whose halves have
at least ``2b - 1`` words holds a catcher in its first half. A catcher therefore only
looks at distances from ``2b - 1`` to ``4b - 2``, and each appended word meets two
catchers of each size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from driftlake.llm.words import SPACE, mix, pieces, split_words

#: A run has at least so many words, and at least twice its period.
MIN_WORDS = 12
#: Bytes of text whose words are compared at once; a longer text is still taken whole.
TEXT_BYTES = 1 << 20
#: White space parts words; all other bytes, upper case included, stay as they are.
EXACT = np.array([SPACE if b == SPACE or 9 <= b <= 13 else b for b in range(256)], np.uint8)
_JOIN = np.uint64(0x9E3779B97F4A7C15)
RUNS_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SquareCatchers:
    """Runs of a growing sequence of word hashes.

    ``longest`` bounds the length of runs where the caller knows one, such as when
    several texts with unique marks between them are appended as one sequence.
    Memory grows with the sequence, by 8 bytes a word for each size of catcher.
    """

    def __init__(self, longest: int | None = None):
        self.longest = longest
        self.length = 0
        self.hashes = [np.zeros(0, np.uint64)]  # by size: of the 2 ** i words from each position on
        self.found = np.zeros((3, 0), np.int64)  # start, end and period of runs, and of stretches that may become one

    def append(self, words: np.ndarray) -> None:
        """Read more words; their number at a time changes no result."""
        before, self.length = self.length, self.length + len(words)
        self.hashes[0] = np.concatenate([self.hashes[0], words])
        levels = 0
        while (4 << levels) - 2 <= min(self.length, self.longest or self.length):
            if levels == len(self.hashes):
                self.hashes.append(np.zeros(0, np.uint64))
            if levels:
                half, known = self.hashes[levels - 1], len(self.hashes[levels])
                later = half[known + (1 << levels - 1):]
                self.hashes[levels] = np.concatenate(
                    [self.hashes[levels], mix(half[known:known + len(later)] * _JOIN + later)])
            levels += 1
        start, end, period = self.found
        going = end == before
        end[going] += self._agree(end[going] - period[going], end[going])
        found = np.concatenate([self.found, *[self._catch(level, max(0, before - (1 << level) + 1))
                                              for level in range(levels)]], axis=1)
        self.found = found[:, (found[1] == self.length) | self._is_run(found)]

    def _catch(self, level: int, first: int) -> np.ndarray:
        """Compare the stretches from position ``first`` on with two catchers each, and extend those that agree."""
        size, hashes = 1 << level, self.hashes[level]
        at = np.arange(max(first, 2 * size - 1), len(hashes))
        nearest = (at - (2 * size - 1)) & -size
        caught = []
        for back in (0, size):
            catcher = nearest - back
            skip = int(np.searchsorted(catcher, 0))
            equal = skip + np.flatnonzero(hashes[catcher[skip:]] == hashes[at[skip:]])
            c, a = catcher[equal], at[equal]
            # Where the catcher before this one agrees too, it has the run already.
            new = (c < size) | (hashes[c - size] != hashes[a - size])
            caught.append((c[new], a[new]))
        c, a = (np.concatenate(side) for side in zip(*caught))
        return np.stack([c - self._agree(c, a, backwards=True), a + self._agree(c, a), a - c])

    def _agree(self, one: np.ndarray, other: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words agree from two positions on, or before them; ``other`` is the later one."""
        done = np.zeros(len(one), np.int64)
        for level in range(len(self.hashes) - 1, -1, -1):
            size, hashes = 1 << level, self.hashes[level]
            going = np.arange(len(one))
            while len(going):
                if backwards:
                    a, b = one[going] - done[going] - size, other[going] - done[going] - size
                    inside = a >= 0
                else:
                    a, b = one[going] + done[going], other[going] + done[going]
                    inside = b < len(hashes)
                going, a, b = going[inside], a[inside], b[inside]
                going = going[hashes[a] == hashes[b]]
                done[going] += size
        return done

    @staticmethod
    def _is_run(found: np.ndarray) -> np.ndarray:
        start, end, period = found
        return end - start >= 2 * period

    def runs(self, min_words: int = MIN_WORDS) -> np.ndarray:
        """Start, end and smallest period of all runs so far, by start, then period."""
        found = self.found[:, self._is_run(self.found) & (self.found[1] - self.found[0] >= min_words)]
        found = found[:, np.lexsort((found[2], found[1], found[0]))]
        # A run also repeats by multiples of its period.
        first = np.ones(found.shape[1], bool)
        first[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
        found = found[:, first]
        return found[:, np.lexsort((found[2], found[0]))]


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)),
                                            pa.py_buffer(np.ascontiguousarray(data))).cast(pa.string())


def runs_of_texts(texts: pa.Array, min_words: int = MIN_WORDS) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without the repetitions."""
    words = split_words(texts, EXACT)
    text_of = words.text_of_word()
    # A mark that occurs once stands behind each text, so that no run goes beyond it.
    marks = mix(np.arange(len(texts), dtype=np.uint64) + np.uint64(1 << 40))  # no hash of a short word
    catchers = SquareCatchers(int(words.counts.max(initial=0)))
    catchers.append(np.insert(words.hashes, words.first[1:], marks))
    start, end, period = catchers.runs(min_words)
    text = np.searchsorted(words.first[1:] + np.arange(1, len(texts) + 1), start, side="right")
    start, end = start - text, end - text  # marks do not count

    fields = [start - words.first[text], end - start, period]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    runs = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(
        [pa.array(f, pa.int64()) for f in fields], fields=list(RUNS_TYPE)))

    repeated = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, end, -1)
    kept = np.cumsum(repeated[:-1]) == 0
    # Each kept word brings the space before it, apart from a text's first word, which is never repeated.
    lead = np.ones(len(words.starts), np.int64)
    lead[words.first[:-1][words.counts > 0]] = 0
    edges = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(edges, (words.starts - lead)[kept], 1)
    np.add.at(edges, words.ends[kept], -1)
    chosen = np.cumsum(edges[:-1]) > 0
    sizes = np.bincount(text_of[kept], (words.ends - words.starts + lead)[kept], len(texts))
    return runs, _strings(words.data[chosen], np.concatenate([[0], np.cumsum(sizes)]))


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to documents with a ``text``.

    A run is a stretch of at least ``min_words`` words and two periods in which words
    one period apart are equal, and which no neighbouring word extends. ``runs`` lists
    start (number of its first word, from 0), length and smallest period of each, by
    start, then period. ``collapsed`` is the text with the first period of each run
    alone and single spaces between words. Words are compared byte by byte.

    A null or empty text has no runs and collapses to an empty text. Repeated rows are
    each answered. Other columns stay; one named like an added one gives way.
    """
    docs = docs.drop("runs", "collapsed")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches, limit=TEXT_BYTES):
            yield pa.RecordBatch.from_arrays([*rows.columns, *runs_of_texts(rows["text"], min_words)],
                                             [*rows.schema.names, "runs", "collapsed"])

    return docs.mapInArrow(run, ", ".join(
        [*fields, "runs array<struct<start: long, length: long, period: long>>", "collapsed string"]))
