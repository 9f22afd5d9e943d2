"""Benchmark passages in training text, found by Wu-Manber multi-pattern search.

Patterns are windows of consecutive benchmark words, and the alphabet is words.
A shift table tells from two words how far the search may jump without missing a
pattern. Where it may not jump, the patterns that end in these two words are
compared word by word. Many stretches of text advance at once in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlake.llm.words import LETTERS_DIGITS, mix, pieces, split_words
from driftlake.session import read_table

WINDOW = 10
#: Bytes of benchmark text that one pass over the documents looks for.
PASS_BYTES = 16 << 20
TABLE_BITS = 20
STRETCH = 128


class WindowIndex:
    """Search tables for all windows of one length."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        """``windows``: word hashes, a row for each; ``items``: the item that holds it."""
        self.windows, owner = np.unique(windows, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([owner.ravel(), items]), axis=1)
        self.items, self.first_item = pairs[1], np.searchsorted(pairs[0], np.arange(len(self.windows) + 1))
        self.length = self.windows.shape[1]
        self.block = min(2, self.length)
        self.shifts = np.full(1 << TABLE_BITS, self.length - self.block + 1, np.int64)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shifts, self.slot(self.windows[:, end - 1], self.windows[:, end]), self.length - 1 - end)
        slots = self.slot(self.windows[:, -self.block], self.windows[:, -1])
        self.by_slot = np.argsort(slots, kind="stable")
        self.slots = slots[self.by_slot]

    def slot(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        both = last if self.block == 1 else before * np.uint64(3) + last
        return (mix(both) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def occurrences(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last word and number of every window that occurs within a text."""
        begin, end = first[:-1] + self.length - 1, first[1:]
        stretches = np.maximum(0, -(-(end - begin) // STRETCH))
        text = np.repeat(np.arange(len(begin)), stretches)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = begin[text] + nth * STRETCH
        stop = np.minimum(at + STRETCH, end[text])
        stopped = []
        while len(at):
            shift = self.shifts[self.slot(hashes[at - 1], hashes[at])]
            stopped.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        at = np.concatenate([np.zeros(0, np.int64), *stopped])
        slots = self.slot(hashes[at - 1], hashes[at]) if len(at) else at
        low, high = np.searchsorted(self.slots, slots), np.searchsorted(self.slots, slots, side="right")
        last = np.repeat(at, high - low)
        window = self.by_slot[np.arange(len(last)) - np.repeat(np.cumsum(high - low) - high, high - low)]
        for back in range(self.length):  # most candidates differ at the first words compared
            same = hashes[last - back] == self.windows[window, self.length - 1 - back]
            last, window = last[same], window[same]
        return last, window


class PatternSet:
    """Windows of all items of a pass; an item shorter than the window is one window."""

    def __init__(self, ids: list[str], texts: list[str], window: int):
        self.ids = np.array(ids, object)
        words = split_words(pa.array(texts, pa.string()), LETTERS_DIGITS)
        lengths = np.minimum(words.counts, window)
        self.indexes = []
        for n in np.unique(lengths[lengths > 0]).tolist():
            items = np.flatnonzero(lengths == n)
            counts = words.counts[items] - n + 1
            item = np.repeat(items, counts)
            start = words.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)
            self.indexes.append(WindowIndex(words.hashes[start[:, None] + np.arange(n)], item))

    def search(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words are hit, and each text's items (text numbers and item numbers)."""
        change, pairs = np.zeros(len(hashes) + 1, np.int64), [np.zeros((2, 0), np.int64)]
        for index in self.indexes:
            last, window = index.occurrences(hashes, first)
            np.add.at(change, last - index.length + 1, 1)
            np.add.at(change, last + 1, -1)
            n = index.first_item[window + 1] - index.first_item[window]
            at = np.repeat(index.first_item[window], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            pairs.append(np.stack([np.searchsorted(first, np.repeat(last, n), side="right") - 1, index.items[at]]))
        text, item = np.unique(np.concatenate(pairs, axis=1), axis=1)
        return np.cumsum(change[:-1]) > 0, text, item


def _spans(hit: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of hit words as flat (start, end) word positions in their text, and each text's bounds in that list."""
    before = np.concatenate([[False], hit[:-1]])
    after = np.concatenate([hit[1:], [False]])
    edge = np.zeros(len(hit) + 1, bool)
    edge[first] = True  # a run ends with its text
    starts = np.flatnonzero(hit & (~before | edge[:-1]))
    ends = np.flatnonzero(hit & (~after | edge[1:]))
    text = np.searchsorted(first, starts, side="right") - 1
    flat = np.stack([starts - first[text], ends + 1 - first[text]], axis=1).ravel()
    return flat, 2 * np.searchsorted(starts, first)


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, pass_bytes: int = PASS_BYTES,
                  keep_text: bool = False) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``item_ids`` to the documents, whose ``text`` is dropped unless ``keep_text``.

    ``hits`` lists start and end word of every run of words that lie in an
    occurrence of a window of ``items`` (item_id, text), alternating; ``item_ids``
    names the items whose windows occur. A null or empty text has no words and
    no hits, and so has an item; items without an id are left out; repeated items
    and documents change nothing. An empty items table gives no hits.
    A column named like an added one gives way.

    Items are dealt into passes of bounded size, so that any number of them can be
    searched: each pass reads the texts once and adds to the hits found so far.
    """
    docs = docs.drop("n_words", "hits", "item_ids")
    named = items.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    size = named.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    passes = max(1, -(-size // pass_bytes))
    kept = [f for f in docs.schema if f.name != "text"]
    found = docs.select(*[f.name for f in kept], "text", F.array().cast("array<int>").alias("hits"),
                        F.array().cast("array<string>").alias("item_ids"))
    for n in range(passes):
        part = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).collect()
        patterns = docs.sparkSession.sparkContext.broadcast(
            PatternSet([r.item_id for r in part], [r.text for r in part], window))
        fields = [*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], *["text string"] * (keep_text or n < passes - 1),
                  "hits array<int>", "item_ids array<string>", *["n_words long"] * (n == passes - 1)]

        def search(batches: Iterator[pa.RecordBatch], patterns=patterns, last=n == passes - 1,
                   with_text=keep_text or n < passes - 1) -> Iterator[pa.RecordBatch]:
            for rows in pieces(batches):
                words = split_words(rows["text"], LETTERS_DIGITS)
                hit, text, item = patterns.value.search(words.hashes, words.first)
                earlier = rows["hits"]
                if len(earlier.flatten()):
                    bounds = np.asarray(earlier.flatten()).reshape(-1, 2)
                    owner = np.repeat(np.arange(len(rows)), np.diff(earlier.offsets) // 2)
                    for (a, b), t in zip(bounds, owner):
                        hit[words.first[t] + a:words.first[t] + b] = True
                flat, cuts = _spans(hit, words.first)
                names = rows["item_ids"].to_pylist()
                for t, i in zip(text.tolist(), item.tolist()):
                    names[t].append(patterns.value.ids[i])
                columns = [rows[f.name] for f in kept] + [rows["text"]] * with_text + [
                    pa.ListArray.from_arrays(cuts.astype(np.int32), flat.astype(np.int32)), pa.array(names, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(
                    columns + [pa.array(words.counts)] * last,
                    [f.name for f in kept] + ["text"] * with_text + ["hits", "item_ids"] + ["n_words"] * last)

        found = found.mapInArrow(search, ", ".join(fields))
    return found


def count_hit_words() -> Column:
    """Number of words in the spans of ``hits``."""
    return F.aggregate(F.transform("hits", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x).cast("long")),
                       F.lit(0).cast("long"), lambda total, x: total + x)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that lie in benchmark passages of ten words, and the items they come from."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = find_passages(docs.select("doc_id", "text"), items).withColumn("item_ids", F.array_sort(F.array_distinct("item_ids")))
    return found.select(
        "doc_id", "n_words", count_hit_words().alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
