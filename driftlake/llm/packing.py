"""Packing documents into sequences of fixed length with a grouping genetic algorithm.

Documents are dealt into shards of bounded size. Several islands evolve
groupings of the same shard independently, and between epochs each island's best
grouping migrates to the next one. A child takes whole well-filled sequences
from one parent, drops the other parent's sequences that share documents with
them, and re-places the displaced documents by best fit.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlake.llm.tokens import append_id, encoder, vocabulary_file
from driftlake.llm.words import pieces
from driftlake.session import read_table, shared_dir

CAPACITY = 2048
SHARD_ROWS = 4_000
ISLANDS = 3
EPOCHS = 2
POPULATION = 4
CHILDREN = 6

Grouping = list[list[int]]  # item numbers of each sequence


class Packer:
    """Evolves groupings of items with the given lengths."""

    def __init__(self, lengths: list[int], capacity: int, seed: int):
        self.lengths, self.capacity, self.random = lengths, capacity, random.Random(seed)

    def fill(self, group: list[int]) -> int:
        return sum(map(self.lengths.__getitem__, group))

    def best_fit(self, groups: Grouping, items: list[int]) -> Grouping:
        """Put each item, in order, into the fullest sequence that still has room for it."""
        by_room: dict[int, list[list[int]]] = {}
        rooms = 0  # bit r is set when a sequence has room r
        for g in groups:
            r = self.capacity - self.fill(g)
            by_room.setdefault(r, []).append(g)
            rooms |= 1 << r
        for i in items:
            need = self.lengths[i]
            fitting = rooms >> need
            if fitting:
                r = need + (fitting & -fitting).bit_length() - 1
                g = by_room[r].pop()
                if not by_room[r]:
                    rooms ^= 1 << r
            else:
                r, g = self.capacity, []
                groups.append(g)
            g.append(i)
            by_room.setdefault(r - need, []).append(g)
            rooms |= 1 << (r - need)
        return groups

    def newcomer(self, noise: float) -> Grouping:
        """Best fit in order of falling length, disturbed by ``noise``."""
        keys = [n * (1 + noise * self.random.random()) for n in self.lengths]
        return self.best_fit([], sorted(range(len(keys)), key=keys.__getitem__, reverse=True))

    def child(self, giver: Grouping, taker: Grouping) -> Grouping:
        full = sorted(giver, key=self.fill, reverse=True)[:max(1, len(giver) // 2)]
        injected = [list(g) for g in full if self.random.random() < 0.5]
        taken = {i for g in injected for i in g}
        kept, displaced = injected, []
        for g in taker:
            if taken.isdisjoint(g):
                kept.append(list(g))
            else:
                displaced += [i for i in g if i not in taken]
        return self.best_fit(kept, sorted(displaced, key=self.lengths.__getitem__, reverse=True))

    def fitness(self, groups: Grouping) -> tuple[int, float]:
        """Fewer sequences first, then fullness concentrated in few of them."""
        return -len(groups), sum((self.fill(g) / self.capacity) ** 2 for g in groups)

    def evolve(self, elites: list[Grouping]) -> Grouping:
        people = elites + [self.newcomer(0.05 * k) for k in range(POPULATION - len(elites))]
        people = sorted(people, key=self.fitness, reverse=True)
        for _ in range(CHILDREN):
            a, b = self.random.sample(range(len(people)), 2)
            people[-1] = self.child(people[a], people[b])
            people.sort(key=self.fitness, reverse=True)
        return people[0]


def _grouping(numbers) -> Grouping:
    groups: dict[int, list[int]] = {}
    for i, n in enumerate(numbers):
        groups.setdefault(n, []).append(i)
    return list(groups.values())


def pack(rows: DataFrame, capacity: int = CAPACITY, shard_rows: int = SHARD_ROWS, islands: int = ISLANDS,
         epochs: int = EPOCHS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 0 to ``capacity``.

    The rows of a sequence lie one after another from offset 0 and never exceed
    ``capacity``. Null lengths count as 0; other columns may hold anything and
    are kept; repeated rows are packed each for itself. An empty table stays
    empty. A column named like an added one gives way. Each shard leaves at most a few part-filled sequences, so the loss
    does not grow with the table's share of large shards.
    """
    shared_dir(rows.sparkSession)
    rows = rows.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    shards = max(1, -(-rows.count() // shard_rows))
    item = F.struct("_row", F.coalesce(F.col("length").cast("int"), F.lit(0)).alias("length"))
    state = (rows.groupBy(F.pmod(F.xxhash64("_row"), F.lit(shards)).alias("shard"))
             .agg(F.sort_array(F.collect_list(item)).alias("items"))
             .select("shard", F.explode(F.array(*map(F.lit, range(islands)))).alias("island"),
                     F.col("items._row").alias("members"), F.col("items.length").alias("lengths"),
                     F.array().cast("array<array<int>>").alias("elites")))
    fields = "shard long, island int, members array<long>, lengths array<int>, numbers array<int>, score double"

    def evolve(epoch: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                numbers, scores = [], []
                for shard, island, lengths, elites in zip(batch.shard, batch.island, batch.lengths, batch.elites):
                    packer = Packer(lengths.tolist(), capacity, zlib.crc32(f"{epoch}:{shard}:{island}".encode()))
                    best = packer.evolve([_grouping(x) for x in elites])
                    out = np.empty(len(lengths), np.int32)
                    for n, group in enumerate(best):
                        out[group] = n
                    numbers.append(out)
                    count, fullness = packer.fitness(best)
                    scores.append(count + fullness / (1 + len(best)))
                yield batch[["shard", "island", "members", "lengths"]].assign(numbers=numbers, score=scores)
        return run

    for epoch in range(epochs):
        if epoch:  # each island keeps its best grouping and receives that of the island before it
            state = (state.select("*", F.explode(F.array("island", (F.col("island") + 1) % islands)).alias("to"))
                     .groupBy("shard", F.col("to").alias("island"))
                     .agg(F.first("members").alias("members"), F.first("lengths").alias("lengths"),
                          F.sort_array(F.collect_list("numbers")).alias("elites")))
        state = (state.repartition("shard", "island")
                 .mapInPandas(evolve(epoch), fields))
    best = state.groupBy("shard").agg(F.max_by(F.struct("members", "lengths", "numbers"), F.struct("score", "island")).alias("b"))

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, members, lengths, numbers in zip(batch.shard, batch.members, batch.lengths, batch.numbers):
                x = pd.DataFrame({"_row": members, "length": lengths, "sequence_id": (int(shard) << 32) + numbers.astype(np.int64)})
                x["offset"] = x.groupby("sequence_id").length.cumsum() - x.length
                yield x[["_row", "sequence_id", "offset"]]

    placed = best.select("shard", "b.*").mapInPandas(places, "_row long, sequence_id long, offset long")
    return rows.join(placed, "_row").drop("_row")


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = 0,
                 keep_ids: bool = True) -> DataFrame:
    """Encode each text, end it with ``end_id`` and cut only longer ones into pieces of ``capacity`` ids.

    Returns doc_id, piece, start, length, ``ids_crc32`` (the checksum of the ids as
    32-bit little-endian integers) and, unless ``keep_ids`` is false, ``ids``. A
    null text counts as empty and gives one piece with the end id; repeated rows
    each give their pieces.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches):
            ids, bounds = append_id(*encoder(vocabulary).encode(rows["text"]), end_id)
            n = np.diff(bounds)
            parts = -(-n // capacity)
            doc = np.repeat(np.arange(len(n)), parts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
            start = piece * capacity
            length = np.minimum(capacity, n[doc] - start)
            cuts = np.append(bounds[doc] + start, len(ids))
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            columns = {"doc_id": rows["doc_id"].take(pa.array(doc)), "piece": pa.array(piece.astype(np.int32)),
                       "start": pa.array(start), "length": pa.array(length), "ids_crc32": pa.array(sums, pa.int64())}
            if keep_ids:
                columns["ids"] = pa.ListArray.from_arrays(cuts.astype(np.int32), ids.astype(np.int32))
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens, with a checksum of each piece's ids."""
    cut = token_pieces(read_table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json"), keep_ids=False)
    return pack(cut).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
