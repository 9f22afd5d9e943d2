"""Class-based n-gram language model with classes found by exchange clustering.

Each word has a class. A text's probability is that of its sequence of classes,
each given the one before, times that of every word within its class. The words
that occur most often are clustered by moving single words between classes while
that raises the probability of the class sequence. Every other word of the training
text then joins the class that makes its neighbours most probable. Words that the
training text lacks have classes by their last character, and words that occur once
stand in for them. Counts cover all training text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlake.llm.words import NON_SPACE, mix, pieces, split_words, sum_runs
from driftlake.session import read_table, scratch_dir

#: Words that are clustered by exchange, before all others are placed; the table of their pairs is at most its square in size.
CLUSTERED_WORDS = 2_000
#: Words whose counts and classes every task holds; those of rarer ones are joined.
COMMON_WORDS = 200_000
CLASSES = 60
PASSES = 4
#: Weight of the plain class frequencies in class transitions.
SMOOTHING = 5.0
#: Stands for the end of a text; hashes of words are scattered over 64 bits.
END = np.uint64(0x454E44)
#: Classes of unseen words: by a letter or other sign, full stop, comma, digit or symbol at their end.
ENDINGS = 4
_ENDING = np.array([1 if chr(b) in ".!?" else 2 if chr(b) in ",;:" else 3 if b < 128 and not chr(b).isalpha() else 0
                    for b in range(256)], np.int64)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, the bounds of texts, and the kind of each word's ending."""
    words = split_words(texts, NON_SPACE)
    kinds = _ENDING[words.data[words.ends - 1]] if len(words.ends) else np.zeros(0, np.int64)
    return (np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first)),
            np.insert(kinds, words.first[1:], 0))


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in ``text``, as ``word`` (hash), ``kind`` (of ending) and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches):
            tokens, _, kinds = _tokens(rows["text"])
            found, at, n = np.unique(tokens, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(kinds[at]), pa.array(n)], ["word", "kind", "n"])

    return (docs.select("text").mapInArrow(count, "word long, kind long, n long")
            .groupBy("word").agg(F.first("kind").alias("kind"), F.sum("n").alias("n")))


def cluster(pairs: np.ndarray, counts: np.ndarray, classes: int, passes: int = PASSES) -> np.ndarray:
    """Exchange clustering of words 0 to ``len(counts) - 1``.

    ``pairs`` counts neighbours; its further rows and columns are fixed classes.
    Words start in classes by frequency and move, one at a time, to the class that
    raises the likelihood of the class sequence most. Returns each word's class.
    """
    words, fixed = len(counts), len(pairs) - len(counts)
    of = np.concatenate([np.arange(words) % classes, classes + np.arange(fixed)])
    total = classes + fixed
    grid = np.zeros((total, total))
    np.add.at(grid, (of[:, None], of[None, :]), pairs)

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-12))

    links = []
    for w in range(words):
        after, before = np.flatnonzero(pairs[w]), np.flatnonzero(pairs[:, w])
        links.append((after[after != w], before[before != w], pairs[w, w]))
    for _ in range(passes):
        moved = 0
        for w in np.argsort(-counts, kind="stable"):
            after, before, own = links[w]
            right = np.bincount(of[after], pairs[w, after], total)
            left = np.bincount(of[before], pairs[before, w], total)
            old = of[w]
            grid[old] -= right
            grid[:, old] -= left
            grid[old, old] -= own
            rows, columns = grid.sum(1)[:classes], grid.sum(0)[:classes]
            r, c = np.flatnonzero(right), np.flatnonzero(left)
            across, down = grid[:classes][:, r], grid[c][:, :classes]
            gain = (f(across + right[r]) - f(across)).sum(1) + (f(down + left[c][:, None]) - f(down)).sum(0)
            k = np.arange(classes)
            same = grid[k, k]
            gain += (f(same + right[k] + left[k] + own) - f(same + right[k]) - f(same + left[k]) + f(same))
            gain -= f(rows + right.sum() + own) - f(rows) + f(columns + left.sum() + own) - f(columns)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            moved += new != old
            of[w] = new
            grid[new] += right
            grid[:, new] += left
            grid[new, new] += own
        if not moved:
            break
    return of[:words]


@dataclass
class ClassModel:
    """What tasks need to score texts; sizes are bounded by the number of common words and of classes."""

    common: np.ndarray  # sorted word hashes
    counts: np.ndarray
    class_of: np.ndarray  # of common words
    emission: np.ndarray  # log10 of count + 0.5 over this gives a word's probability in its class
    transition: np.ndarray  # log10 probabilities
    tokens: int
    distinct: int
    classes: DataFrame | None  # ``word`` and ``class`` of all words that are not common; tasks do not get it

    def look_up(self, tokens: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count (-1 if it is not common) and class."""
        at = np.minimum(np.searchsorted(self.common, tokens), len(self.common) - 1)
        known = self.common[at] == tokens
        return np.where(known, self.counts[at], -1), np.where(known, self.class_of[at], len(self.transition) - ENDINGS + kinds)


def _place(docs: DataFrame, word: np.ndarray, group: np.ndarray, placed: np.ndarray, grid: np.ndarray) -> DataFrame:
    """Give each word that has no class yet the one in which its occurrences are most probable.

    ``word`` are known hashes with their classes ``group``, final ones where ``placed``;
    ``grid`` counts neighbouring classes. Returns ``word``, ``n`` and ``class``.
    """
    total, classes = len(grid), len(grid) - 1 - ENDINGS
    held = docs.sparkSession.sparkContext.broadcast((word, group, placed))
    moves = np.log(_transitions(grid))
    # A word's neighbours after it count in the first rows, those before it in the others.
    worth = np.concatenate([moves[:classes].T, moves[:, :classes]])
    mass = np.log(np.maximum(grid.sum(0)[:classes], 0.5))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, group, placed = held.value
        for rows in pieces(batches):
            tokens, _, kinds = _tokens(rows["text"])
            at = np.minimum(np.searchsorted(word, tokens), len(word) - 1)
            known = word[at] == tokens
            c = np.where(known, group[at], classes + 1 + kinds)
            i = np.flatnonzero(~(known & placed[at]))  # an end follows every text, so each of these has a next token
            before = np.concatenate([[classes], c[:-1]])[:len(c)]
            found, which = np.unique(tokens[i], return_inverse=True)
            near, n = np.unique(np.concatenate([which * 2 * total + c[i + 1], which * 2 * total + total + before[i]]), return_counts=True)
            bounds = np.searchsorted(near, np.arange(len(found) + 1) * 2 * total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.ListArray.from_arrays(bounds.astype(np.int32), n * 2 * total + near % (2 * total))], ["word", "near"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lists = rows["near"]
            near = lists.flatten().to_numpy()
            row = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy()))
            seen = np.bincount(row * 2 * total + near % (2 * total), near // (2 * total), len(rows) * 2 * total).reshape(-1, 2 * total)
            n = seen[:, :total].sum(1)
            best = (seen @ worth - n[:, None] * mass).argmax(1)
            yield pa.RecordBatch.from_arrays([rows["word"], pa.array(n.astype(np.int64)), pa.array(best)], ["word", "n", "class"])

    return (docs.select("text").mapInArrow(look, "word long, near array<long>")
            .groupBy("word").agg(F.flatten(F.collect_list("near")).alias("near"))
            .mapInArrow(choose, "word long, n long, class long"))


def _transitions(grid: np.ndarray) -> np.ndarray:
    share = (grid.sum(0) + 0.5) / (grid.sum() + 0.5 * len(grid))
    return (grid + SMOOTHING * share) / (grid.sum(1, keepdims=True) + SMOOTHING)


def _rarer_tokens(tokens: np.ndarray, codes: np.ndarray, end: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places of rarer words (code below 0), and for each: its hash, the next word's key, both codes and the code before.

    A common word's class needs no join: its key is a small scattered number that no word has as its hash.
    """
    at = np.flatnonzero(codes < 0)  # an end follows every text, so each of these has a next token
    before = np.where(at > 0, codes[at - 1], end)
    following = np.where(codes[at + 1] < 0, tokens[at + 1], tokens[at] & np.uint64(0xFFFF))
    return at, [tokens[at].view(np.int64), following.view(np.int64), codes[at], codes[at + 1], before]


def _join_classes(pairs: DataFrame, rarer: DataFrame, classes: int) -> DataFrame:
    """Add count and class of both words to pairs with ``left``, ``right`` and their codes.

    A code is that of a common word, or -1 less the kind of a rarer word's ending.
    """
    for side in ("left", "right"):
        known = rarer.select(F.col("word").alias(side), F.col("n").alias(f"{side}_n"), F.col("class").alias(f"{side}_class"))
        code = F.col(f"{side}_code")
        pairs = (pairs.join(known, side, "left")
                 .drop(side)
                 .withColumn(f"{side}_n", F.coalesce(f"{side}_n", F.lit(0)))
                 .withColumn(f"{side}_class", F.when(code >= 0, code).otherwise(F.coalesce(f"{side}_class", F.lit(classes) - code))))
    return pairs


def _count_transitions(docs: DataFrame, word: np.ndarray, code: np.ndarray, rarer: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows each other one.

    ``code`` is a common word's class, plus the number of classes times 1 + kind of
    ending if the word occurs once. Such words count for their own class and for
    that of unseen words with their ending.
    """
    total = classes + 1 + ENDINGS
    codes = total * (1 + ENDINGS)
    held = docs.sparkSession.sparkContext.broadcast((word, code))
    fields = ["left long", "right long", "left_code long", "right_code long", "before long", "times long"]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, code = held.value
        for rows in pieces(batches):
            tokens, _, kinds = _tokens(rows["text"])
            at = np.minimum(np.searchsorted(word, tokens), len(word) - 1)
            right = np.where(word[at] == tokens, code[at], -1 - kinds)
            left = np.concatenate([[classes], right[:-1]])[:len(right)]
            common = (left >= 0) & (right >= 0)
            pair, n = np.unique(left[common] * codes + right[common], return_counts=True)
            key, none = pair & 0xFFFF, np.full(len(pair), -1)
            at, rare = _rarer_tokens(tokens, right, classes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in zip((key, key, pair // codes, pair % codes, none, n), (*rare, np.ones(len(at), np.int64)))],
                [f.split()[0] for f in fields])

    def side(rows: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
        """Classes, and those of unseen words for which a word stands in, or -1."""
        code, n = rows[f"{name}_code"].to_numpy(), rows[f"{name}_n"].to_numpy()
        once = np.where(code < 0, np.where(n == 1, -code, 0), code // total)
        return rows[f"{name}_class"].to_numpy() % total, np.where(once > 0, classes + once, -1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid = np.zeros(total * total, np.int64)
        for rows in batches:
            times, before = rows["times"].to_numpy(), rows["before"].to_numpy()
            left, right = side(rows, "left"), side(rows, "right")
            first = np.where(before >= 0, before % total, -1), np.where(before >= total, classes + before // total, -1)
            for x, y in ((left, right), (first, left)):
                for a in x:
                    for b in y:
                        some = (a >= 0) & (b >= 0)
                        np.add.at(grid, a[some] * total + b[some], times[some])
        pair = np.flatnonzero(grid)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(grid[pair])], ["pair", "n"])

    found = (_join_classes(docs.select("text").mapInArrow(follow, ", ".join(fields)), rarer, classes)
             .mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    grid = np.zeros(total * total)
    grid[found["pair"].to_numpy()] = found["n"].to_numpy()
    return grid.reshape(total, total)


def train(docs: DataFrame, words: DataFrame, clustered: int = CLUSTERED_WORDS, common: int = COMMON_WORDS,
          classes: int = CLASSES) -> ClassModel:
    """Fit the model to the texts of ``docs``, whose word counts are ``words``."""
    spark = docs.sparkSession
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    # The words held by tasks are those above a count that at most ``common`` words pass.
    levels = sorted(((r.n, r["count"]) for r in words.groupBy("n").count().collect()), reverse=True)
    least, held = 1 + max((n for n, _ in levels), default=0), 0
    for n, many in levels:
        held += many
        if held > common:
            break
        least = n
    held_too = (F.col("n") >= least) | (F.col("word") == int(END))
    table = words.where(held_too).toArrow()
    word = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(word)
    word, count, kind = word[order], table["n"].to_numpy()[order], table["kind"].to_numpy()[order]
    if END not in word:  # no training text at all
        at = np.searchsorted(word, END)
        word, count, kind = np.insert(word, at, END), np.insert(count, at, 0), np.insert(kind, at, 0)
    top = np.lexsort((word, -count))
    top = top[word[top] != END][:clustered]
    symbol = np.full(len(word), -1)
    symbol[top] = np.arange(len(top))
    end, size = len(top), len(top) + 1 + ENDINGS
    symbol[word == END] = end
    symbol = np.where(symbol < 0, end + 1 + kind, symbol)
    held_words = spark.sparkContext.broadcast((word, symbol))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, symbol = held_words.value
        for rows in pieces(batches):
            tokens, first, kinds = _tokens(rows["text"])
            at = np.minimum(np.searchsorted(word, tokens), len(word) - 1)
            s = np.where(word[at] == tokens, symbol[at], end + 1 + kinds)
            before = np.concatenate([[end], s[:-1]])[:len(s)]  # an end stands before every text
            pair, n = np.unique(before * size + s, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    found = docs.select("text").mapInArrow(neighbours, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    pairs = pairs.reshape(size, size)
    classes = max(1, min(classes, len(top)))
    of = np.concatenate([cluster(pairs, count[top], classes), classes + np.arange(1 + ENDINGS)])
    grid = np.zeros((classes + 1 + ENDINGS,) * 2)
    np.add.at(grid, (of[:, None], of[None, :]), pairs)
    class_of = of[symbol]
    path = scratch_dir(spark, "word-classes")
    _place(docs, word, class_of, symbol <= end, grid).write.parquet(path)
    placed = spark.read.parquet(path)
    common_too = placed.where(F.col("n") >= least).toArrow()
    class_of[np.searchsorted(word, common_too["word"].to_numpy().view(np.uint64))] = common_too["class"].to_numpy()
    rarer = placed.where(F.col("n") < least)
    once = (count == 1) & (word != END)
    grid = _count_transitions(docs, word, class_of + len(grid) * np.where(once, 1 + kind, 0), rarer, classes)
    # Probabilities in a class have the count plus a half over all of these. An unseen word is as probable as one of those that stand in for it.
    mass = np.bincount(class_of, count + 0.5, len(grid))
    for r in rarer.groupBy("class").agg(F.sum(F.col("n") + 0.5).alias("m")).collect():
        mass[r["class"]] += r.m
    mass[classes + 1:] += 0.5
    for r in words.where((F.col("n") == 1) & (F.col("word") != int(END))).groupBy("kind").count().collect():
        mass[classes + 1 + r.kind] += 0.5 * r["count"]
    return ClassModel(word, count, class_of, np.log10(np.maximum(mass, 0.5)), np.log10(_transitions(grid)), totals.n, totals.v,
                      rarer.select("word", "class"))


def score(docs: DataFrame, words: DataFrame, model: ClassModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to the documents and drop ``text``.

    ``score`` is the model's log10 probability of the text and its end,
    ``base_score`` that of the same tokens drawn independently, and ``n_known``
    counts the tokens that occur in the training text. A null text counts as
    empty and has the end alone. Every row is scored, repeated ones too; other
    columns may hold anything and are kept. A column named like an added one gives way.
    """
    docs = docs.drop("n_tokens", "n_known", "base_score", "score")
    held = docs.sparkSession.sparkContext.broadcast(replace(model, classes=None))
    kept = [c for c in docs.columns if c != "text"]
    sums = ["n_tokens long", "n_known long", "logs double", "parts double"]
    fields = ["_row long", "left long", "right long", "left_code long", "right_code long", "before long", "times long", *sums]

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = held.value
        end = m.class_of[np.searchsorted(m.common, END)]
        for rows in pieces(batches):
            tokens, first, kinds = _tokens(rows["text"])
            count, group = m.look_up(tokens, kinds)
            right = np.where(count >= 0, group, -1 - kinds)
            left = np.concatenate([[end], right[:-1]])[:len(right)]
            common = (left >= 0) & (right >= 0)
            parts = np.where(common, m.transition[left, right], 0) - np.where(right >= 0, m.emission[group], 0)
            logs = np.where(count >= 0, np.log10(np.maximum(count, 0) + 0.5), 0)
            row = rows["_row"].to_numpy()
            n = len(row)
            # A row of sums for each text, with a scattered key that times 0 makes harmless, and a row for each rarer word between its neighbours.
            at, rare = _rarer_tokens(tokens, right, end)
            text = np.repeat(np.arange(n), np.diff(first))[at]
            same = mix(tokens[at] + mix(tokens[at + 1] + mix((rare[-1] + ENDINGS).astype(np.uint64))))
            order = np.lexsort((same, text))
            new = np.flatnonzero(np.concatenate([[True], (np.diff(text[order]) != 0) | (np.diff(same[order]) != 0)])) if len(at) else at
            times = np.diff(np.append(new, len(at)))
            new = order[new]
            key, none, zeros = row & 0xFFFF, np.zeros(n, np.int64), np.zeros(len(new))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (
                (row, row[text[new]]), *zip((key, key, none, none, none), (x[new] for x in rare)), (none, times),
                (np.diff(first), zeros.astype(np.int64)), (sum_runs((count > 0), first), zeros.astype(np.int64)),
                (sum_runs(logs, first), zeros), (sum_runs(parts, first), zeros))], [f.split()[0] for f in fields])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = held.value
        for rows in batches:
            left, right, n, before, times = (rows[c].to_numpy() for c in ("left_class", "right_class", "left_n", "before", "times"))
            parts = m.transition[left, right] + np.where(before >= 0, m.transition[before, left], 0) - m.emission[left]
            yield pa.RecordBatch.from_arrays(
                [rows["_row"], rows["n_tokens"], pa.array(rows["n_known"].to_numpy() + times * (n > 0)),
                 pa.array(rows["logs"].to_numpy() + times * np.log10(n + 0.5)), pa.array(rows["parts"].to_numpy() + times * parts)],
                ["_row", *[f.split()[0] for f in sums]])

    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    rarer = words.select("word", "n").join(model.classes, "word")
    found = (_join_classes(numbered.select("_row", "text").mapInArrow(start, ", ".join(fields)), rarer, len(model.transition) - 1 - ENDINGS)
             .mapInArrow(finish, ", ".join(["_row long", *sums]))
             .groupBy("_row").agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                                  F.sum("logs").alias("_logs"), F.sum("parts").alias("_parts")))
    spread = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    return (numbered.select("_row", *kept).join(found, "_row")
            .select(*kept, "n_tokens", "n_known", (F.col("_logs") - F.col("n_tokens") * spread).alias("base_score"),
                    (F.col("_logs") + F.col("_parts")).alias("score")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of four fifths of them; the rest is held out."""
    docs = (read_table(spark, folder, "documents")
            .select("doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1).alias("held_out"), "text"))
    training = docs.where(~F.coalesce("held_out", F.lit(False)))
    path = scratch_dir(spark, "word-counts")
    count_words(training).write.parquet(path)
    words = spark.read.parquet(path)
    model = train(training, words)
    return score(docs, words, model).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                                            "base_score", "score")
