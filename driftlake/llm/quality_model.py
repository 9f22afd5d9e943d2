"""Text quality from supervised subword embeddings.

Every word and every character n-gram of a text has a learned vector, found by
hash. A text is the mean of its vectors, and a softmax over two classes gives its
quality. The vectors are trained by stochastic gradient descent in numpy on a
bounded sample of labelled texts. As the output is linear in the mean, each
vector is folded into one number before all texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlake.llm.words import NON_SPACE, mix, pieces, split_words, sum_runs
from driftlake.session import read_table

#: Labelled texts that training uses at most, and the bytes that their features may take.
SAMPLE_ROWS = 6_000
SAMPLE_BYTES = 200_000_000
#: Bytes of text whose features are worked out at once; a longer text is still taken whole.
TEXT_BYTES = 1 << 20
BUCKET_BITS = 17
DIMENSIONS = 8
GRAMS = (2, 4)
EPOCHS = 12
RATE = 0.5
#: A text is good from this probability on.
GOOD_FROM = 0.3


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of texts: for one kind of feature after the other, buckets and each text's bounds in them.

    Words give one feature each; character n-grams run over the lower-cased bytes
    with white space as one kind of sign.
    """
    words = split_words(texts, NON_SPACE)
    data, offsets = words.data, words.offsets
    shift = np.uint64(64 - BUCKET_BITS)
    yield (words.hashes >> shift).astype(np.int32), words.first
    # Word pairs count by their pattern alone: one bucket for a word said twice running, one for any other pair.
    again = np.zeros(len(words.hashes), np.int32)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.first[:-1][words.counts > 0]] = 0
    yield again, words.first
    for n in GRAMS:
        code = np.zeros(max(0, len(data) - n + 1), np.uint64)
        for i in range(n):
            code = code * np.uint64(257) + data[i:len(data) - n + 1 + i]
        lengths = np.maximum(np.diff(offsets) - n + 1, 0)
        inside = np.ones(len(code), bool)  # n-grams do not reach into the next text
        for back in range(1, n):
            at = offsets[1:-1] - back
            inside[at[(at >= 0) & (at < len(code))]] = False
        yield (mix(code[inside] + np.uint64(n << 40)) >> shift).astype(np.int32), np.concatenate([[0], np.cumsum(lengths)])


def text_features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct buckets of each text and their shares in it."""
    kinds = list(features(texts))
    out = []
    for i in range(len(texts)):
        found, n = np.unique(np.concatenate([p[b[i]:b[i + 1]] for p, b in kinds]), return_counts=True)
        out.append((found, (n / max(1, n.sum())).astype(np.float32)))
    return out


def labelled_sample(docs: DataFrame, rows: int = SAMPLE_ROWS, size: int = SAMPLE_BYTES) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Features of a repeatable random sample of the labelled texts (``text``, ``label``)."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=TEXT_BYTES):
            found = text_features(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["label"], batch["rank"], pa.array([a.tobytes() for a, _ in found], pa.binary()),
                 pa.array([b.tobytes() for _, b in found], pa.binary())], ["label", "rank", "buckets", "shares"])

    ranked = docs.where("label is not null").select(
        F.col("label").cast("int").alias("label"),
        # By id, too: copies of one text must not enter all together.
        F.xxhash64(*[c for c in docs.columns if c != "label"], F.lit("sample")).alias("rank"), "text")
    many = max(1, ranked.count())
    # The rank is uniform: this bound keeps about ``rows`` rows without sorting the texts.
    chosen = ranked.where(F.col("rank") < F.lit(int(2 ** 64 * min(1.0, rows / many)) - 2 ** 63 - 1))
    out, held = [], 0
    for r in sorted(chosen.mapInArrow(extract, "label int, rank long, buckets binary, shares binary").collect(), key=lambda r: (r.rank, r.label)):
        held += len(r.buckets) + len(r.shares)
        if held > size:
            break
        out.append((r.label, np.frombuffer(r.buckets, np.int32), np.frombuffer(r.shares, np.float32)))
    return out


def fit(sample: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """Train vectors and softmax; returns each bucket's weight and the bias of the log odds of label 1.

    Without texts of both labels the odds are those of the labels alone.
    """
    good = sum(label for label, _, _ in sample)
    bias = float(np.log((good + 0.5) / (len(sample) - good + 0.5)))
    random = np.random.default_rng(7)
    vectors = random.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((2, DIMENSIONS), np.float32)
    offset = np.array([0.0, bias])
    if not 0 < good < len(sample):
        return np.zeros(1 << BUCKET_BITS, np.float32), bias
    steps, step = epochs * len(sample), 0
    for _ in range(epochs):
        for i in random.permutation(len(sample)):
            label, buckets, shares = sample[i]
            rate = RATE * (1 - step / steps)
            step += 1
            mean = shares @ vectors[buckets]
            z = output @ mean + offset
            p = np.exp(z - z.max())
            error = (p / p.sum()).astype(np.float32)
            error[label] -= 1
            back = error @ output
            output -= rate * np.outer(error, mean)
            offset -= 0.1 * rate * error
            # Shares are small; scaling them by their count keeps steps alike for short and long texts.
            vectors[buckets] -= (rate * len(buckets) ** 0.5) * shares[:, None] * back
    return vectors @ (output[1] - output[0]), float(offset[1] - offset[0])


def score_quality(docs: DataFrame, weights: np.ndarray, bias: float, good_from: float = GOOD_FROM) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted`` (1 from ``good_from`` on) to the documents.

    A null or empty text has no features and gets the score of the labels' odds.
    All columns are kept as they are, and repeated rows are each scored.
    A column named like an added one gives way.
    """
    docs = docs.drop("score", "predicted")
    held = docs.sparkSession.sparkContext.broadcast((weights, bias))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = held.value
        for rows in pieces(batches, limit=TEXT_BYTES):
            total, n = 0, 0
            for buckets, bounds in features(rows["text"]):
                total = total + sum_runs(weights[buckets].astype(np.float64), bounds)
                n = n + np.diff(bounds)
            odds = total / np.maximum(n, 1) + bias
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(1 / (1 + np.exp(-odds)))], [*rows.schema.names, "score"])

    return (docs.mapInArrow(run, ", ".join([*fields, "score double"]))
            .withColumn("predicted", (F.col("score") >= good_from).cast("int")))


def held_out() -> Column:
    """A fifth of all documents, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit to the labelled documents that are not held out; labels without a value are left out."""
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    return fit(labelled_sample(docs.where(~held_out()).select("doc_id", "text").join(known, "doc_id")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with a model of four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    weights, bias = train_on(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, weights, bias).select("doc_id", held_out().alias("held_out"), "score", "predicted")
