"""Models by held-out accuracy, packing by its rules, token files by an exact round trip.

All texts here are made up for the tests.
"""

import random
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftlake.llm import class_model, orc_tokens, packing, quality_model
from driftlake.llm.tokens import vocabulary_file


def test_class_model_counts_and_beats_single_words(spark):
    rng = random.Random(4)
    # Nouns and verbs take turns, which only a model of classes can use.
    texts = [" ".join(rng.choice(["dog", "cat", "cow", "hen"] if k % 2 else ["runs", "eats", "sees", "naps"]) for k in range(30)) for _ in range(200)]
    texts += [None, "", "unseen words only", "dog " * 5_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training = docs.where("doc_id < 150")
    words = class_model.count_words(training).cache()
    model = class_model.train(training, words, classes=2, common=5)
    found = class_model.score(docs, words, model).orderBy("doc_id").collect()
    counts = Counter(w for t in texts[:150] for w in [*t.split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for text, row in zip(texts, found):
        tokens = [*(text or "").split(), None]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert row.base_score == pytest.approx(sum(log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens))
    model = class_model.train(training, words, classes=2)
    found = class_model.score(docs, words, model).orderBy("doc_id").collect()
    assert sum(r.score for r in found[150:200]) > 0.8 * sum(r.base_score for r in found[150:200])
    assert class_model.score(docs.limit(0), words, model).count() == 0


def test_words_outside_of_the_clustering_get_classes_by_their_neighbours(spark):
    rng = random.Random(8)
    # Two frequent words of each kind are clustered; rare ones, which all end alike, take turns in the same way.
    kinds = [["the", "a"] * 100 + [f"t{i}x" for i in range(60)], ["dog", "cat"] * 100 + [f"n{i}x" for i in range(60)]]
    texts = [" ".join(rng.choice(kinds[k % 2]) for k in range(40)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = class_model.count_words(docs).cache()
    found = []
    for common in (10, 1_000):  # rare words joined, and held by every task
        model = class_model.train(docs, words, clustered=4, common=common, classes=2)
        new = spark.createDataFrame([(1, "t1x n2x t3x n4x t5x n6x"), (2, "t1x t3x t5x n2x n4x n6x"), (3, "the new1 a new2")], "doc_id long, text string")
        found.append([r.score for r in class_model.score(new, words, model).orderBy("doc_id").collect()])
    assert found[0] == pytest.approx(found[1])
    assert found[0][0] > found[0][1] + 3


def test_class_model_without_training_text(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    words = class_model.count_words(docs.limit(0))
    assert class_model.score(docs, words, class_model.train(docs.limit(0), words)).first().n_known == 0


def test_quality_model_on_held_out_texts(spark):
    rng = random.Random(5)
    good = lambda: " ".join(rng.choice(["river", "stone", "green", "walks", "over"]) for _ in range(40))
    bad = lambda: " ".join(rng.choice(["win$$$", "###", "buy|now"]) for _ in range(40))
    rows = [(i, (good if i % 2 else bad)(), i % 2) for i in range(400)] + [(400, None, None), (401, "", 1), (402, "x " * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights, bias = quality_model.train_on(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    scored = quality_model.score_quality(docs, weights, bias)
    held = scored.where(quality_model.held_out() & (F.col("doc_id") < 400))
    assert held.count() > 40 and held.where("predicted != quality").count() == 0
    assert scored.where("score between 0 and 1").count() == len(rows)


def test_packing_keeps_every_piece_within_capacity(spark):
    rng = random.Random(6)
    lengths = [rng.randint(0, 100) for _ in range(1_500)] + [100] * 50 + [None]
    rows = spark.createDataFrame([(n, "x") for n in lengths], "length int, sequence string")
    found = packing.pack(rows, capacity=100, shard_rows=400).toPandas()
    assert len(found) == len(lengths)
    total = 0
    for _, sequence in found.fillna({"length": 0}).groupby("sequence_id"):
        sequence = sequence.sort_values(["offset", "length"])
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 100
        total += 1
    assert total <= 1.03 * sum(n or 0 for n in lengths) / 100 + 5
    assert packing.pack(rows.limit(0)).count() == 0


def test_long_documents_are_cut_and_others_are_not(spark):
    texts = [None, "one two", "word " * 1_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = vocabulary_file("word_bpe_49k.json")
    rows = packing.token_pieces(docs, vocabulary, capacity=300).orderBy("doc_id", "piece").collect()
    plain = Tokenizer.from_file(vocabulary)
    for i, text in enumerate(texts):
        mine = [r for r in rows if r.doc_id == i]
        assert [x for r in mine for x in r.ids] == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in mine] == [300 * k for k in range(len(mine))]


def test_token_files_give_back_all_ids(spark, tmp_path):
    texts = ["b c", None, "", "long " * 3_000, "b <|endoftext|> c"]
    docs = spark.createDataFrame([(9 - i if i else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    path, vocabulary = str(tmp_path / "tokens"), vocabulary_file("byte_bpe_50k.json")
    orc_tokens.write_tokens(docs, path, vocabulary)
    plain = Tokenizer.from_file(vocabulary)
    stored = {r.doc_id: r.ids for r in orc_tokens.read_tokens(spark, path).collect()}
    assert stored == {9 - i if i else None: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    assert {r.doc_id for r in orc_tokens.read_tokens(spark, path, 6, 7).collect()} == {6, 7}
    digests = orc_tokens.token_digests(orc_tokens.read_tokens(spark, path)).orderBy("doc_id").collect()
    before = 0
    for r in digests:
        assert r.start == before and r.n_tokens == len(stored[r.doc_id])
        before += r.n_tokens
