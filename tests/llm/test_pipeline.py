"""Stages of the corpus pipeline on small rows. All texts here are made up for the tests."""

from tokenizers import Tokenizer

import corpus_pipeline
from driftlake.llm.tokens import vocabulary_file


def test_packed_sequences_hold_the_ids_of_every_text(spark):
    texts = ["one two three", None, "word " * 5_000, "one two three"]
    docs = spark.createDataFrame([(i % 3, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    plain = Tokenizer.from_file(vocabulary_file("word_bpe_49k.json"))
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == len(sequences.setdefault(r.sequence_id, [])) and r.length == len(r.ids)
        sequences[r.sequence_id] += r.ids
    assert max(map(len, sequences.values())) <= 2_048
    whole = {i: [x for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start) for x in r.ids] for i in (1, 2)}
    assert whole == {i: [*plain.encode(texts[i] or "", add_special_tokens=False).ids, 0] for i in (1, 2)}
    assert [r.ids for r in rows if r.doc_id == 0] == [[*plain.encode(texts[0], add_special_tokens=False).ids, 0]] * 2
