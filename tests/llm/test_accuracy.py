"""How well learned and proven decisions hold on rows that they have not seen."""

import random
from fractions import Fraction
from math import comb

from driftlake.llm import quality_rules
from driftlake.llm.personal_data import EXAMPLES, KINDS, Tagger, find_spans

#: Made-up sentences for the test; braces hold the kind of personal data that stands there.
TRUE = ["Please ring {phone} before Friday", "You can reach the office by telephone at {phone}.", "Fax: {phone}",
        "questions? text {phone} any time", "For refunds write to {email} within a week", "The editor, {email}, replied", "Mail: {email}"]
FALSE = ["The treaty held from 1815-1848 and 1871-1914, then failed", "Spare part 555-014-3321-07 fits model 220",
         "Invoice 5550143321 was paid on 2023-11-30", "Around 12 500 000 people lived there in 1990", "ISBN 978-3-16-148410-0, 240 pages",
         "See sections 4.2.1 to 4.2.9 (at the end)", "They won 3-1, 2-2 and 4-0 at home", "Ticket 20231130 and batch 7781-2290-11 are closed",
         "The range is 1000-1500 m, at most 1750", "Seasons 1998-1999, 2001-2002, 2004-2005 and 2010-2011 were lost"]


def made_up(kind, rng):
    a, b, c = rng.randrange(200, 999), rng.randrange(100, 999), rng.randrange(1000, 9999)
    if kind == "phone":
        return rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"{a}{b}{c}"])
    name = rng.choice(["mia", "noah.berg", "li", "zoe"])
    return rng.choice([f"{name} (at) host{a}.example", f"{name} [at] example.net", f"{name} (at) example (dot) org"])


def test_tagger_on_sentences_that_it_has_not_seen():
    rng = random.Random(5)
    texts, wanted = list(FALSE), [[] for _ in FALSE]
    for _ in range(30):
        for sentence in TRUE:
            kind = "phone" if "{phone}" in sentence else "email"
            value, at = made_up(kind, rng), sentence.index("{")
            texts.append(sentence.replace(f"{{{kind}}}", value))
            wanted.append([(kind, at, at + len(value))])
    assert not set(texts) & set(EXAMPLES)
    found = [[(KINDS[k], a, b) for k, a, b, _ in spans] for spans in find_spans(texts, Tagger())]
    right = sum(len(set(f) & set(w)) for f, w in zip(found, wanted))
    precision, recall = right / sum(map(len, found)), right / sum(map(len, wanted))
    assert precision >= 0.9 and recall >= 0.8, (precision, recall, [(t, f) for t, f, w in zip(texts, found, wanted) if f != w][:10])
    assert found[:len(FALSE)] == wanted[:len(FALSE)]


def counts(lang, repeated_words, n, words=100):
    return [(lang, words, 5 * words, 0, 0, repeated_words)] * n


COUNTS = "lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def test_cutoffs_are_the_strictest_that_good_texts_prove(spark):
    # In "en" one text in 500 repeats 6 % of its words and one in 20 repeats 4 %; "xx" has too few texts to prove anything.
    rows = counts("en", 0, 3776) + counts("en", 6, 8) + counts("en", 4, 200) + counts("xx", 0, 50) + counts(None, 0, 4000)
    labelled = spark.createDataFrame(rows, COUNTS)
    found = {(r.lang, r.rule): r.cutoff for r in quality_rules.proven_cutoffs(labelled, "lang").collect()}

    share, level, n = quality_rules.FALSE_REJECTIONS / 4, quality_rules.ERROR / (4 * 3), 3984
    p = Fraction(share)

    def chance(rejected):
        return sum(comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(rejected + 1))

    rejected = {c: 8 * (c <= 0.06) + 200 * (c <= 0.04) for c in quality_rules.RULES["repeated_words"]}
    proven = [c for c, k in rejected.items() if k < n * share and chance(k) <= level]
    assert found["en", "repeated_words"] == min(proven) == 0.05
    assert found["en", "symbol_share"] == 0.01 and found["en", "long_words"] == 7.0
    assert found[None, "repeated_words"] == 0.01 and not any(lang == "xx" for lang, _ in found)


def test_texts_beyond_a_cutoff_of_their_stratum_fail(spark):
    cutoffs = spark.createDataFrame([("en", "repeated_words", 0.05), (None, "long_words", 6.0)], "lang string, rule string, cutoff double")
    texts = spark.createDataFrame(counts("en", 4, 2) + counts("en", 5, 1) + counts("de", 90, 1) + counts(None, 90, 1) + [(None, 1, 6, 0, 0, 0), ("en", 0, 0, 0, 0, 0)], COUNTS)
    found = [(r.lang, r.n_repeat_words, r.n_words, r.passed) for r in quality_rules.apply_rules(texts, cutoffs, "lang").collect()]
    assert sorted(found, key=str) == sorted([("en", 4, 100, True)] * 2 + [("en", 5, 100, False), ("de", 90, 100, True), (None, 90, 100, True),
                                                                          (None, 0, 1, False), ("en", 0, 0, True)], key=str)
    assert quality_rules.apply_rules(texts, cutoffs.limit(0), "lang").where("not passed").isEmpty()
