"""Operators on text against brute-force versions, on small rows with odd cases.

All texts, names and numbers here are made up for the tests.
"""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from driftlake.llm import decontamination, main_text, near_duplicates, personal_data, quality_rules, sharding
from driftlake.llm.tokens import TextEncoder, vocabulary_file
from driftlake.llm.words import NON_SPACE, hash_word, split_words

LONG = " ".join(f"w{i % 700}" for i in range(30_000))
ODD = [None, "", " \n\t", "one", "Die Straße, die Straße!", "a b a b a b", LONG, LONG, "x" * 300_000]


def lowered(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


def documents(spark, texts, extra="spans string, score string, n string"):
    rows = [(i, t, "en", None, None, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, {extra}")


def test_word_hashes_depend_on_the_word_alone():
    found = split_words(pa.array(["A b", None, "", "  b\na", "x" * 300_000 + " a"]), NON_SPACE)
    assert found.counts.tolist() == [2, 0, 0, 2, 2]
    assert found.hashes.tolist()[:4] == [hash_word("a"), hash_word("b"), hash_word("b"), hash_word("a")]
    assert found.hashes[-1] == hash_word("a")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_by_parts_equals_encoding_whole_texts(name):
    rng = random.Random(1)
    texts = ODD[:7] + ["a  b", "don't we'll", "<|endoftext|>", "a <|endoftext|> b", "x<|startoftext|>y  <|ENDOFTEXT|>"] + [
        "".join(rng.choice(" \n\tab.B1é'") for _ in range(40)) for _ in range(300)]
    ids, bounds = TextEncoder(vocabulary_file(name)).encode(pa.array(texts))
    plain = Tokenizer.from_file(vocabulary_file(name))
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        assert ids[a:b].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_shards_are_contiguous_and_balanced(spark):
    rows = spark.createDataFrame([(i // 3 if i % 3 else None, i % 50 + 1) for i in range(3_000)], "doc_id long, size long")
    found = sharding.byte_balanced_shards(rows, rows["size"], ["doc_id"], 7).toPandas()
    assert len(found) == 3_000
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 100
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert sharding.byte_balanced_shards(rows.limit(0), rows["size"], ["doc_id"]).count() == 0


def test_passages_match_brute_force(spark):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice("the of And to in, a.b is").strip() for _ in range(n)) + " " + " ".join(
        rng.choice(["the", "of", "And", "to,", "in"]) for _ in range(n))
    items = [(1, text(12)), (2, "only three words"), (3, None), (4, ""), (None, "left out item"), (1, "only three words")]
    docs = [*ODD, text(200), items[0][1] + " tail", "x only THREE words only three-words", "only three"]
    clean = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    expected = []
    for d in docs:
        w, hit, found = clean(d), set(), set()
        for i, t in items:
            p = clean(t)
            n = min(4, len(p))
            windows = {tuple(p[k:k + n]) for k in range(len(p) - n + 1)} if n and i is not None else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found.add(str(i))
        expected.append((len(w), len(hit), found))
    table = spark.createDataFrame(items, "item_id long, text string")
    for pass_bytes in (1 << 20, 40):  # one pass, and several
        found = decontamination.find_passages(documents(spark, docs), table, window=4, pass_bytes=pass_bytes)
        rows = found.select("doc_id", "n_words", decontamination.count_hit_words().alias("hit"), "item_ids").orderBy("doc_id").collect()
        assert [(r.n_words, r.hit, set(r.item_ids)) for r in rows] == expected
    assert decontamination.find_passages(documents(spark, docs), table.limit(0)).where("size(hits) > 0").count() == 0


def near_truth(texts, width, percent):
    sets = []
    for t in texts:
        w = words_of(t)
        n = min(width, len(w))
        sets.append({tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if w else set())
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [len(s) for s in sets], [root(i) for i in range(len(sets))]


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    texts = [*ODD, "w1 w2"]
    for base in range(12):
        words = [f"b{base}_{rng.randrange(500)}" for _ in range(150)]
        for _ in range(25):
            new = list(words)
            for _ in range(rng.randrange(6)):
                new[rng.randrange(len(new))] = f"n{rng.random()}"
            texts.append(" ".join(new))
    sizes, groups = near_truth(texts, 3, 85)
    found = near_duplicates.near_duplicates(documents(spark, texts), 3, 85).orderBy("doc_id").collect()
    assert [r.n_shingles for r in found] == sizes
    assert [r.component_id for r in found] == groups
    assert [r.kept for r in found] == [i == g for i, g in enumerate(groups)]


def test_large_groups_that_share_only_their_centre_stay_together(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TASK_ROWS", 60)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(base)]
    for k in range(240):  # each copy is close to the base, and less close to the other copies
        new = list(base)
        for i in random.Random(k).sample(range(40), 5):
            new[i * 5] = f"x{k}_{i}"
        texts.append(" ".join(new))
    _, groups = near_truth(texts, 3, 85)
    assert Counter(groups).most_common(1)[0][1] == len(texts)
    found = near_duplicates.near_duplicates(documents(spark, texts), 3, 85)
    assert found.select("component_id").distinct().count() == 1


def test_no_link_is_lost_in_long_chains(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TASK_ROWS", 20)
    monkeypatch.setattr(near_duplicates, "HUBS", 2)
    # Each text resembles the next one alone; wider steps cut the chain.
    starts = [12 * k + 8 * (k // 30) for k in range(90)]
    texts = [" ".join(f"w{i}" for i in range(a, a + 200)) for a in starts]
    _, groups = near_truth(texts, 3, 85)
    assert len(set(groups)) == 3
    found = near_duplicates.near_duplicates(documents(spark, texts), 3, 85).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == groups


def test_divided_clusters_read_the_texts_no_more_often_than_small_ones(spark, monkeypatch):
    texts = [" ".join(f"w{i}" for i in range(12 * k, 12 * k + 200)) for k in range(90)]
    passed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            passed.add(len(rows))
            yield rows

    def readings(task_rows):
        monkeypatch.setattr(near_duplicates, "TASK_ROWS", task_rows)
        docs = documents(spark, texts).select("doc_id", "text").mapInPandas(counted, "doc_id long, text string")
        before = passed.value
        assert near_duplicates.near_duplicates(docs, 3, 85).select("component_id").distinct().count() == 1
        return (passed.value - before) / len(texts)

    assert readings(20) <= readings(1000) == 2


@pytest.mark.parametrize("trees", [2, 16])
def test_branches_too_large_for_a_task_lose_no_links(spark, monkeypatch, trees):
    # Few trees give each pair few chances to meet; only many trees let branches be branched on without a loss.
    monkeypatch.setattr(near_duplicates, "TREES", trees)
    monkeypatch.setattr(near_duplicates, "MOST_BRANCHINGS", 0 if trees == 2 else 6, raising=False)
    rng = random.Random(5)
    common = list(range(1, 501))  # what all documents share is too little for a link
    sets = []
    for _ in range(90):
        own = [rng.randrange(2 ** 40) for _ in range(350)]
        sets += [common + own, common + own[:-20]]
    rows = [(i, near_duplicates.minwise_tokens(near_duplicates.mix(np.array(s, np.uint64))).tobytes()) for i, s in enumerate(sets)]
    classes = spark.createDataFrame(rows, "doc_id long, tokens binary")

    def reached(task_rows):
        monkeypatch.setattr(near_duplicates, "TASK_ROWS", task_rows)
        links = near_duplicates.candidate_links(classes, 0.85)
        return {r["id"]: r.component for r in near_duplicates.components(links).collect()}

    assert reached(8) == reached(1000)


def test_near_duplicates_of_rows_without_ids_and_of_nothing(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "z y"), (5, None)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(rows).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in found) == Counter(
        {(None, 4, False): 1, (4, 4, True): 2, (None, None, True): 1, (5, 5, True): 1})
    assert near_duplicates.near_duplicates(rows.limit(0)).count() == 0


def test_personal_data_patterns_and_tagger(spark):
    texts = [*ODD[:7], "a.b@c.example.com, 10.0.0.300 10.0.0.3", "4111 1111 1111 1111 or 4111111111111112", "+1 (555) 010-2233!",
             "call (555) 010-2233 today", "x@y@z.example", "jo (at) example.com"]
    found = personal_data.personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    spans = [[(s.kind, texts[r.doc_id][s.start:s.end], s.by_pattern) for s in r.spans] for r in found]
    assert spans[:7] == [[]] * 7
    assert spans[7] == [("email", "a.b@c.example.com", True), ("ip", "10.0.0.3", True)]
    assert spans[8] == [("card", "4111 1111 1111 1111", True)]
    assert spans[9] == [("phone", "+1 (555) 010-2233", True)]
    assert spans[10] == [("phone", "(555) 010-2233", False)]
    assert spans[11] == [("email", "y@z.example", True)]
    assert spans[12] == [("email", "jo (at) example.com", False)]
    masked = personal_data.personal_data(documents(spark, texts), mask=True).where("doc_id = 9").first()
    assert masked.text == "[phone]!" and masked.lang == "en"


def test_masking_keeps_the_text_after_overlapping_spans(spark):
    texts = ["Mail reply+15551234567@mail.example.com before noon, please.", "Or x@10.0.0.3, then 10.0.0.4 and +1.20.30.40.50 today."]
    found = personal_data.personal_data(documents(spark, texts), mask=True).orderBy("doc_id").collect()
    assert [r.text for r in found] == ["Mail [email] before noon, please.", "Or [email], then [ip] and [phone] today."]
    assert {s.kind for s in found[0].spans} == {"email", "phone"}


def test_text_counts_match_brute_force(spark):
    texts = [*ODD, "a b c d e f a b c d e", "a a a a a a a", "# x\ny\n# x\n \n \ny y", "p q r s t p q r s t p q r s t u"]
    rows = quality_rules.measure(documents(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        covered = {k + j for k in range(len(w) - 4) if windows[tuple(w[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text or "")


def test_binomial_bound_is_exact(spark):
    from math import comb

    cases = [(k, n, 0.02) for n in (1, 40, 900) for k in (0, 1, 7) if k < n * 0.02 or k == 0]
    rows = spark.createDataFrame([(float(k), float(n)) for k, n, _ in cases], "k double, n double")
    found = rows.select(quality_rules.binomial_tail(rows["k"], rows["n"], 0.02).alias("p")).collect()
    for (k, n, p), row in zip(cases, found):
        assert row.p == pytest.approx(sum(comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1)), rel=1e-9)


PAGE = """<html><head><title>t</title></head><body><div class="cookie-notice">We use cookies</div><nav><a href=x>Menu</a></nav>
<article><h1>A &amp; B</h1><p>First <b>bold</b>
 text.<p>Second<br>line.<script>var a="</p>";</script><aside>Related</aside></article><div id=comments><p>Nice one</p></div><footer>f"""


def test_main_text_of_pages(spark):
    prose = "It was the best of the days that they had in the house, and all of them were glad to be there with the others."
    pages = [PAGE, None, "", "<p>" + prose + "</p><p>Short.</p><ul><li><a href=x>one link</a></ul>", "<" * 500]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    found = [r.text for r in main_text.extract_main_text(rows).orderBy("page_id").collect()]
    assert found[:4] == ["A & B First bold text. Second line.", "", "", prose + " Short."]


def test_main_text_outside_of_article_elements():
    prose = "It was the best of the days that they had in the house, and all of them were glad to be there with the others."
    teasers = "<article><h3><a href=x>Ten tips</a></h3><p>Read on.</p></article>" * 3
    junk = "<article><p>" + "buy now cheap pills " * 20 + "</p></article>"
    assert main_text.main_text(f"<nav>Menu</nav><div><h1>Title</h1><p>{prose}</p><p>{prose}</p></div>{teasers}{junk}") == f"Title {prose} {prose}"


def test_articles_keep_titles_code_tables_and_other_languages():
    prose = "It was the best of the days that they had in the house, and all of them were glad to be there with the others."
    code, table = "x = f(y) " * 40, "12.5 " * 60
    page = (f'<article><div class="entry-header"><h1>The title</h1></div><p>{prose}</p><pre>{code}</pre>'
            f'<table><tr><td>{table}</td></tr></table></article>')
    assert main_text.main_text(page) == f"The title {prose} {code}{table}".strip()
    assert main_text.main_text(f'<div class="content with-sidebar"><p>{prose}</p></div>') == prose
    furniture = f'<div class="site-header">{prose}</div><div id="comments-area">{prose}</div><div class="ad">{prose}</div>'
    assert main_text.main_text(f"{furniture}<main><p>{prose}</p></main>") == prose
    russian = "Он пришёл домой и увидел, что всё было на месте. " * 8
    assert main_text.main_text(f"<nav>Меню</nav><p>{russian}</p>") == russian.strip()


@pytest.mark.parametrize("broken", ["<a ", "</", "<script ", '<a "', "<p class='", "<article>a", "<!--", "<div>"])
def test_long_malformed_pages_end(broken):
    # With time that grows with the square of the length, each of these pages would take hours.
    assert isinstance(main_text.main_text(broken * 300_000 + "</x>" * 300_000), str)
