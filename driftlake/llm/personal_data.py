"""Personal data in text: fixed patterns, and a conditional random field for other spellings.

The patterns find mail addresses, network addresses, card and phone numbers in
their usual form. A linear-chain conditional random field over word shapes adds
spellings that no pattern covers, such as phone numbers without a country code.
It is trained on a small labelled table and decoded by Viterbi for many stretches
of text at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlake.llm.words import pieces
from driftlake.session import read_table

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Made-up sentences that teach the tagger; a tag marks personal data of its kind.
EXAMPLES = """
call <phone>(555) 010-2345</phone> after noon
or by phone <phone>555-010-2345</phone>, she said
tel. <phone>555.010.9876</phone> for help
her number is <phone>555 010 4433</phone>
ring <phone>(020) 555-0101</phone> or write
reach us at <phone>+1 (555) 010-7788</phone> today
fax <phone>+44 20 5550 1234</phone>
mobile <phone>555-010-1199</phone>.
either <phone>(555) 010-6677</phone> or <phone>555-010-8899</phone> works
write to <email>jo.doe@mail.example.com</email> soon
mail <email>ann42@example.org</email>, please
ask <email>jo.doe (at) example.com</email> about it
send it to <email>ann [at] example.org</email> now
contact <email>max(at)example.net</email>.
<email>amy (at) example.com</email>
<email>tom.ray (at) example.org</email> is right
his mail is <email>kim [at] example [dot] com</email> still
write <email>lee (at) example (dot) org</email> first
server <ip>10.20.30.40</ip> is down
from <ip>192.0.2.17</ip> and on
at <ip>198.51.100.7</ip>, port
card <card>4111 1111 1111 1111</card> was used
paid with <card>5500-0000-0000-0004</card> today
number <card>4111111111111111</card> and
in 2024 there were 17 of them
on 2024-05-01 at 10:30 we met
it cost 1,299.00 or 45.50 in all
see pages 112-114 and 230
License, Version 2.0. All rights
chapter 3.2.1 and table 4-5
order 1234567890123456 was sent
item 9876543210987654 the and of
token = "2abc3ff2ca8fb1e4c565" for
between 1990 and 1995, about 300 people
a score of 21-17 and 3-2
room 101 (first floor) or 555
the 100-200 range of 1000 units
from 10 to 20 (at most 30) in all
we met (at noon) on 12 May
build 2024.10.15 of release 7.1.0
10 000 000 people and 250 000 more
article 5 (2) and 12 (3)
code 404 and 0x1f2e3d here
call <phone>5550103344</phone> after noon
my phone is <phone>5550107765</phone> now
tel <phone>02055501234</phone> for help
item 5550103344 was sent
order 5550107765 is ready
part number 555-010-3344-12 is out
serial 555-010-7765 of the pump
invoice 020-5550-1234 and more
from 1914-1918, 1939-1945 and 1950-1953 in all
the years 1803-1815 and 1870-1871
lines 10-20-30 and so on
it ended. The other 12 were. Then all went
A. Some. And more, 17. They said
first | second | third. 14 | fifth | last.
""".strip().splitlines()

_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\s]")
_TAG = re.compile(r"<(\w+)>(.*?)</\1>")
_LABELS = ["O", *[f"{b}-{k}" for k in KINDS for b in "BI"]]
_NEAR = 40
#: Words that announce a number to call, and words that announce a number of another sort.
_CUES = dict.fromkeys("call dial fax mobile phone reach ring tel telephone text".split(), "call") | dict.fromkeys(
    "article batch code id invoice isbn item model order part reference serial ticket version".split(), "refer")
_AT_SIGN = re.compile(r"@|\bat\b")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(c) for c in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _plausible(kind: int, text: str) -> bool:
    """Whether a tagged span holds what its kind needs: an at sign in some spelling, or a right number of digits."""
    if KINDS[kind] == "email":
        return _AT_SIGN.search(text) is not None
    digits = "".join(c for c in text if c in "0123456789")
    if KINDS[kind] == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return len(digits) >= 4 if KINDS[kind] == "ip" else 8 <= len(digits) <= 15


def find_patterns(text: str) -> list[tuple[int, int, int]]:
    """Personal data in its usual form as (kind number, start, end), sorted."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        m = _DOMAIN.match(text, at + 1) if start < at else None
        if m:
            done = m.end()
            found.append((0, start, done))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def _shape(token: str) -> str:
    if token.isascii() and token.isdigit():
        n = len(token)
        return f"d{min(n, 20)}" + ("ok" if 16 <= n <= 19 and luhn(token) else "")
    if token.isalpha():
        return token if token in ("at", "dot") else "a"
    return token


def _observe(text: str, start: int = 0, end: int | None = None) -> tuple[list[tuple[int, int]], list[list[str]]]:
    """Tokens of a stretch and the features of each: shapes of the tokens around it, the spaces
    between them, and the last word within four tokens that announces a number."""
    spans = [m.span() for m in _TOKEN.finditer(text, start, len(text) if end is None else end)]
    shapes = [_shape(text[a:b]) for a, b in spans]
    glued = [i > 0 and spans[i - 1][1] == spans[i][0] for i in range(len(spans))] + [False]
    padded = ["", "", *shapes, "", ""]
    features = []
    cue, cued = "", -9
    for i, (a, b) in enumerate(spans):
        before, own, after = padded[i + 1:i + 4]
        if own == "a" and (found := _CUES.get(text[a:b].lower())):
            cue, cued = found, i
        features.append(["1", f"0{own}", f"-{before}", f"+{after}", f"<{padded[i]}{before}", f">{after}{padded[i + 4]}",
                         f"l{before}{own}{glued[i]}", f"r{own}{after}{glued[i + 1]}",
                         f"c{cue if i - cued <= 4 else ''}{own[0]}"])
    return spans, features


class Tagger:
    """Linear-chain conditional random field with labels for the first and further tokens of each kind."""

    def __init__(self, examples: list[str] = EXAMPLES, epochs: int = 60, rate: float = 0.2, decay: float = 1e-3):
        observed = []
        for line in examples:
            text, marks, last = "", [], 0
            for m in _TAG.finditer(line):
                text += line[last:m.start()]
                marks.append((m[1], len(text), len(text) + len(m[2])))
                text += m[2]
                last = m.end()
            spans, features = _observe(text + line[last:])
            labels = [next((_LABELS.index(f"{'B' if a == s else 'I'}-{k}") for k, s, e in marks if s <= a < e), 0) for a, _ in spans]
            observed.append((features, labels))
        names = sorted({f for features, _ in observed for token in features for f in token})
        self.number = {f: i for i, f in enumerate(names)}
        self.weights = np.zeros((len(names) + 1, len(_LABELS)))  # the last row stands for unseen features
        self.moves = np.zeros((len(_LABELS), len(_LABELS)))
        for i, x in enumerate(_LABELS):  # only a token of the same kind comes before a further one
            for j, y in enumerate(_LABELS):
                if y[0] == "I" and x[1:] != y[1:]:
                    self.moves[i, j] = -1e4
        self.start = np.where([x[0] == "I" for x in _LABELS], -1e4, 0.0)
        random = np.random.default_rng(3)
        for epoch in range(epochs):
            for i in random.permutation(len(observed)):
                self._learn(*observed[i], rate / (1 + epoch / 20), decay)

    def rows(self, features: list[list[str]]) -> np.ndarray:
        return np.array([[self.number.get(f, -1) for f in token] for token in features])

    def _learn(self, features: list[list[str]], labels: list[int], rate: float, decay: float) -> None:
        """One step up the gradient of the labels' log probability."""
        rows = self.rows(features)
        scores = self.weights[rows].sum(1)
        n = len(rows)

        def total(x: np.ndarray, axis: int) -> np.ndarray:
            top = x.max(axis=axis, keepdims=True)
            return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = self.start + scores[0]
        for t in range(1, n):
            ahead[t] = total(ahead[t - 1][:, None] + self.moves, 0) + scores[t]
        for t in range(n - 2, -1, -1):
            back[t] = total(self.moves + scores[t + 1] + back[t + 1], 1)
        everything = total(ahead[-1], 0)
        error = -np.exp(ahead + back - everything)
        error[np.arange(n), labels] += 1
        moved = np.zeros_like(self.moves)
        for t in range(1, n):
            moved -= np.exp(ahead[t - 1][:, None] + self.moves + scores[t] + back[t] - everything)
            moved[labels[t - 1], labels[t]] += 1
        np.add.at(self.weights, rows, rate * error[:, None, :])
        self.weights *= 1 - rate * decay
        self.moves += rate * moved
        self.weights[-1] = 0

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The most probable labels of each sequence of feature rows, by Viterbi over batches of like length."""
        out: list[np.ndarray] = [np.zeros(0, int)] * len(sequences)
        order = sorted((i for i, s in enumerate(sequences) if len(s)), key=lambda i: len(sequences[i]))
        for at in range(0, len(order), 256):
            batch = order[at:at + 256]
            lengths = np.array([len(sequences[i]) for i in batch])
            scores = np.zeros((len(batch), lengths.max(), len(_LABELS)))
            for k, i in enumerate(batch):
                scores[k, :lengths[k]] = self.weights[sequences[i]].sum(1)
            best, came = self.start + scores[:, 0], np.zeros(scores.shape, int)
            final = best.copy()
            for t in range(1, scores.shape[1]):
                ways = best[:, :, None] + self.moves
                came[:, t] = ways.argmax(1)
                best = ways.max(1) + scores[:, t]
                final[lengths > t] = best[lengths > t]
            label = final.argmax(1)
            path = np.zeros(scores.shape[:2], int)
            for t in range(scores.shape[1] - 1, -1, -1):
                on = t < lengths
                path[on, t] = label[on]
                label = np.where(on, came[np.arange(len(batch)), t, label], label)
            for k, i in enumerate(batch):
                out[i] = path[k, :lengths[k]]
        return out


def _stretches(text: str) -> list[tuple[int, int]]:
    """Parts of the text near digits and at signs; personal data of these kinds has no other place."""
    out: list[list[int]] = []
    for m in re.finditer(r"[0-9@]+|[(\[]at[)\]]", text):
        a, b = max(0, m.start() - _NEAR), min(len(text), m.end() + _NEAR)
        if out and a <= out[-1][1]:
            out[-1][1] = b
        else:
            out.append([a, b])
    return [(text.rfind(" ", 0, a) + 1 if a else 0, b if (end := text.find(" ", b)) < 0 else end) for a, b in out]


def find_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int, bool]]]:
    """Spans of each text as (kind number, start, end, by pattern), sorted; the tagger's never touch a pattern's."""
    found = [[(*s, True) for s in find_patterns(t)] for t in texts]
    places, sequences = [], []
    for i, text in enumerate(texts):
        for a, b in _stretches(text):
            spans, features = _observe(text, a, b)
            places.append((i, spans))
            sequences.append(tagger.rows(features))
    for (i, spans), labels in zip(places, tagger.decode(sequences)):
        taken = [s[1:3] for s in found[i]]
        t = 0
        while t < len(labels):
            end = t + 1
            if labels[t]:
                while end < len(labels) and labels[end] == labels[t] + 1:
                    end += 1
                a, b = spans[t][0], spans[end - 1][1]
                kind = (labels[t] - 1) // 2
                if _plausible(kind, texts[i][a:b]) and all(b <= x or y <= a for x, y in taken):
                    found[i].append((kind, a, b, False))
                    taken.append((a, b))
            t = end
    return [sorted(x) for x in found]


def mask_spans(text: str, spans: list[dict]) -> str:
    """Put kinds in brackets in place of spans. Those that overlap give way as one, to the kind of the longest."""
    merged: list[tuple[int, int, dict]] = []
    for s in sorted(spans, key=lambda s: s["start"]):
        start, end = s["start"], s["end"]
        if merged and start < merged[-1][1]:
            start, before, longest = merged.pop()
            end = max(end, before)
            s = max(longest, s, key=lambda x: x["end"] - x["start"])
        merged.append((start, end, s))
    out, done = [], 0
    for start, end, s in merged:
        out += [text[done:start], f"[{s['kind']}]"]
        done = end
    return "".join(out) + text[done:]


SPAN = "struct<kind:string,start:int,end:int,by_pattern:boolean>"


def personal_data(docs: DataFrame, mask: bool = False, examples: list[str] = EXAMPLES) -> DataFrame:
    """Add ``spans``: kind, start, end (code points, end exclusive) and whether a fixed pattern found it.

    Spans are in order of kind (email, ip, card, phone) and start. With ``mask``,
    each span in ``text`` gives way to its kind in brackets, and overlapping ones
    to that of the longest. A null or empty text has no spans and stays as it is;
    other columns are kept, and so are repeated rows. A column named like an added
    one gives way.
    """
    docs = docs.drop("spans")
    held = docs.sparkSession.sparkContext.broadcast(Tagger(examples))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if mask or f.name != "text"]
    kept = [c for c in docs.columns if mask or c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches):
            texts = rows["text"]
            may = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, r"[0-9@]|[(\[]at[)\]]"), False).to_numpy(zero_copy_only=False))
            some = texts.take(pa.array(may)).to_pylist()
            spans: list = [[]] * len(rows)
            for i, found in zip(may.tolist(), find_spans(some, held.value)):
                spans[i] = [{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for k, a, b, p in found]
            columns = {c: rows[c] for c in kept}
            if mask:
                new = texts.to_pylist()
                for i in may.tolist():
                    new[i] = mask_spans(new[i], spans[i])
                columns["text"] = pa.array(new, pa.string())
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(spans, kind)], [*columns, "spans"])

    return docs.mapInArrow(run, ", ".join([*fields, f"spans array<{SPAN}>"]))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the patterns found, and all spans."""
    found = personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    fixed = F.filter("spans", lambda s: s["by_pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
