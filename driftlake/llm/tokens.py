"""Subword ids of whole texts from a public tokenizer file, inside Spark tasks.

Byte-pair vocabularies that split text into words first never join text across
the start of a white space run, nor a letter with a sign after it. So a text's
ids are those of its parts, cut at these places. Each distinct part is encoded
once and its ids are copied to wherever it stands. Texts that hold the string of
an added token, such as an end mark, are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driftlake.llm.words import hash_spans, sum_runs, text_bytes

#: Distinct parts that a Python worker remembers between batches.
REMEMBERED = 400_000
#: White space beyond ASCII, as the regular expression library of Arrow reads it.
WIDE_SPACE = r"[\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_GAP, _LETTER, _SIGN = 1, 2, 3
#: White space, letters, and the ASCII signs that never share a token with a letter before them.
_KINDS = np.array([_GAP if b == 32 or 9 <= b <= 13 else _LETTER if chr(b).isalpha() and b < 128
                   else _SIGN if 32 < b < 127 and b != ord("'") and not chr(b).isdigit() else 0 for b in range(256)], np.uint8)
_PLAIN = re.compile(" ?[A-Za-z]+").fullmatch


def vocabulary_file(name: str) -> str:
    """Path of a vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes Arrow text arrays with the tokenizer stored at ``path``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[int, bytes] = {}
        # Wide spaces may merge with ASCII ones next to them, and an added token's string is one id across all cuts.
        added = [re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "(?i)" + "|".join([WIDE_SPACE, *added])

        ids = [self.tokenizer.encode(x, add_special_tokens=False).ids for x in ("a", " a", "A")]
        self.drops_space, self.lowers = ids[0] == ids[1], ids[0] == ids[2]

    def _encode(self, parts: list[str]) -> list[bytes]:
        """Ids of each part. A part of ASCII letters is one word to the vocabulary and needs no splitting."""
        out = [self._word(x) if _PLAIN(x) else None for x in parts]
        rest = [i for i, x in enumerate(out) if x is None]
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([parts[i] for i in rest], add_special_tokens=False)):
            out[i] = np.array(e.ids, "<u4").tobytes()
        return out

    def _word(self, part: str) -> bytes:
        word = part.lstrip() if self.drops_space else part.replace(" ", "\u0120")  # a space as byte-level vocabularies write it
        return array("I", [x.id for x in self.model.tokenize(word.lower() if self.lowers else word)]).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts together, and each text's bounds in them; null is the empty text."""
        texts = texts.fill_null("")
        uncut = pc.match_substring_regex(texts, self.uncut).to_numpy(zero_copy_only=False)
        whole = self._encode(texts.filter(pa.array(uncut)).to_pylist()) if uncut.any() else []
        if whole:
            texts = pc.if_else(pa.array(uncut), "", texts)
        raw, bounds = text_bytes(texts)
        kind = _KINDS[raw]
        cut = np.zeros(len(raw), bool)
        cut[1:] = ((kind[1:] == _GAP) & (kind[:-1] != _GAP)) | ((kind[1:] == _SIGN) & (kind[:-1] == _LETTER))
        cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(raw))[:len(starts)]
        keys, at, part = np.unique(hash_spans(raw, starts, ends), return_index=True, return_inverse=True)
        found = self._look_up(keys.tolist(), raw, starts[at], ends[at])
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = np.frombuffer(b"".join(found), "<u4")
        n = lengths[part]
        sources = np.cumsum(lengths) - lengths
        places = np.cumsum(n) - n
        ids = ids[np.arange(n.sum()) + np.repeat(sources[part] - places, n)]
        counts = sum_runs(n, np.searchsorted(starts, bounds))
        if whole:
            ids, counts = _insert(ids, counts, np.flatnonzero(uncut), whole)
        return ids, np.concatenate([[0], np.cumsum(counts)])

    def _look_up(self, keys: list[int], raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        found = [self.known.get(k) for k in keys]
        new = [i for i, x in enumerate(found) if x is None]
        if new:
            data = raw.tobytes()
            encoded = self._encode([data[s:e].decode("utf-8") for s, e in zip(starts[new].tolist(), ends[new].tolist())])
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
            for i, x in zip(new, encoded):
                found[i] = x
            self.known.update(zip([keys[i] for i in new[:REMEMBERED]], encoded))
        return found


def _insert(ids: np.ndarray, counts: np.ndarray, at: np.ndarray, whole: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Put the ids of texts that were encoded whole in their places."""
    cuts = np.concatenate([[0], np.cumsum(counts)])[at]
    parts, done = [], 0
    for cut, x in zip(cuts, whole):
        parts += [ids[done:cut], np.frombuffer(x, "<u4")]
        done = cut
    counts[at] = [len(x) // 4 for x in whole]
    return np.concatenate([*parts, ids[done:]]), counts


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(path)


def append_id(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` after every text."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
