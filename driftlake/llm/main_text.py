"""Main text of web pages by two-pass block rules.

A page is cut into blocks of text. The first pass decides blocks by the share of
their text in links, by their length and by how many of their words are stop
words; standing in an article or main element adds to that share, and there few stop
words, as in code or tables, leave a block undecided. The second pass gives undecided
blocks the label of the nearest decided one in their element.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlake.llm.words import pieces
from driftlake.session import read_table

#: Common function words of English, Spanish, French and German.
STOP_WORDS = frozenset("""
the of and to in is that for it as was with be by on not this are or his from at which but have an had they you were
de la que el en los se del las por un para con no una su al lo como más pero sus le ya o y es
le les des et une du dans qui est pas sur au par plus ce il ne aux ont leur elle sont ou avec se
der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie
""".split())
#: Elements whose text is never shown as text.
HIDDEN = ("script", "style", "noscript", "template", "svg", "head", "iframe", "object", "textarea", "select", "button")
#: Elements that hold page furniture.
FURNITURE = frozenset(("nav", "footer", "aside", "form", "dialog", "menu"))
#: Words in class, id or role that mark furniture, adverts, notices and readers' comments.
MARKS = frozenset("""
ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice popup modal
nav navbar navigation menu breadcrumb breadcrumbs sidebar footer header masthead share sharing social related recommended
newsletter subscribe signup login comment comments respond replies reply disqus discussion widget pagination
""".split())
#: First words of class names that only tell how an element is laid out, such as ``with-sidebar``.
LAYOUT = frozenset("with has no without is hide show".split())
#: Class names of content, and words that make a header part of it, such as ``entry-header``.
CONTENT = frozenset("content main article post entry story body text page title".split())
MAIN = frozenset(("article", "main"))
#: Article and main elements nested deeper than this count as part of the one around them.
DEPTH = 8
INLINE = frozenset("""
a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

SHORT = 70
LONG = 200
LINKED = 0.5
STOPPED = 0.3
SOME_STOPPED = 0.15
#: What standing in an article or main element adds to a block's share of stop words.
MAIN_WEIGHT = 0.1

_PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<hidden>" + "|".join(HIDDEN) + r")\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^<>]*>|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL)
_WORD = re.compile(r"[^\W\d_]+")
_MARKED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


@dataclass
class Block:
    text: str
    linked: int  # characters in links
    furniture: bool
    main: tuple[int, ...]  # numbers of the article and main elements around it, the outermost first


def _names_furniture(names: str) -> bool:
    """Whether the class names, id or role of an element mark it as furniture."""
    found = [name.replace("_", "-").split("-") for name in names.lower().split()]
    if any(len(words) == 1 and words[0] in MARKS for words in found):
        return True
    if any(len(words) == 1 and words[0] in CONTENT for words in found):
        return False
    for first, *others in found:
        marks = MARKS.intersection((first, *others))
        if marks and first not in LAYOUT and not (marks == {"header"} and first in CONTENT):
            return True
    return False


def _is_furniture(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in FURNITURE or (tag == "header" and not in_main):
        return True
    if tag in MAIN or tag == "body" or tag == "html":
        return False
    return any(_names_furniture("".join(m)) for m in _MARKED.findall(attributes))


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, white space made single, character references decoded."""
    out: list[Block] = []
    open_tags: list[tuple[str, bool, tuple[int, ...]]] = []  # tag, inside furniture, article and main elements around
    still_open: Counter[str] = Counter()
    text: list[str] = []
    linked, link, mains = 0, 0, 0

    def close() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            furniture, main = open_tags[-1][1:] if open_tags else (False, ())
            out.append(Block(joined, linked, furniture, main))
        text.clear()
        linked = 0

    for m in _PART.finditer(page):
        if m["text"]:
            text.append(m["text"])
            linked += len(m["text"].strip()) if link else 0
            continue
        tag = (m["tag"] or "").lower()
        if tag == "a":
            link = 0 if m["end"] else 1
        if tag == "br":
            text.append(" ")
        if not tag or tag in INLINE or tag == "br":
            continue
        close()
        if tag in VOID or tag == "p":
            continue
        if m["end"]:
            while still_open[tag]:
                last = open_tags.pop()[0]
                still_open[last] -= 1
                if last == tag:
                    break
        elif not m["attributes"].endswith("/"):
            furniture, main = open_tags[-1][1:] if open_tags else (False, ())
            furniture = furniture or _is_furniture(tag, m["attributes"], bool(main))
            if tag in MAIN and len(main) < DEPTH:
                mains += 1
                main = (*main, mains)
            open_tags.append((tag, furniture, main))
            still_open[tag] += 1
    close()
    return out


def first_pass(block: Block) -> bool | None:
    """Whether a block is main text; None if its length and words do not tell."""
    if block.furniture:
        return False
    length = len(block.text)
    if block.linked > LINKED * length:
        return None if block.main and length < SHORT else False
    if length < SHORT:
        return None if block.main or not block.linked else False
    words = _WORD.findall(block.text.lower())
    stopped = sum(w in STOP_WORDS for w in words) / max(1, len(words)) + MAIN_WEIGHT * bool(block.main)
    if stopped >= STOPPED or (stopped >= SOME_STOPPED and length >= LONG):
        return True
    return False if length >= LONG and not block.main else None


def main_text(page: str | None) -> str:
    """The page's main text, its blocks joined by one space; empty for a null page or one without such text.

    An article in which no block is decided, such as a teaser, is left out. On a page
    without any block of main text, as in a language whose stop words are not known,
    the text of its articles counts, or all text if it has none.
    """
    found = blocks(page or "")
    labels = [first_pass(b) for b in found]
    if True not in labels:
        articles = any(b.main and not b.furniture for b in found)
        labels = [(bool(b.main) or not articles) and not b.furniture and b.linked <= LINKED * len(b.text) for b in found]
    decided: dict[int, list[int]] = {}  # by element; 0 is the page outside all articles
    for i, block in enumerate(found):
        if labels[i] is not None and not block.furniture:
            for element in block.main or (0,):
                decided.setdefault(element, []).append(i)
    kept = []
    for i, block in enumerate(found):
        own = labels[i]
        if own is None:
            near = decided.get(block.main[-1] if block.main else 0)
            if near:  # the nearest decided block; the earlier of two equally near ones
                at = bisect_left(near, i)
                own = labels[min(near[max(at - 1, 0):at + 1], key=lambda j: abs(i - j))]
        if own:
            kept.append(block.text)
    return " ".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page's whole ``html``, and drop ``html``.

    Null and empty pages give an empty text. Other columns are kept, and each
    repeated row is extracted for itself.
    """
    kept = [f for f in pages.schema if f.name not in ("html", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches, "html"):
            texts = [main_text(x) for x in rows["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*[rows[f.name] for f in kept], pa.array(texts, pa.string())], [*[f.name for f in kept], "text"])

    return pages.mapInArrow(run, ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], "text string"]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
