"""Main text of web pages, found with a wrapper inferred for each host.

A page is read as nested blocks. Its wrapper is a union-free regular expression over them:
runs of alike blocks, or of alike groups of blocks, become a repeated group. Pages of one
host are then aligned one after the other: blocks that only some have become optional, and text
that differs becomes a slot. The wrapper shows which part of the host's pages holds the article:
an ``article`` or ``main`` element, or else the part that holds most of the text in slots. From each
page that part is taken, without menus, notices, adverts, forms, comments and the like. What looks
like one of these by its name, but holds most of the text, is no such thing and stays.

Tasks first merge the pages they read into one wrapper per host, so a host with very many
pages sends one small row per task. These are merged in two steps.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.tables import read, written

_DROPPED = "script style noscript template svg iframe object textarea select button title"
_HIDDEN = re.compile(rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/])[^>]*/>|<({_DROPPED.replace(' ', '|')})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>\"']*(?:\"[^\"]*\"[^>\"']*|'[^']*'[^>\"']*)*)>|<[!?/][^>]*>")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

_CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_ID = re.compile(r"\bid\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Names that pages of one host share; numbers and topics differ from page to page.
_SHARED = re.compile(r"(?!(?:category|tag|author|term)-)[a-z_-]+")

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open element of the same kind.
_SIBLINGS = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
_BESIDE_TAGS = frozenset("head nav footer aside form menu dialog".split())
#: Words in a class, id or role that mark what stands beside an article.
_BESIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notification popup promo "
    "promotion related reply replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE = ("article", "main")

DEEPEST = 100
MERGED_AT_ONCE = 32
REPEATED, OPTIONAL = 1, 2


class Block:
    """An element that starts a line of its own: its name, and its texts and blocks in order.
    ``beside`` is the word or tag that lets it look like something beside an article, or empty."""

    __slots__ = ("name", "beside", "parts")

    def __init__(self, name: str, beside: str = ""):
        self.name, self.beside, self.parts = name, beside, []


def _clean(text: str) -> str:
    return " ".join(unescape(text).split())


def _name(tag: str, attributes: str, beside: str) -> str:
    """Tag, classes and the word for what stands beside an article, without what only one page has."""
    words = []
    if attributes and tag not in _ARTICLE and tag not in ("html", "body"):
        for kind in (_CLASS, _ID) if tag == "div" else (_CLASS,):
            words += [w for m in kind.findall(attributes) for w in "".join(m).lower().split() if _SHARED.fullmatch(w)]
    return ".".join([tag, *words, *(["!" + beside] if beside else [])])


def parse(html: str) -> Block:
    """The blocks of a page. Missing and stray end tags are borne."""
    root = Block("")
    stack, text = [root], []
    deeper: list[str] = []  # open elements below the deepest block
    skipped = 0  # how many of them are open from the first on that stands beside an article
    html, at = _HIDDEN.sub(" ", html), 0

    def flush() -> None:
        if text:
            words = "" if skipped else _clean("".join(text))
            if words:
                stack[-1].parts.append(words)
            text.clear()

    def close(index: int) -> None:
        flush()
        del stack[index:]

    def look(name: str, attributes: str) -> str:
        """The tag or word that lets an element look like something beside an article, or an empty text."""
        inside = any(b.name.partition(".")[0] in _ARTICLE for b in stack)
        if name in _BESIDE_TAGS or (name == "header" and not inside):
            return name
        if not attributes or name in ("main", "html", "body"):
            return ""
        marks = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower()
        return min(_BESIDE_WORDS.intersection(re.split(r"[^a-z0-9]+", marks)), default="") if marks else ""

    for tag in _TAG.finditer(html):
        text.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name or name in _INLINE:
            continue
        if name in _VOID:
            text.append(" ")
            continue
        if tag[1]:
            if name in deeper:
                flush()
                while deeper.pop() != name:
                    pass
                skipped = skipped if skipped <= len(deeper) else 0
                continue
            index = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name.partition(".")[0] == name), None)
            if index:
                close(index)
                deeper.clear()
                skipped = 0
            else:
                flush()
            continue
        flush()
        beside = look(name, tag[3])
        if deeper or len(stack) == DEEPEST:  # deeper text belongs to the block that is open here
            if name not in _SIBLINGS or not deeper or deeper[-1] != name:
                deeper.append(name)
                skipped = skipped or (len(deeper) if beside else 0)
            continue
        last = stack[-1].name.partition(".")[0]
        if last == "p" or (last in _SIBLINGS and last == name):
            close(len(stack) - 1)
        block = Block(_name(name, tag[3], beside), beside)
        stack[-1].parts.append(block)
        stack.append(block)
    text.append(html[at:])
    flush()
    return root


# A wrapper node is [name, flags, text or None for a slot, characters seen, nodes inside]. A long text is its hash.


def _mark(text: str) -> str:
    return text if len(text) <= 16 else blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def pattern(block: Block) -> list:
    nodes = [["#", 0, _mark(p), len(p), []] if isinstance(p, str) else pattern(p) for p in block.parts]
    return [block.name, 0, "", 0, fold(nodes)]


def _names(nodes: list) -> list[str]:
    return [n[0] for n in nodes]


def fold(nodes: list) -> list:
    """Turn neighbouring repetitions into repeated nodes and groups."""
    out: list = []
    for node in nodes:
        out.append(node)
        while True:
            names = _names(out)
            tail = names[-1]
            back = next((k for k in range(1, len(out)) if names[-1 - k] == tail), 0)
            group = next((k for k in range(1, len(out)) if names[-1 - k] == "(" + " ".join(names[-k:]) + ")"), 0)
            if group:
                _merge_into(out[-1 - group], ["", REPEATED, "", 0, out[-group:]])
                del out[-group:]
            elif back == 1:
                _merge_into(out[-2], out.pop())
                out[-1][1] |= REPEATED
            elif back and names[-2 * back : -back] == names[-back:]:
                first, second = out[-2 * back : -back], out[-back:]
                for a, b in zip(first, second, strict=True):
                    _merge_into(a, b)
                out[-2 * back :] = [["(" + " ".join(names[-back:]) + ")", REPEATED, "", 0, first]]
            else:
                break
    return out


def _merge_into(a: list, b: list) -> None:
    """Generalize node ``a`` until it matches what ``b`` matches, too."""
    a[1] |= b[1]
    a[2] = a[2] if a[2] == b[2] else None
    a[3] += b[3]
    a[4] = align(a[4], b[4])


def align(a: list, b: list) -> list:
    """Match two sequences of nodes by name; what only one has becomes optional."""
    if _names(a) == _names(b):
        for x, y in zip(a, b, strict=True):
            _merge_into(x, y)
        return a
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if a[i][0] == b[j][0] else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i][0] == b[j][0]:
            _merge_into(a[i], b[j])
            out.append(a[i])
            i, j = i + 1, j + 1
        elif j == len(b) or (i < len(a) and best[i + 1][j] >= best[i][j + 1]):
            a[i][1] |= OPTIONAL
            out.append(a[i])
            i += 1
        else:
            b[j][1] |= OPTIONAL
            out.append(b[j])
            j += 1
    return fold(out)


def _beside(node: list) -> str:
    return node[0].partition(".!")[2]


def _weigher(wrapper: list):
    """A function for the text in slots below a node; text that never changes belongs to the
    template. Where nothing changes, as on a single page, all text counts."""

    def weigh(node: list, slots: bool) -> int:
        own = node[3] if node[2] is None or not slots else 0
        return own + sum(weigh(n, slots) for n in node[4])

    slots = weigh(wrapper, True) > 0
    return lambda node: weigh(node, slots)


def article_path(wrapper: list) -> list[str]:
    """Names from the root to the part that holds the article."""
    weight = _weigher(wrapper)
    total = weight(wrapper)

    def marked(node: list, path: list[str], besides: int) -> Iterator[tuple[int, int, list[str]]]:
        for inner in node[4]:
            here = path if inner[0].startswith("(") else [*path, inner[0]]
            tag = inner[0].partition(".")[0]
            aside = besides + bool(_beside(inner))
            if tag not in _ARTICLE:
                yield from marked(inner, here, aside)
            elif not aside or tag == "main" or 2 * weight(inner) > total:  # others are teasers or comments
                yield -aside, weight(inner), here

    found = list(marked(wrapper, [], 0))
    if found:
        return max(found)[2]

    def counted(node: list) -> int:
        return 0 if _beside(node) and 2 * weight(node) <= total else weight(node)

    path, node = [], wrapper
    while node[4]:
        heaviest = max(node[4], key=counted)
        # Paragraphs in a row are one repeated node: their parent is the part that is sought.
        if heaviest[1] & REPEATED or heaviest[0] == "#" or 2 * counted(heaviest) <= sum(map(counted, node[4])):
            break
        path, node = [*path, heaviest[0]], heaviest
    return path


def article_words(wrapper: list, path: list[str]) -> list[str]:
    """Words for what stands beside an article that here name blocks with most of its text."""
    weight = _weigher(wrapper)

    def inside(nodes: list) -> Iterator[list]:
        for node in nodes:
            if node[0].startswith("("):
                yield from inside(node[4])
            else:
                yield node

    parts = [wrapper]
    for name in path:
        parts = [n for p in parts for n in inside(p[4]) if n[0] == name]
    found: Counter = Counter()

    def count(node: list, within: frozenset) -> None:
        for inner in node[4]:
            word = _beside(inner)
            if word and word not in within:
                found[word] += weight(inner)
            count(inner, within | {word})

    for part in parts:
        count(part, frozenset())
    return sorted(w for w, n in found.items() if 2 * n > sum(map(weight, parts)))


def main_text(page: Block, path: list[str], words: list[str] | tuple = ()) -> str | None:
    """Text of the blocks at ``path``, one line each; None where the page has no such part. Blocks
    that stand beside an article are left out, but for those named by one of ``words``."""
    parts = [page]
    for name in path:
        parts = [p for b in parts for p in b.parts if isinstance(p, Block) and p.name == name]
    if not parts:
        return None
    lines: list[str] = []
    stack = [iter(parts)]
    while stack:
        for part in stack[-1]:
            if isinstance(part, str):
                lines.append(part)
            elif len(stack) == 1 or not part.beside or part.beside in words:
                stack.append(iter(part.parts))
                break
        else:
            stack.pop()
    return "\n".join(lines)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, list] = {}
    for batch in batches:
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            found = pattern(parse(html))
            if host in wrappers:
                _merge_into(wrappers[host], found)
            else:
                wrappers[host] = found
    rows = [[host, json.dumps(w)] for host, w in wrappers.items()]
    yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)], names=["host", "wrapper"])


def _combine(table: pa.Table) -> pa.Table:
    first, *rest = (json.loads(w) for w in sorted(table.column("wrapper").to_pylist()))
    for wrapper in rest:
        _merge_into(first, wrapper)
    path = article_path(first)
    lists = [pa.array([names], pa.list_(pa.string())) for names in (path, article_words(first, path))]
    return pa.table([table.column("host").slice(0, 1), pa.array([json.dumps(first)]), *lists], names=["host", "wrapper", "path", "words"])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper as JSON, path of names to the article, words that name parts of it) from (host, html)."""
    kind = "host string, wrapper string, path array<string>, words array<string>"
    partial = pages.where("html is not null").mapInArrow(_learn, "host string, wrapper string")
    some = F.floor(F.spark_partition_id() / MERGED_AT_ONCE).alias("some")
    merged = partial.select("host", "wrapper", some).groupBy("host", "some").applyInArrow(_combine, kind)
    return merged.groupBy("host").applyInArrow(_combine, kind)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, path, words in zip(*(batch.column(c).to_pylist() for c in ("html", "path", "words")), strict=True):
            page = parse(html or "")
            text = main_text(page, path, words) if path is not None else None
            if text is None:
                wrapper = pattern(page)
                path = article_path(wrapper)
                text = main_text(page, path, article_words(wrapper, path)) or ""
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text), one row for each row of ``pages`` (page_id, url and html; other columns
    are not read).

    Text holds one line per block, with single spaces inside it. Null and empty pages, and pages
    without an article, have an empty text. Pages without a host share a wrapper. Repeated rows stay.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", "^[^:/?#]+://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    paths = written(infer_wrappers(pages.select("host", "html")).select("host", "path", "words"), "wrappers")
    found = pages.join(paths, "host", "left").select("page_id", "url", "html", "path", "words")
    return found.mapInArrow(_extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    return extract_text(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
