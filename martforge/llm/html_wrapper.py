"""Main texts of web pages, by a wrapper inferred for each host.

The pages of a host come from one template. Its wrapper is a union-free
regular expression over tags: text slots, optional parts (``?``) and repeated
groups (``+``), with no alternatives. It starts as one page and is aligned with
the next ones; each mismatch makes a part optional or repeated. What the slots
of the wrapper hold over all pages tells articles from menus and notices. A
mark, such as an ``article`` element, is evidence for a part, unless the part
says the same on the host's other pages and the rest of the page says more.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape
from itertools import groupby
from operator import add
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.text import text_slices
from martforge.llm.url_filter import url_parts

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?][^>]*+>""", re.DOTALL
)
MARK = re.compile(r"""(?:class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++)""", re.IGNORECASE)

#: Elements without content, elements whose content is not markup, and elements within a line of text.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title noscript template iframe svg".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
#: The open elements that an opening tag ends: paragraphs before another block, and siblings that may go unclosed.
ENDS = dict.fromkeys(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split(), ("p",)
) | {"li": ("li", "p"), "tr": ("tr",), "td": ("td", "th", "p"), "th": ("td", "th", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "option": ("option",)}
#: Elements around the whole page or article: their classes tell of its layout.
WHOLE = {"html", "body", "main"}
#: Elements, and words in a class, id or role, that mark what is not the article.
ASIDE = set("head nav header footer aside form menu button select dialog".split()) | RAW
ASIDE_WORDS = re.compile(
    r"(?:^|\s|(?<!\bno)(?<!\bhas)(?<!\bwith)(?<!\bwithout)[_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|sidebar|widget"
    r"|nav\w*|menu|breadcrumbs?|header|footer|comments?|respond|disqus|replies|related|share|social|login|search)(?:$|[\s_-])"
)
MAIN = {"article", "main"}
MAIN_WORDS = re.compile(r"(?:^|[\s_-])(?:main|article|article-?body|post-?(?:body|content)|entry-?content|story-?body)(?:$|\s)")

#: Wrappers of one host that one task merges at once.
MERGE_PARTS = 256
#: Elements nested deeper than this count as text of the one around them.
MOST_DEEP = 256
#: A part that fewer than one in so many pages have is content, not template, and leaves the wrapper.
RARE = 16


class Part:
    """One element of a wrapper, and the text in its own slot.

    ``pages`` have it. ``says`` counts the pages for each text (as a hash) that half of them or more have in the slot.
    """

    __slots__ = ("name", "optional", "repeated", "parts", "pages", "chars", "link_chars", "says")

    def __init__(self, name: str):
        self.name, self.optional, self.repeated, self.parts = name, False, False, []
        self.pages, self.chars, self.link_chars, self.says = 1, 0, 0, {}

    def dump(self) -> list:
        return [self.name, self.optional, self.repeated, self.pages, self.chars, self.link_chars, list(self.says.items()), [p.dump() for p in self.parts]]

    @staticmethod
    def load(values: list) -> Part:
        part = Part(values[0])
        _, part.optional, part.repeated, part.pages, part.chars, part.link_chars, says, parts = values
        part.says, part.parts = dict(says), [Part.load(x) for x in parts]
        return part

    def __str__(self) -> str:
        inner = " ".join(["#"] * bool(self.chars) + [str(p) for p in self.parts])
        return (f"{self.name}({inner})" if inner or not self.name else self.name) + "+" * self.repeated + "?" * self.optional


@lru_cache(maxsize=1 << 12)
def _read_tag(text: str) -> tuple[bool, str, str]:
    """Whether a tag closes, its element, and the element's name with its mark. Comments and the like have none."""
    found = TAG.match(text)
    slash, tag, rest = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
    if not tag:
        return False, "", ""
    tag = tag.lower()
    if tag in WHOLE:
        return bool(slash), tag, tag
    words = " ".join(x.strip("\"'").lower() for x in MARK.findall(rest)) if "=" in rest else ""
    return bool(slash), tag, tag + ("!" if words and ASIDE_WORDS.search(words) else "*" if words and MAIN_WORDS.search(words) else "")


@lru_cache(maxsize=64)
def _end_of(tag: str) -> re.Pattern:
    return re.compile(f"</{re.escape(tag)}[^>]*>", re.IGNORECASE)


def scan(html: str) -> Iterator[tuple[str, str]]:
    """The page as ``("open", name)``, ``("close", name)`` and ``("text", characters)``, each element closed once.

    A name is the element's, with ``!`` if its attributes mark it as beside
    the article, or ``*`` if they mark it as the article.
    """
    tags: list[str] = []
    names: list[str] = []
    deeper: list[str] = []
    at, end, search = 0, len(html), TAG.search
    while at < end:
        found = search(html, at)
        start, stop = found.span() if found else (end, end)
        if start > at:
            yield "text", html[at:start]
        if not found:
            break
        at = stop
        closes, tag, name = _read_tag(html[start:stop])
        if not tag:
            continue
        if closes:
            if tag in deeper:
                while deeper.pop() != tag:
                    pass
            elif tag in tags:
                deeper.clear()
                while tags.pop() != tag:
                    yield "close", names.pop()
                yield "close", names.pop()
            continue
        if tag in RAW:
            finish = _end_of(tag).search(html, at)
            at = finish.end() if finish else end
            continue
        if len(tags) >= MOST_DEEP:
            yield "open", "br"
            yield "close", "br"
            if tag not in VOID:
                deeper.append(tag)
            continue
        ended = ENDS.get(tag)
        if ended:
            for i in range(len(tags) - 1, -1, -1):
                if tags[i] in ended:
                    while len(tags) > i:
                        tags.pop()
                        yield "close", names.pop()
                    break
                if tags[i] not in INLINE:
                    break
        yield "open", name
        if tag in VOID:
            yield "close", name
        else:
            tags.append(tag)
            names.append(name)
    while names:
        yield "close", names.pop()


def _join(left: Part, right: Part, total: Callable[[int, int], int] = add) -> Part:
    """One part that both match. ``total`` adds up the pages of the two; for parts of the same pages it is ``max``."""
    left.optional |= right.optional
    left.repeated |= right.repeated
    left.pages = total(left.pages, right.pages)
    says = {text: total(left.says.get(text, 0), right.says.get(text, 0)) for text in left.says | right.says}
    left.says = {text: pages for text, pages in says.items() if 2 * pages >= left.pages}
    left.chars, left.link_chars = left.chars + right.chars, left.link_chars + right.link_chars
    left.parts = align(left.parts, right.parts, total)
    return left


def align(left: list[Part], right: list[Part], total: Callable[[int, int], int] = add) -> list[Part]:
    """One sequence that both match: equal parts are joined, and what only one side has becomes optional."""
    names = [p.name for p in left], [p.name for p in right]
    if names[0] == names[1]:
        return [_join(a, b, total) for a, b in zip(left, right)]
    merged = []
    for kind, a, b, c, d in SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if kind == "equal":
            merged += [_join(x, y, total) for x, y in zip(left[a:b], right[c:d])]
        else:
            for part in left[a:b] + right[c:d]:
                part.optional = True
                merged.append(part)
    return fold(merged)


def merged_wrapper(left: Part, right: Part) -> Part:
    """The wrapper of the pages of both.

    Rare parts go, so it has at most ``RARE`` times as many as a page has on average. :func:`counted_slots` covers what they say.
    """

    def trim(part: Part) -> None:
        part.parts = [inner for inner in part.parts if RARE * inner.pages >= whole.pages]
        for inner in part.parts:
            trim(inner)

    whole = _join(left, right)
    if whole.pages > RARE:
        trim(whole)
    return whole


def fold(parts: list[Part]) -> list[Part]:
    """``parts`` with runs of equal parts, or of equal groups of two or three, as one repeated part."""
    if len({p.name for p in parts}) == len(parts):
        return parts
    for length in (1, 2, 3):
        folded: list[Part] = []
        for part in parts:
            folded.append(part)
            last, before = folded[-length:], folded[-2 * length : -length]
            if len(before) == length and [p.name for p in last] == [p.name for p in before]:
                del folded[-length:]
                for x, y in zip(before, last):
                    _join(x, y, max).repeated = True
        parts = folded
    return parts


def is_aside(name: str) -> bool:
    return name.endswith("!") or name.rstrip("*") in ASIDE


def dull_slots(wrapper: Part) -> set[tuple[str, int | None]]:
    """Slots that are mostly links, as their path and None, and what four in five pages say in a slot, three at least, as path and text.

    Siblings can share a path, so a page's slot is dull only if it is mostly links itself, or says just that.
    """
    dull = set()

    def visit(part: Part, path: str) -> None:
        path = f"{path}/{part.name}"
        if part.chars and 2 * part.link_chars > part.chars:
            dull.add((path, None))
        dull.update((path, text) for text, pages in part.says.items() if pages >= 3 and 5 * pages >= 4 * part.pages)
        for child in part.parts:
            visit(child, path)

    for part in wrapper.parts:
        visit(part, "")
    return dull


class Block:
    """One element of a page: its own text and inner blocks in order, and whether it has text and holds a marked article."""

    __slots__ = ("name", "parts", "chars", "link_chars", "only", "full", "marked")

    def __init__(self, name: str):
        self.name, self.parts = name, []
        self.chars, self.link_chars, self.only, self.full, self.marked = 0, 0, None, False, False

    def inner(self) -> Iterator[Block]:
        return (part for part in self.parts if isinstance(part, Block))


def is_main(name: str) -> bool:
    return name in MAIN or name.endswith("*")


def page_blocks(html: str) -> Block:
    """The page as blocks. Elements within a line are text of the block around them."""
    root = Block("")
    stack, links = [root], 0
    for kind, value in scan(html):
        block = stack[-1]
        if kind == "text":
            block.parts.append(value)
            if not value.isspace():
                block.full, block.chars = True, block.chars + len(value)
                block.link_chars += len(value) * (links > 0)
                block.only = crc32(value.encode("utf-8", "replace"), block.only or 0)
        elif value == "br":
            block.parts.append(" ")
        elif value in INLINE:
            links += (value == "a") * (1 if kind == "open" else -1)
        elif kind == "open":
            stack.append(Block(value))
            block.parts.append(stack[-1])
        else:
            stack.pop()
            block.marked |= block.full and is_main(block.name)
            stack[-1].full |= block.full
            stack[-1].marked |= block.marked
    return root


def page_wrapper(page: Block) -> Part:
    """The wrapper that a single page makes."""
    part = Part(page.name)
    part.chars, part.link_chars = page.chars, page.link_chars
    part.says = {} if page.only is None else {page.only: 1}
    part.parts = fold([page_wrapper(block) for block in page.inner()])
    return part


def marked_articles(block: Block) -> list[Block]:
    """The marked articles in a block that lie in no menu or the like."""
    found = []
    for part in block.inner():
        if part.marked and not is_aside(part.name):
            found += [part] if is_main(part.name) else marked_articles(part)
    return found


def _write(block: Block, path: str, in_main: bool, opened: bool, dull: set[tuple[str, int | None]], out: list[str | None]) -> None:
    """Append the text of a block to ``out``, with None between blocks. ``opened`` reads marked articles within menus and the like too."""
    silent = not in_main and ((path, block.only) in dull or (2 * block.link_chars > block.chars and (path, None) in dull))
    for part in block.parts:
        if isinstance(part, str):
            if not silent:
                out.append(part)
            continue
        out.append(None)
        if not is_aside(part.name) or (in_main and part.name in ("header", "header*")):
            _write(part, f"{path}/{part.name}", in_main, opened, dull, out)
        elif opened and part.marked:
            _write_articles(part, out)
        elif not in_main and part.full and part.name == "article!":
            _write(part, "", True, False, set(), out)
        out.append(None)


def _write_articles(block: Block, out: list[str | None]) -> None:
    """Append the marked articles of a block: what holds the only ones is not beside them."""
    found = marked_articles(block)
    for article in found:
        out.append(None)
        _write(article, "", True, article.name == "main" and not marked_articles(article), set(), out)
    for part in () if found else block.inner():
        if part.marked:
            _write_articles(part, out)
    out.append(None)


def _joined(pieces: list[str | None]) -> str:
    """Blocks joined by an empty line, white space by one space."""
    blocks = ("".join(group) for real, group in groupby(pieces, lambda piece: piece is not None) if real)
    return "\n\n".join(filter(None, (" ".join(unescape(block).split()) for block in blocks)))


def _says_own(block: Block, path: str, dull: set[tuple[str, int | None]], in_main: bool) -> bool:
    """Whether a marked article in a block, or with ``in_main`` the block itself, says anything that isn't dull."""
    if in_main and block.only is not None and (path, block.only) not in dull:
        return True
    return any(
        _says_own(part, f"{path}/{part.name}", dull, in_main or is_main(part.name))
        for part in block.inner()
        if (part.full if in_main else part.marked) and not is_aside(part.name)
    )


def main_text(page: Block, dull: set[tuple[str, int | None]]) -> str:
    """The article of a page.

    It is what the page marks as such, unless that is all ``dull`` on the host
    and the rest says more. The rest is every part outside menus and the like,
    save dull slots, unless nothing else is there. An element that has all the
    text is beside nothing, whatever its class says.
    """
    out: list[str | None] = []
    if marked_articles(page):
        _write_articles(page, out)
    text = _joined(out)
    if text and (not dull or _says_own(page, "", dull, False)):
        return text
    for slots in (dull, set()):
        out = []
        _write(page, "", False, True, slots, out)
        rest = _joined(out)
        if text or rest:
            return max(text, rest, key=len)
    return "\n\n".join(filter(None, (main_text(part, set()) for part in _around(page))))


def _around(block: Block) -> Iterator[Block]:
    """The outermost elements that only a class, or being a form, puts beside the article."""
    for part in block.inner():
        if part.name == "form" or part.name.endswith("!"):
            yield part
        elif part.full and not is_aside(part.name):
            yield from _around(part)


def _learned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host of a slice of pages."""
    for batch in text_slices(batches, "html"):
        found: dict[str, Part] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
            page = page_wrapper(page_blocks(html.as_py() or ""))
            found[host] = merged_wrapper(found[host], page) if host in found else page
        rows = [(host, json.dumps(wrapper.dump()), crc32(f"{host} {batch.num_rows} {i}".encode()) % MERGE_PARTS) for i, (host, wrapper) in enumerate(found.items())]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["host", "wrapper", "part"])


def _merged(group: pa.Table) -> pa.Table:
    group = group.sort_by("wrapper")
    wrappers = (Part.load(json.loads(x.as_py())) for x in group.column("wrapper"))
    whole = next(wrappers)
    for wrapper in wrappers:
        merged_wrapper(whole, wrapper)
    return pa.table({"host": group.column("host")[:1], "wrapper": [json.dumps(whole.dump())]})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` (as JSON) for every host of ``pages`` (``host``, ``html``).

    Tasks align the pages they hold, then wrappers are aligned with each
    other, those of a large host in parts first.
    """
    kind = "host string, wrapper string"
    parts = pages.select("host", "html").mapInArrow(_learned, f"{kind}, part long")
    return parts.groupBy("host", "part").applyInArrow(_merged, kind).groupBy("host").applyInArrow(_merged, kind)


def _slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots of a slice of pages by host and path: once for each text in them, and once with no text for all."""
    for batch in text_slices(batches, "html"):
        found: dict[tuple[str, str, int | None], list[int]] = {}

        def visit(block: Block, path: str) -> None:
            if path and block.only is not None:
                for text in (None, block.only):
                    slot = found.setdefault((host, path, text), [0, 0, 0])
                    if (path, text) not in seen:
                        seen.add((path, text))
                        slot[0] += 1
                    slot[1] += block.chars
                    slot[2] += block.link_chars
            for part in block.inner():
                if part.full:
                    visit(part, f"{path}/{part.name}")

        for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
            seen: set[tuple[str, int | None]] = set()
            visit(page_blocks(html.as_py() or ""), "")
        rows = [(*key, *sums) for key, sums in found.items()]
        if rows:
            kinds = (pa.string(), pa.string(), *[pa.int64()] * 4)
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["host", "path", "said", "pages", "chars", "link_chars"])


def counted_slots(pages: DataFrame) -> DataFrame:
    """``host`` and its ``slots``, dull ones as for :func:`dull_slots`, counted over all its ``pages`` (``host``, ``html``) by path.

    This finds those in rare parts too, which leave the wrapper.
    """
    slots = pages.select("host", "html").mapInArrow(_slots, "host string, path string, said long, pages long, chars long, link_chars long")
    sums = slots.groupBy("host", "path", "said").agg(*(F.sum(name).alias(name) for name in ("pages", "chars", "link_chars")))
    having = F.max(F.when(F.col("said").isNull(), F.col("pages"))).over(Window.partitionBy("host", "path"))
    often = sums.where("said is null or pages >= 3").withColumn("having", having)
    dull = often.where("if(said is null, 2 * link_chars > chars, 5 * pages >= 4 * having)")
    return dull.groupBy("host").agg(F.collect_list(F.struct("path", "said")).alias("slots"))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text`` is the article as the wrapper of the page's host finds it, with
    character references decoded; ``n_chars`` counts its code points.

    A null or empty page has an empty text. Pages with a null URL, or one
    without a host, share a wrapper. Repeated rows are extracted each.
    """
    hosted = pages.select("page_id", "url", "html", url_parts("url")[0].alias("host"))
    known_hosts = host_wrappers(hosted).join(counted_slots(hosted), "host", "left").select(F.col("host").alias("of"), "wrapper", "slots")
    # A shuffle of its own tells Spark how small this is, so that pages of a large host need not meet in one task.
    wrappers = known_hosts.repartition("wrapper")

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, set[tuple[str, int | None]]] = {}
        for batch in text_slices(batches, "html"):
            texts = []
            for host, html, wrapper, slots in zip(*(batch.column(name) for name in ("of", "html", "wrapper", "slots"))):
                key = host.as_py()
                if key not in known:
                    known.clear()  # rows come by host
                    counted = {(slot["path"], slot["said"]) for slot in slots.as_py() or []}
                    known[key] = dull_slots(Part.load(json.loads(wrapper.as_py()))) | counted
                texts.append(main_text(page_blocks(html.as_py() or ""), known[key]))
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    joined = hosted.join(wrappers, hosted["host"] == F.col("of")).select("page_id", "url", "html", "of", "wrapper", "slots")
    return joined.mapInArrow(extracted, f"page_id {kind}, url string, text string, n_chars long")
