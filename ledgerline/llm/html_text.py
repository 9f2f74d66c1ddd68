"""Main text of web pages.

Markup and repetition decide together.  What stands in an article or main element is
kept, what stands in menus, footers, adverts, forms, comments and the like is not.
All other text is decided by a suffix array over the pages of its host: token runs
that repeat on pages with different content are boilerplate, the rest is text.

Copies of a page are no evidence of boilerplate.  Pages with equal text count as one,
and a run must stand on two pages that have text of their own besides, which
near-equal pages have not.

The suffix array is a table.  Suffixes that share their first tokens are
neighbours in it, so grouping by host and first tokens finds every repeated run of
at least that length, without bringing a host's pages into one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import saved, ready_for_python, table
from ledgerline.llm.url_filter import url_host

#: Tokens that a run must have to count as repeated.
RUN = 8
#: Least share of a page's tokens that other pages lack, for it to have text of its own.
OWN = 1 / 12

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is not markup.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "xmp"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that never hold the main text.
SIDE = {"nav", "footer", "aside", "form", "head", "select", "button", "dialog", "menu", "svg", "object"}
#: Words of class, id or role that mark such elements.
SIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promoted",
    "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "toolbar",
}
#: Elements that stand inside a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
    "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Parts of a class that tell how a page is laid out, as ``has-sidebar`` or ``comments-open`` do.
LAYOUT = re.compile(r"\b(?:has|with|without|no)[-_]\S+|\S+[-_](?:open|closed|enabled|disabled)\b", re.I)
#: Elements that end without an end tag: those that a start tag closes, and where the search
#: for them stops.
_CELLS, _ROWS = ({"td", "th"}, {"tr", "table"}), ({"tr"}, {"table"})
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": _CELLS,
    "th": _CELLS, "tr": _ROWS, "tbody": _ROWS, "tfoot": _ROWS, "option": ({"option"}, {"select"}),
}
#: A form that holds one of these is the page, not a form to fill in.
PAGE_PARTS = {"h1", "nav", "header", "footer", "main", "article"}
MAIN, OPEN, ASIDE = "main", "open", "aside"


class Page:
    """The elements of a page and its text in order.

    ``flow`` has (element, text), and element -1 where a block ends.  Tags may be
    left open, and the page may end anywhere."""

    def __init__(self, html: str):
        self.names, self.attributes, self.parents = ["html"], [""], [-1]
        self.flow: list[tuple[int, str]] = []
        self.whole_page: set[int] = set()
        self.open, at = [0], 0
        while found := TAG.search(html, at):
            self.flow.append((self.open[-1], html[at:found.start()]))
            at = found.end()
            closing, name = found[1], (found[2] or "").lower()
            if name == "br":
                self.flow.append((self.open[-1], " "))
            elif name and name not in INLINE:
                self.flow.append((-1, ""))
            if name in RAW and not closing:
                end = re.compile(f"</{name}\\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif closing:
                self.end({name}, set())
            elif name and name not in VOID:
                self.start(name, found[3])
        # A tag that the page breaks off in is no text.
        self.flow += [(self.open[-1], re.sub(r"<[a-zA-Z/!][^>]*\Z", "", html[at:])), (-1, "")]

    def end(self, names: set[str], stop: set[str]) -> None:
        """End the innermost open element of ``names``, with all inside it."""
        for k in range(len(self.open) - 1, 0, -1):
            name = self.names[self.open[k]]
            if name in names:
                del self.open[k:]
                return
            if name in stop:
                return

    def start(self, name: str, attributes: str) -> None:
        if name not in INLINE:
            k = len(self.open) - 1
            while self.names[self.open[k]] in INLINE:
                k -= 1
            if self.names[self.open[k]] == "p":
                del self.open[k:]
        if name in IMPLIED_ENDS:
            self.end(*IMPLIED_ENDS[name])
        if name in PAGE_PARTS:
            self.whole_page.update(i for i in self.open if self.names[i] == "form")
        self.parents.append(self.open[-1])
        self.open.append(len(self.names))
        self.names.append(name)
        self.attributes.append(attributes)

    def around_article(self) -> set[int]:
        """The article or main element with most text, and all elements around it."""
        near, sizes = [], {}
        for i, (name, parent) in enumerate(zip(self.names, self.parents)):
            if name in SIDE and i not in self.whole_page or name == "article" and self.is_comment(i):
                near.append(-1)
            elif parent >= 0 and (near[parent] == -1 or name not in ("article", "main")):
                near.append(near[parent])
            else:
                near.append(i)
        for i, text in self.flow:
            if i >= 0 and near[i] > 0:
                sizes[near[i]] = sizes.get(near[i], 0) + len(text)
        at, around = max(sizes, key=sizes.get, default=-1), set()
        while at >= 0:
            around.add(at)
            at = self.parents[at]
        return around

    def is_comment(self, i: int) -> bool:
        """Whether a whole class name of an article says that it is something else."""
        return any(not SIDE_NAMES.isdisjoint((found[2] or found[3] or found[4] or "").lower().split())
                   for found in ATTRIBUTE.finditer(self.attributes[i]))

    def is_side(self, i: int) -> bool:
        """Whether an element that doesn't hold the article holds something else than main text."""
        name = self.names[i]
        if name in ("html", "body", "main"):
            return False
        if name in SIDE:
            return i not in self.whole_page
        if name == "article":
            return self.is_comment(i)
        return any(not SIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", LAYOUT.sub(" ", found[2] or found[3] or found[4] or "").lower()))
                   for found in ATTRIBUTE.finditer(self.attributes[i]))


def page_blocks(html: str) -> list[tuple[str, str]]:
    """The blocks of text of a page in order, as (kind, text).

    ``main`` blocks stand in an article or main element, ``aside`` ones in an
    element that never holds the main text, all others are ``open``.  What stands around the
    article is never ``aside``.  Character references are decoded and white space is single.
    """
    page = Page(html)
    around, kinds = page.around_article(), []
    for i, (name, parent) in enumerate(zip(page.names, page.parents)):
        above = kinds[parent] if i else OPEN
        if above == ASIDE or i not in around and (page.is_side(i) or name == "header" and above != MAIN):
            kinds.append(ASIDE)
        else:
            kinds.append(MAIN if name in ("article", "main") else above)
    blocks: list[tuple[str, str]] = []
    parts: list[str] = []
    kind = OPEN
    for i, text in page.flow:
        if i < 0 or kinds[i] != kind:
            block = " ".join(unescape("".join(parts)).split())
            if block:
                blocks.append((kind, block))
            parts, kind = [], kinds[i] if i >= 0 else kind
        parts.append(text)
    return blocks


def run_key(tokens: list[str]) -> int:
    return int.from_bytes(blake2b("\0".join(tokens).encode("utf-8", "replace"), digest_size=8).digest(), "little",
                          signed=True)


def run_keys(tokens: list[str], run: int) -> list[int]:
    """The key of the run that starts at each token."""
    return [run_key(tokens[i:i + run]) for i in range(len(tokens) - run + 1)]


def all_runs(blocks: list[str], run: int) -> list[int]:
    """The different runs of some blocks taken together; a block shorter than a run is one too."""
    tokens = [block.split() for block in blocks]
    return list({*run_keys([t for block in tokens for t in block], run), *(run_key(b) for b in tokens if len(b) < run)})


def extract_text(pages: DataFrame, run: int = RUN) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html): page_id, url,
    text.  Blocks are joined by line ends; a page without text, or with null html,
    has an empty one."""
    ready_for_python(pages.sparkSession)
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), url_host(F.col("url")).alias("host"),
        F.coalesce(F.col("html"), F.lit("")).alias("html"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, texts, mains, opens, keys, asides = [], [], [], [], [], []
            for html in batch.column("html").to_pylist():
                blocks = page_blocks(html)
                kept = [(kind == MAIN, text) for kind, text in blocks if kind != ASIDE]
                undecided = [text for main, text in kept if not main]
                contents.append(run_key([t for _, text in kept for t in text.split()]))
                texts.append(None if undecided else "\n".join(text for _, text in kept))
                mains.append([main for main, _ in kept] if undecided else None)
                opens.append([text for _, text in kept] if undecided else None)
                keys.append(all_runs(undecided, run))
                asides.append(all_runs([text for kind, text in blocks if kind == ASIDE], run))
            many = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "url", "host")), pa.array(contents, pa.int64()),
                 pa.array(texts, pa.string()), pa.array(mains, pa.list_(pa.bool_())),
                 pa.array(opens, pa.list_(pa.string())), pa.array(keys, many), pa.array(asides, many)],
                ["page_id", "url", "host", "content", "text", "mains", "blocks", "suffixes", "asides"])

    parsed = saved(rows.mapInArrow(parse, "page_id long, url string, host string, content long, text string, "
                                          "mains array<boolean>, blocks array<string>, suffixes array<long>, "
                                          "asides array<long>"), "page-blocks")
    decided = parsed.where("text is not null").select("page_id", "url", "text")
    undecided = parsed.where("text is null")
    if undecided.isEmpty():
        return decided

    # Only runs of undecided text are looked up, on all pages and in all their parts.
    asked = undecided.select("host", F.explode("suffixes").alias("suffix")).distinct()
    places = saved(parsed.select("host", "content", F.explode(F.concat("suffixes", "asides")).alias("suffix"))
                   .join(asked, ["host", "suffix"], "left_semi").distinct(), "page-runs")
    repeated = places.groupBy("host", "suffix").agg(F.count("*").alias("n")).where("n > 1").select("host", "suffix")

    def with_runs(runs: DataFrame) -> DataFrame:
        """Undecided pages with those of ``runs`` that they have."""
        held = places.join(runs, ["host", "suffix"]).groupBy("host", "content").agg(F.collect_list("suffix").alias("runs"))
        return undecided.join(held, ["host", "content"], "left").select(
            "page_id", "url", "host", "content", "mains", "blocks", "runs")

    def find_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [has_own_text(*page, run) for page in zip(*(batch.column(c).to_pylist() for c in ("mains", "blocks", "runs")))]
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("content"), pa.array(own, pa.bool_())],
                                             ["host", "content", "own"])

    own = (with_runs(repeated).mapInArrow(find_own, "host string, content long, own boolean").where("own")
           .unionByName(parsed.where("text != ''").select("host", "content", F.lit(True).alias("own")))
           .select("host", "content").distinct())
    boilerplate = (places.join(own, ["host", "content"], "left_semi").groupBy("host", "suffix")
                   .agg(F.count("*").alias("n")).where("n > 1").select("host", "suffix"))

    def keep_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(*page, run) for page in zip(*(batch.column(c).to_pylist() for c in ("mains", "blocks", "runs")))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return decided.unionByName(with_runs(boilerplate).mapInArrow(keep_text, "page_id long, url string, text string"))


def other_tokens(mains: list[bool], blocks: list[str], runs: list[int] | None, run: int) -> list[list[str]]:
    """The tokens of each block that stand in none of ``runs``; main blocks keep all."""
    tokens = [(i, t) for i, (main, block) in enumerate(zip(mains, blocks)) if not main for t in block.split()]
    covered, found = [False] * len(tokens), set(runs or ())
    for i, key in enumerate(run_keys([t for _, t in tokens], run)):
        if key in found:
            covered[i:i + run] = [True] * run
    kept = [block.split() if main else [] for main, block in zip(mains, blocks)]
    short = {i for i, (main, block) in enumerate(zip(mains, blocks))
             if not main and len(block.split()) < run and run_key(block.split()) in found}
    for (i, token), gone in zip(tokens, covered):
        if not gone and i not in short:
            kept[i].append(token)
    return kept


def has_own_text(mains: list[bool], blocks: list[str], repeated: list[int] | None, run: int = RUN) -> bool:
    """Whether a page has text besides its repeated runs; that of an article counts."""
    own = sum(map(len, other_tokens(mains, blocks, repeated, run)))
    return any(mains) or own >= OWN * sum(len(block.split()) for block in blocks)


def page_text(mains: list[bool], blocks: list[str], boilerplate: list[int] | None, run: int = RUN) -> str:
    """The text of a page without its boilerplate."""
    return "\n".join(" ".join(tokens) for tokens in other_tokens(mains, blocks, boilerplate, run) if tokens)


def extract_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
