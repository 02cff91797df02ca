"""The main text of web pages, without what surrounds it.

What a page's own markup names as something else goes first: menus, footers, sidebars,
adverts, notices, forms, scripts, reader comments. What is left of a site's template shows
by recurring: element subtrees are hashed, Spark counts with how many different texts around
it each occurs on a host, and those found with many are deleted. An article served under many
addresses has the same text around it each time, so it stays. Headings and paragraphs are never
counted as template on their own, nor is an element that holds the article or lies in it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
NOT_TEXT = frozenset("aside button datalist dialog footer form head iframe nav noscript object script select style svg template textarea title".split())
CONTAINERS = frozenset("center details div dl fieldset figure header ol section table ul".split())
#: Start tags that end an open element of the same kind, unless one of the others lies between.
ENDS_ITSELF = {
    "li": ("ol", "ul"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",),
}
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: How closely an element marks the article: ``main`` is it only where no ``article`` stands.
MAIN, ARTICLE = 1, 2
#: Words in class, id or role that name something other than the article.
OTHER_PARTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promos?|related|replies|search|share|sharing|sidebar|social|"
    r"sponsored|subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE
)


class _Page(HTMLParser):
    """Splits a page into pieces of text, each with the elements that decide about it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        #: Tag, whether its text is dropped, how it belongs to the article (0 if not), first token and container number.
        self.open: list[tuple[str, bool, int, int, int]] = []
        self.tokens: list[str] = []
        self.pieces: list[tuple[str, bool, tuple[int, ...]]] = []
        self.subtrees: list[int | None] = []
        #: Per container, how it belongs to the article, and the sum of the text hashes before it, then of those in it.
        self.within: list[int] = []
        self.inside: list[int] = []
        self.marked = self.text_sum = 0
        self.feed(html)
        self.close()
        self._close_from(0)
        self.subtrees = [None if within and within == self.marked else subtree for subtree, within in zip(self.subtrees, self.within, strict=True)]

    def _close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            tag, _, _, first, container = self.open.pop()
            if tag not in INLINE:
                self._text(" ")
            inside = self.tokens[first:]
            if container >= 0:
                self.inside[container] = self.text_sum - self.inside[container]
            if container >= 0 and "<article" not in inside and "<main" not in inside:
                self.subtrees[container] = xxhash.xxh64_intdigest("\x1f".join(inside)) - (1 << 63)

    def _last(self, tag: str, limits: tuple[str, ...] = ()) -> int | None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                return depth
            if self.open[depth][0] in limits:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            if tag not in VOID and (depth := self._last("p", ("table", "button"))) is not None and tag not in NOT_TEXT - {"aside", "footer", "form", "nav"}:
                self._close_from(depth)
            if tag in ENDS_ITSELF and (depth := self._last(tag, ENDS_ITSELF[tag])) is not None:
                self._close_from(depth)
            self._text(" ")
        if tag in VOID:
            return
        _, dropped, article, _, _ = self.open[-1] if self.open else ("", False, 0, 0, -1)
        values = dict(attrs)
        names = " ".join(values.get(name) or "" for name in ("class", "id", "role"))
        dropped = dropped or tag in NOT_TEXT or tag == "header" and not article or "hidden" in values or (
            tag not in ("html", "body", "article", "main") and bool(OTHER_PARTS.search(names)))
        article = max(article, ARTICLE if tag == "article" else MAIN if tag == "main" or values.get("role") == "main" else 0)
        if not dropped:
            self.marked = max(self.marked, article)
        container = -1
        if tag in CONTAINERS and not dropped:
            container = len(self.subtrees)
            self.subtrees.append(None)
            self.within.append(article)
            self.inside.append(self.text_sum)
        self.open.append((tag, dropped, article, len(self.tokens), container))
        self.tokens.append(f"<{tag}")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # outside SVG a slash does not end an element

    def handle_endtag(self, tag: str) -> None:
        if (depth := self._last(tag)) is not None:
            self._close_from(depth)

    def _text(self, text: str) -> None:
        if self.open and not self.open[-1][1]:
            self.pieces.append((text, self.open[-1][2] > 0, tuple(e[4] for e in self.open if e[4] >= 0)))
        elif not self.open:
            self.pieces.append((text, False, ()))

    def handle_data(self, data: str) -> None:
        self._text(data)
        if words := " ".join(data.split()):
            self.tokens.append(words)
            if not self.open or not self.open[-1][1]:
                self.text_sum += xxhash.xxh64_intdigest(words)


def subtree_hashes(html: str) -> list[tuple[int, int]]:
    """The hashes of the page's subtrees that could belong to a template, each with that of the text around it."""
    page = _Page(html)
    around = ((page.text_sum - inside) % (1 << 64) - (1 << 63) for inside in page.inside)
    return sorted({(subtree, rest) for subtree, rest in zip(page.subtrees, around, strict=True) if subtree is not None})


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """The text of the article, or of the whole body where none is marked, without ``template`` subtrees.

    White space becomes one space, also between blocks.
    """
    page = _Page(html)
    deleted = {i for i, subtree in enumerate(page.subtrees) if subtree is not None and subtree in template}
    kept = [(text, article) for text, article, containers in page.pieces if deleted.isdisjoint(containers)]
    marked = any(article and not text.isspace() for text, article in kept)
    return " ".join("".join(text for text, article in kept if article or not marked).split())


@F.pandas_udf(ArrayType(StructType([StructField("subtree", LongType()), StructField("rest", LongType())])))
def _subtrees(html: pd.Series) -> pd.Series:
    return pd.Series([[{"subtree": subtree, "rest": rest} for subtree, rest in subtree_hashes(page)] for page in html], dtype=object)


@F.pandas_udf(StringType())
def _main_texts(html: pd.Series, template: pd.Series) -> pd.Series:
    return pd.Series([main_text(h, frozenset(t if t is not None else ())) for h, t in zip(html, template, strict=True)], dtype=object)


def extracted_pages(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages`` (``page_id, url, html``).

    A subtree is template if pages of a host hold it with at least ``min_pages`` different texts around it.
    Without a host in the ``url`` only the page's own markup counts. A null or empty page
    has an empty text. Repeated rows are extracted each on their own, but count once.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    pages = pages.withColumn("page", F.xxhash64("url", "html"))
    found = pages.select("page", host.alias("host"), _subtrees("html").alias("subtrees")).where("host != ''")
    found = found.select("host", "page", F.inline("subtrees")).distinct()
    common = found.groupBy("host", "subtree").agg(F.count_distinct("rest").alias("pages")).where(F.col("pages") >= min_pages)
    template = found.join(common, ["host", "subtree"]).groupBy("page").agg(F.collect_set("subtree").alias("template"))
    return pages.join(template, "page", "left").select("page_id", "url", _main_texts("html", "template").alias("text"))


def corpus_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extracted_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
