"""Main text of web pages, with page templates deduced from pages of the same host.

A page is read into blocks: pieces of text between block elements, each with
the path of elements around it.  Tokens are the paths, and the texts outside
an article.  Tokens with the same number of occurrences on every page of a
host form an equivalence class.  A class is valid if its tokens come in the
same order on all its pages.  The class with the most pages is the host's
outermost template, among equals the one that spans most of the pages.  Another
valid class belongs to it if all of its tokens lie in one gap of the outer one,
or in the same gaps on every page.  What the template doesn't hold fills its slots.

Slots inside menus, headers, footers, sidebars, notices, adverts, forms and
reader comments are left out by their elements' names, roles and class names.
Where a page marks its article, only that is taken; the text in it stays
whole, however often other pages repeat it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.session import cut_lineage
from rowsmith.sources.tables import read_table

# Pages that a class needs before it counts as a template, and its share of the host's pages.
FEWEST_PAGES = 4
SHARE = 0.5

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike "
             "strong sub sup time tt u var wbr".split())
HIDDEN = set("script style noscript template head title iframe object svg canvas audio video".split())
ASIDE = set("nav footer aside form button select textarea dialog menu".split())
ROLES = set("navigation banner contentinfo complementary search form dialog alert menu".split())
# Words in class names and ids that mark what isn't the article.
MARKS = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
            "notice notices alert nav navbar navigation menu breadcrumb breadcrumbs sidebar header footer comment comments "
            "disqus share sharing social related recommended newsletter subscribe signup login popup modal overlay".split())
# Those that mark other texts, which are often articles by themselves.
OTHER_TEXTS = set("comment comments disqus related recommended".split())
OTHER_LEVEL = 1_000_000
IN_HEAD = set("html head title meta link base script style noscript template".split())
# Elements that a start tag closes when they are still open.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
CLOSED_BY_NONE = set("html body div article main section table ul ol dl blockquote td".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


class PageReader(HTMLParser):
    """Collects a page's blocks as (path, text, is_main, is_article, level).

    Class names and ids of the elements around an article don't count in it,
    since they often describe the whole page's layout.  ``level`` is 0 outside
    articles, else 1 and the number of such marked elements around it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str, bool, bool, int]] = []
        self.open: list[tuple[str, str, bool, bool, bool, int, int]] = []
        self.text: list[str] = []

    def _state(self) -> tuple[bool, bool, bool, int, int]:
        """(hidden, aside, in an article, marked elements that make it an aside, level) at this place."""
        return self.open[-1][2:] if self.open else (False, False, False, 0, 0)

    def _leave_head(self) -> None:
        """End a head without an end tag, where the body's content starts."""
        if self.open and self.open[-1][0] == "head":
            self._end_block()
            self.open.pop()

    def _end_block(self) -> None:
        words = " ".join("".join(self.text).split())
        self.text = []
        hidden, aside, article, _, level = self._state()
        if words and not hidden:
            self.blocks.append(("/".join(name for _, name, *_ in self.open), words, not aside, article, level))

    def _close(self, names: set[str], until: set[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in names:
                self._end_block()
                del self.open[i:]
                return
            if self.open[i][0] in until:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self._close({"head"}, {"body"})
        elif tag not in IN_HEAD:
            self._leave_head()
        if tag in VOID:
            if tag in INLINE:
                self.text.append(" " if tag == "br" else "")
            else:
                self._end_block()
            return
        if tag in CLOSES:
            self._close(CLOSES[tag], CLOSED_BY_NONE | {"tr"} if tag != "tr" else {"table"})
        elif tag not in INLINE and tag not in HIDDEN:
            self._close({"p"}, CLOSED_BY_NONE)
        given = {k: v or "" for k, v in attrs}
        hidden, aside, article, marked, level = self._state()
        marks = {w.lower() for k in ("class", "id") for w in WORDS.findall(given.get(k, ""))}
        if tag not in INLINE or tag in HIDDEN or marks & MARKS:
            self._end_block()
        role = given.get("role", "").lower()
        if "main" in (tag, role):
            aside, marked = aside and not marked, 0
        elif "article" in (tag, role) and not level:
            aside, marked, level = aside and not marked, 0, 1 + marked
        # ``marked`` stays 0 inside what is an aside by its elements.
        if tag in ASIDE or role in ROLES or "hidden" in given or tag == "header" and not article:
            aside, marked = True, 0
        elif tag not in ("html", "body", "article", "main") and marks & MARKS and (marked or not aside):
            aside, marked = True, marked + (OTHER_LEVEL if marks & OTHER_TEXTS else 1)
        article = article or tag in ("article", "main") or role in ("article", "main")
        name = tag + "".join("." + c for c in given.get("class", "").split())
        self.open.append((tag, name, hidden or tag in HIDDEN, aside, article, marked, level))

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        else:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if tag not in INLINE or any(t[0] not in INLINE for t in self.open[i:]) or self.open[i][3] != (i > 0 and self.open[i - 1][3]):
                    self._end_block()
                del self.open[i:]
                return

    def handle_data(self, data):
        if data.strip():
            self._leave_head()
        self.text.append(data)


def read_blocks(html: str | None) -> list[tuple[str, str, bool, bool]]:
    """Blocks of a page in order, (path, text, is_main, is_article); none for null or empty pages.

    Of several articles, those with the fewest marked elements around them are
    main.  Articles among comments or related texts are so only on pages with
    no other text.
    """
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader._end_block()
    levels = {level for _, _, main, _, level in reader.blocks if main}
    chosen = min(levels - {0}, default=0)
    if chosen > OTHER_LEVEL and 0 in levels:
        chosen = 0
    return [(path, text, main and level in (0, chosen), article) for path, text, main, article, level in reader.blocks]


def host_templates(blocks: DataFrame) -> DataFrame:
    """(host, token) of the texts that belong to their host's template.

    ``blocks`` has a row for each token of a page: ``host``, ``page_id``,
    ``place``, ``token`` and ``is_text``.
    """
    on_page = blocks.groupBy("host", "page_id", "token").agg(
        F.count("*").alias("times"), F.min("place").alias("place"), F.max("is_text").alias("is_text"))
    # Equal vectors of occurrences have equal combined hashes.
    vectors = on_page.groupBy("host", "token").agg(
        F.bit_xor(F.xxhash64("page_id", "times")).alias("vector"), F.count("*").alias("pages"), F.max("is_text").alias("is_text"))
    sizes = blocks.groupBy("host").agg(F.count_distinct("page_id").alias("all_pages"))
    shared = (vectors.join(sizes, "host").where((F.col("pages") >= FEWEST_PAGES) & (F.col("pages") >= SHARE * F.col("all_pages"))))
    shared = cut_lineage(shared)
    tokens = on_page.select("host", "page_id", "token", "place").join(shared.select("host", "token", "vector", "pages"), ["host", "token"])
    in_place = F.sort_array(F.collect_list(F.struct("place", "token")))
    classes = (tokens.groupBy("host", "page_id", "vector").agg(
        F.xxhash64(F.transform(in_place, lambda t: t.token)).alias("order"), F.max("pages").alias("pages"),
        (F.max("place") - F.min("place")).alias("span"))
        .groupBy("host", "vector").agg(F.count_distinct("order").alias("orders"), F.max("pages").alias("pages"), F.sum("span").alias("span"))
        .where("orders = 1"))
    classes = cut_lineage(classes.select("host", "vector", "pages", "span"))
    # Of the classes with the most pages, the one that spans most of them is the outermost.
    outer = classes.groupBy("host").agg(F.max(F.struct("pages", "span", "vector")).alias("outer")).select("host", F.col("outer.vector").alias("outer"))
    tokens = tokens.drop("pages").join(classes.select("host", "vector"), ["host", "vector"]).join(outer, "host")
    in_order = Window.partitionBy("host", "page_id").orderBy("place", "token")
    gaps = tokens.withColumn("gap", F.count_if(F.col("vector") == F.col("outer")).over(in_order))
    by_page = gaps.groupBy("host", "page_id", "vector", "outer").agg(
        F.xxhash64(F.transform(F.sort_array(F.collect_list(F.struct("place", "token", "gap"))), lambda t: t.gap)).alias("places"),
        F.count_distinct("gap").alias("gaps"))
    valid = by_page.groupBy("host", "vector", "outer").agg(
        F.count_distinct("places").alias("places"), F.max("gaps").alias("gaps")).where(
        "vector = outer OR gaps = 1 OR places = 1")
    return shared.where("is_text").join(valid, ["host", "vector"], "left_semi").select("host", "token")


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) with the main text of every row of ``pages`` (page_id, url, html).

    Blocks are joined by line breaks.  A null or empty page has an empty text.
    Pages with a null or odd url have no host and count as one site.  page_id
    should be unique.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string()), ("main", pa.bool_()), ("article", pa.bool_())]))
        for batch in batches:
            found = [[dict(zip(("path", "text", "main", "article"), block)) for block in read_blocks(page.as_py())]
                     for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, kind)], ["page_id", "url", "blocks"])

    parsed = cut_lineage(pages.select("page_id", "url", "html").mapInArrow(
        read, "page_id bigint, url string, blocks array<struct<path: string, text: string, main: boolean, article: boolean>>"))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host")
    placed = parsed.select("page_id", host, F.posexplode("blocks").alias("place", "block"))
    text_token = F.xxhash64("block.path", "block.text")
    tokens = placed.select("host", "page_id", "place", F.xxhash64("block.path").alias("token"), F.lit(False).alias("is_text")).union(
        placed.where("NOT block.article").select("host", "page_id", "place", text_token, F.lit(True)))
    template = host_templates(tokens)
    fixed = (placed.where("block.main AND NOT block.article").withColumn("token", text_token)
             .join(template, ["host", "token"]).groupBy("page_id").agg(F.collect_set("place").alias("fixed")))
    fixed = cut_lineage(fixed)  # its size is then known, and a small one leaves the pages where they are
    has_article = F.exists("blocks", lambda b: b.article & b.main)
    taken = F.filter("blocks", lambda b, i: b.main & F.when(has_article, b.article).otherwise(
        ~F.array_contains(F.coalesce("fixed", F.array().cast("array<int>")), i)))
    return (parsed.join(fixed, "page_id", "left")
            .select("page_id", "url", F.array_join(F.transform(taken, lambda b: b.text), "\n").alias("text")))


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page in ``folder``."""
    return extract_pages(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
