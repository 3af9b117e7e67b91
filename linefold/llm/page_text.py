"""Main text of web pages, without what a site repeats on its pages.

Pages are read into blocks of text and hashes of their element subtrees, which
are counted per host.  A subtree that comes with several different main texts
is template, and its blocks are left out wherever it stands; copies of a page
count once, so an article is not taken for template.  Page furniture that
differs from page to page (menus, adverts, forms, comments) is known by its
element, or by a class, id or role that names nothing else.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linefold.llm.rows import join_by_use
from linefold.session import scratch_path
from linefold.sources.tables import read_table

#: A subtree is template if it comes with this many different main texts of its host.
MIN_TEXTS = 5

NAME = re.compile(r"/?[a-z][a-z0-9:-]*", re.IGNORECASE)
#: The rest of a tag.  Nothing is tried twice, so its time is in proportion to its length.
ATTRIBUTES = re.compile(r"""((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>=]++|=)*+)>""")
ROLE = re.compile(r"""(?<![\w-])(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is no markup, with what ends them.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE)
       for name in ("script", "style", "title", "textarea", "iframe", "noframes", "xmp")}

#: Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stand within a line of text.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements that hold text rather than structure; they are no templates.
TEXTUAL = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th tr tbody".split())
#: Elements that are furniture wherever they stand.
FURNITURE = frozenset("nav footer aside form button select dialog menu head template noscript svg math".split())
#: Words that mark furniture in a class, id or role, if all its words are from these two lists.
FURNITURE_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment "
                            "comments consent cookie cookies disqus footer menu nav navbar navigation "
                            "newsletter notice popup promo related share sharing sidebar social sponsor "
                            "sponsored subscribe toolbar widget".split())
LAYOUT_WORDS = frozenset("area bar block bottom box buttons column container content global group inner item "
                         "items left links list main page panel right row section site slot top wrap wrapper".split())
#: Elements that hold the article, and those that hold them.
MAIN = frozenset(("article", "main"))
ROOTS = MAIN | {"html", "body"}

#: Elements that may stand in a page's head.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote body center details dialog dir div dl dd dt fieldset "
                           "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre "
                           "section summary table ul".split())
#: Elements whose start ends open ones of these kinds, unless one of the last kinds was opened since.
ENDS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
        "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)), "tr": (("tr",), ("table",)),
        "option": (("option",), ("select",))}
ENDS |= dict.fromkeys(("tbody", "thead", "tfoot"), (("tbody", "thead", "tfoot", "tr"), ("table",)))
#: What an end tag or the end of a paragraph doesn't reach beyond.
CELLS = ("table", "td", "th", "button", "template")


def is_furniture(tag: str, attributes: str, within_main: bool) -> bool:
    """Whether an element is page furniture by its kind, class, id or role."""
    if tag in FURNITURE or tag == "header" and not within_main:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    for name in " ".join("".join(x) for x in ROLE.findall(attributes)).split():
        words = {x.lower() for x in WORD.findall(name)}
        if not FURNITURE_WORDS.isdisjoint(words) and words <= FURNITURE_WORDS | LAYOUT_WORDS:
            return True
    return False


class _Open:
    """An element that has not ended yet."""

    __slots__ = ("tag", "gone", "inside", "first_block", "digest")

    def __init__(self, tag: str, gone: bool, inside: bool, first_block: int):
        self.tag, self.gone, self.inside, self.first_block = tag, gone, inside, first_block
        self.digest = None if gone else xxhash.xxh3_64(tag)


class PageReader:
    """The blocks and subtrees of one page, by one pass over its markup.

    Elements that are not closed end where browsers end them: a paragraph
    before the next block, a list item before the next item.  As in browsers,
    a comment, script or tag that never ends takes the rest of the page.
    """

    def __init__(self, page: str):
        #: Blocks of text, and whether each lies in an article element.
        self.blocks: list[str] = []
        self.in_main: list[bool] = []
        #: Hash, first block and end of each structural element with text.
        self.subtrees: list[tuple[int, int, int]] = []
        self.has_main = False
        self._line: list[str] = []
        self._open = [_Open("html", False, False, 0)]
        self._places: dict[str, list[int]] = {}  # of open elements, by tag
        self._read(page)
        while self._open:
            self._end_last()

    def _read(self, page: str) -> None:
        at = 0
        while (start := page.find("<", at)) >= 0:
            self._text(page[at:start])
            name = NAME.match(page, start + 1)
            if page.startswith("<!--", start):
                at = page.find("-->", start + 2) + 3
                if at < 3:
                    return
            elif name:
                rest = ATTRIBUTES.match(page, name.end())
                if not rest:
                    return
                at = rest.end()
                tag = name[0].lower()
                if tag in RAW:
                    end = RAW[tag].search(page, at)
                    if not end:
                        return
                    at = end.start()
                elif tag[0] == "/":
                    if tag[1:] not in RAW:
                        self._end_tag(tag[1:])
                else:
                    self._start_tag(tag, rest[1])
            elif page.startswith(("<!", "<?", "</"), start):
                at = page.find(">", start) + 1
                if not at:
                    return
            else:  # a plain less-than sign
                self._text("<")
                at = start + 1
        self._text(page[at:])

    def _text(self, text: str) -> None:
        if not text:
            return
        if self._open[-1].tag == "head" and not text.isspace():
            self._end_last()
        element = self._open[-1]
        if not element.gone:
            self._line.append(html.unescape(text) if "&" in text else text)

    def _flush(self) -> None:
        """End the current block."""
        text = " ".join("".join(self._line).split())
        self._line.clear()
        if text:
            element = self._open[-1]
            self.blocks.append(text)
            self.in_main.append(element.inside)
            element.digest.update("\0" + text)

    def _last(self, *tags: str) -> int:
        """Place of the last open element of these kinds; 0 if there is none."""
        return max((self._places[x][-1] for x in tags if self._places.get(x)), default=0)

    def _end_from(self, place: int) -> None:
        while len(self._open) > place:
            self._end_last()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "html":
            return
        if tag not in IN_HEAD and self._open[-1].tag == "head":
            self._end_last()
        if tag in ENDS_PARAGRAPH and (place := self._last("p")) > self._last(*CELLS):
            self._end_from(place)
        if tag in ENDS:
            ended, within = ENDS[tag]
            limit = self._last(*within)
            for x in ended:
                if (place := self._last(x)) > limit:
                    self._end_from(place)
        parent = self._open[-1]
        gone = parent.gone or is_furniture(tag, attributes, parent.inside)
        if tag not in INLINE:
            self._flush()
        elif gone and not parent.gone:
            self._line.append(" ")
        if tag in VOID or attributes.endswith("/"):
            return
        inside = parent.inside or tag in MAIN
        self.has_main |= tag in MAIN and not gone
        self._places.setdefault(tag, []).append(len(self._open))
        self._open.append(_Open(tag, gone, inside, len(self.blocks)))

    def _end_tag(self, tag: str) -> None:
        cells = ("table",) if tag in ("td", "th", "tr", "tbody", "thead", "tfoot") else CELLS
        if (place := self._last(tag)) and (tag in CELLS[3:] or tag == "table" or place >= self._last(*cells)):
            self._end_from(place)
        elif tag in ("br", "p"):
            self._flush()

    def _end_last(self) -> None:
        element = self._open[-1]
        if element.tag not in INLINE:
            self._flush()
        self._open.pop()
        if self._open:
            self._places[element.tag].pop()
        if element.gone or element.first_block == len(self.blocks):
            return
        if self._open:
            self._open[-1].digest.update(element.digest.digest())
        if element.tag not in TEXTUAL and element.tag not in ROOTS:
            self.subtrees.append((element.digest.intdigest(), element.first_block, len(self.blocks)))

    def main(self) -> tuple[list[str], list[tuple[int, int, int]]]:
        """Blocks of the page's article elements, or all if it has none, and their subtrees."""
        if not self.has_main:
            return self.blocks, self.subtrees
        kept = [0]  # blocks before each one that are in an article
        for inside in self.in_main:
            kept.append(kept[-1] + inside)
        return ([x for x, inside in zip(self.blocks, self.in_main) if inside],
                [(x, kept[a], kept[b]) for x, a, b in self.subtrees if kept[a] < kept[b]])


SUBTREES = "array<struct<subtree: long, first: int, end: int>>"


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each page's main text, and its subtrees, told apart by host."""
    tree = pa.list_(pa.struct([("subtree", pa.int64()), ("first", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        mains, subtrees = [], []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            text, found = PageReader(page or "").main()
            of_host = xxhash.xxh3_64_intdigest(host)
            mains.append(xxhash.xxh3_64_intdigest("\0".join(text)) - (1 << 63))
            subtrees.append([{"subtree": (x ^ of_host) - (1 << 63), "first": a, "end": b} for x, a, b in found])
        yield pa.RecordBatch.from_pydict({"page": batch.column("page"), "main": pa.array(mains, pa.int64()),
                                          "subtrees": pa.array(subtrees, tree)})


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each page without the blocks of its templates."""
    for batch in batches:
        texts = []
        for page, templates in zip(batch.column("html").to_pylist(), batch.column("templates").to_pylist()):
            blocks, _ = PageReader(page or "").main()
            at, left = 0, []
            for x in sorted(templates or (), key=lambda x: x["first"]):
                left += blocks[at:x["first"]]
                at = max(at, x["end"])
            texts.append(" ".join(left + blocks[at:]))
        yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in ("page_id", "url")}
                                         | {"text": pa.array(texts, pa.string())})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add text, the main text, to page_id and url of each page.

    The article without menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles and reader comments.  Character references are
    decoded, white space is one blank, blocks are joined by one.  A null or
    empty page has an empty text; a url without host shares templates with
    others of its kind.  Repeated rows each have their result, and count as one
    page when templates are sought.  Other columns are ignored.
    """
    spark = pages.sparkSession
    keyed = pages.select(
        "page_id", "url", "html", F.coalesce(F.lower(F.expr("try_parse_url(url, 'HOST')")), F.lit("")).alias("host"),
        F.struct(F.xxhash64("page_id", "url", "html").alias("a"), F.xxhash64("html", "url", "page_id").alias("b"))
        .alias("page"))
    path = scratch_path(spark, "page-subtrees")
    (keyed.select("page", "host", "html")
     .mapInArrow(_subtrees, f"page struct<a: long, b: long>, main long, subtrees {SUBTREES}").write.parquet(path))
    read = spark.read.parquet(path)
    subtrees = read.select("page", "main", F.inline("subtrees"))
    templates = (subtrees.groupBy("subtree", "main").agg(F.count("*").alias("n"))
                 .groupBy("subtree").agg(F.count("*").alias("n_texts"), F.sum("n").alias("n"))
                 .where(F.col("n_texts") >= MIN_TEXTS).select("subtree", "n"))
    n_subtrees = read.agg(F.sum(F.size("subtrees"))).first()[0] or 0
    of_page = (join_by_use(subtrees.drop("main"), templates, "subtree", n_subtrees)
               .groupBy("page").agg(F.collect_set(F.struct("first", "end")).alias("templates")))
    schema = T.StructType([*pages.select("page_id", "url").schema, T.StructField("text", T.StringType())])
    return (keyed.join(of_page, "page", "left").select("page_id", "url", "html", "templates")
            .mapInArrow(_extract, schema))


def main_text_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_main_text(read_table(spark, root, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
