"""The main text of web pages, found by comparing the pages of a site.

The pages of each host are merged into a style tree: a node is a place in the markup, as the tags
and names from the page's body down to a block of text.  A node matters if its blocks are
laid out differently from page to page, or say different things; both are measured as entropy.  A
branch matters as much as its most important node, so dropping the branches of little importance
means dropping the blocks of nodes of little importance.

Some markup says itself what it is for, such as ``<nav>`` or a class named ``sidebar``.  Such branches have
no importance, also where their text is new on every page.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.tables import stored, utf8
from civicpulse.llm.urls import host
from civicpulse.operators.sizing import skew_safe_join

LEAST_IMPORTANCE = 0.2
# Repeats on a smaller site than this say little, so its entropies are measured as if it had so many pages.
LEAST_PAGES = 10

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th"
    " thead tr ul".split()
)
# Elements without content, which have no end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element of the first kind ends where one of its keys begins, unless one of the second kind lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"}),
}
# Elements whose text is not part of an article.
OTHER_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form iframe math menu nav noscript object script select style"
    " svg template textarea title video".split()
)
# Words in a class, id or role that name such a part.
OTHER_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert breadcrumb breadcrumbs complementary contentinfo cookie"
    " cookies consent dialog disclaimer footer form gdpr login menu modal nav navbar navigation newsletter notice"
    " notices pager pagination popup promo promotion related search share sharing sidebar signup social sponsor"
    " sponsored subscribe subscription toolbar widget".split()
)
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
# These name the head of a page, but in an article its own title.
HEAD_NAMES = frozenset("banner header masthead".split())
TAG_START = re.compile("<[a-zA-Z/!?]")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# How an element's text is treated: kept; dropped, but not an article further down; dropped.
KEPT, AROUND, DROPPED = range(3)


class _Blocks(HTMLParser):
    """Collects (node, inline markup, text) of each block that may belong to the article."""

    def __init__(self):
        super().__init__()
        # Tag, node, treatment and whether it lies in an article, of each open element.
        self.open, self.count = [("", 0, KEPT, False)], Counter()
        self.found, self.text, self.marks = [], [], []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((self.open[-1][1], " ".join(self.marks), text))
        self.text, self.marks = [], []

    def end_from(self, place: int) -> None:
        self.count.subtract(element[0] for element in self.open[place:])
        del self.open[place:]

    def end_implied(self, tag: str) -> None:
        """End what `tag` can't stand in: a paragraph, or the list item or cell before."""
        for ended, within in (({"p"}, BLOCKS), ENDS.get(tag, (set(), set()))):
            if any(self.count[name] > 0 for name in ended):
                for place in range(len(self.open) - 1, 0, -1):
                    if self.open[place][0] in ended:
                        self.end_from(place)
                        break
                    if self.open[place][0] in within:
                        break

    def treatment(self, tag: str, names: str, attributes: dict) -> int:
        _, _, around, inside = self.open[-1]
        words = set(re.findall("[a-z]+", names))
        if around == DROPPED or tag in OTHER_TAGS or words & COMMENT_NAMES or "hidden" in attributes:
            return DROPPED if tag not in ("html", "body") else KEPT
        if tag in ("html", "body", "article", "main"):
            return KEPT
        head = not inside and tag not in HEADINGS and (tag == "header" or words & HEAD_NAMES)
        return max(around, AROUND if head or words & OTHER_NAMES else KEPT)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.end_implied(tag)
        elif tag == "br":
            self.text.append(" ")
        else:
            self.marks.append(tag)
        if tag in EMPTY:
            return
        attributes = dict(attrs)
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role")).lower()
        node, inside = self.open[-1][1], self.open[-1][3] or tag in ("article", "main")
        if tag in BLOCKS:
            node = xxhash.xxh3_64_intdigest(f"{node} {tag} {re.sub('[0-9]+', '0', names)}".encode(errors="replace"))
        self.open.append((tag, node, self.treatment(tag, names, attributes), inside))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        # Outside of drawings and formulas, a slash before the end of a tag has no meaning.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if self.count[tag] > 0:
            for place in range(len(self.open) - 1, 0, -1):
                if self.open[place][0] == tag:
                    self.end_from(place)
                    break
                if tag not in BLOCKS and self.open[place][0] in BLOCKS:
                    break

    def handle_data(self, data: str) -> None:
        if self.open[-1][2] == KEPT:
            self.text.append(data)


def blocks(html: str | None) -> list[tuple[int, str, str]]:
    """The node, inline markup and text of each block of a page, without those of declared other use."""
    html, parser = html or "", _Blocks()
    # A page that breaks off within a tag ends before that tag.
    broken = TAG_START.search(html, html.rfind(">") + 1)
    parser.feed(html[: broken.start()] if broken else html)
    parser.close()
    parser.end_block()
    return parser.found


def _signed(*parts: str) -> int:
    value = xxhash.xxh3_64_intdigest("\n".join(parts).encode(errors="replace"))
    return value - (1 << 64) if value >> 63 else value


def style_tree(pages: DataFrame) -> DataFrame:
    """``site``, ``node`` and ``importance`` (0 to 1) of every node, from columns ``site`` and ``html``.

    Pages of a site with the same text count once.
    """
    seen = pa.list_(pa.struct([("node", pa.int64()), ("layout", pa.bool_()), ("feature", pa.int64())]))

    def read(batches):
        for batch in batches:
            made = []
            for html in utf8(batch.column("html")):
                found, nodes = blocks((html or b"").decode(errors="replace")), {}
                for node, marks, text in found:
                    nodes.setdefault(_signed(str(node)), []).append((marks, text))
                features = []
                for node, parts in nodes.items():
                    features.append((node, True, _signed(*[marks for marks, _ in parts])))
                    features += [(node, False, text) for text in {_signed(text) for _, text in parts}]
                rows = [dict(zip(("node", "layout", "feature"), f, strict=True)) for f in features]
                made.append((_signed(*[text for *_, text in found]), rows))
            columns = [batch.column("site"), pa.array([m[0] for m in made], pa.int64()), pa.array([m[1] for m in made], seen)]
            yield pa.RecordBatch.from_arrays(columns, names=["site", "page", "seen"])

    shape = "site string, page bigint, seen array<struct<node: bigint, layout: boolean, feature: bigint>>"
    once = pages.select("site", "html").mapInArrow(read, shape).groupBy("site", "page").agg(F.first("seen").alias("seen"))
    features = once.select("site", F.inline("seen")).groupBy("site", "node", "layout", "feature").agg(F.count("*").alias("k"))
    layout, spread = F.col("layout"), F.col("k") * F.log("k")
    sums = features.groupBy("site", "node").agg(
        F.sum(F.when(layout, F.col("k"))).alias("pages"), F.sum(F.when(layout, spread)).alias("layouts"),
        F.sum(F.when(~layout, F.col("k"))).alias("texts"), F.sum(F.when(~layout, spread)).alias("repeats"),
    )
    most = F.log(F.greatest("pages", F.lit(LEAST_PAGES)))
    # Layouts that are spread over the pages have a high entropy; a text found on all pages is spread, too, but is no news.
    laid_out = (F.log("pages") - F.col("layouts") / F.col("pages")) / most
    says = 1 - F.col("repeats") / F.col("texts") / most
    return sums.select("site", "node", F.greatest(laid_out, says).alias("importance"))


def main_texts(
    pages: DataFrame, html_col: str = "html", url_col: str = "url", least: float = LEAST_IMPORTANCE
) -> DataFrame:
    """`pages` with ``text`` in place of the HTML: the article's blocks in page order, one on each line.

    Menus, headers, footers, sidebars, notices, adverts, forms and readers' comments are left out.
    Character references are decoded, and white space within a block is one space.  A page never
    loses all its text for being like others: then only what its markup declares is left out.

    A NULL or empty page gives an empty text, pages without a host are a site of their own, and
    repeated pages are read alike.  A column ``text`` in `pages` is replaced.
    """
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "text")]).alias("row"),
        F.col(html_col).alias("html"), host(F.col(url_col)).alias("site"),
    )
    low = style_tree(rows).where(F.col("importance") < least)
    low = stored(low.groupBy("site").agg(F.array_join(F.collect_set("node"), " ").alias("low")), "unimportant-nodes")

    def extract(htmls: pd.Series, lows: pd.Series) -> pd.Series:
        texts = []
        for html, low in zip(htmls, lows, strict=True):
            found = blocks(html)
            unimportant = set(map(int, low.split())) if low else ()
            kept = [text for node, _, text in found if not unimportant or _signed(str(node)) not in unimportant]
            texts.append("\n".join(kept or [text for *_, text in found]))
        return pd.Series(texts, dtype=object)

    text = F.pandas_udf(extract, "string")("html", "low")
    return skew_safe_join(rows, low, "site", "left").select("row.*", text.alias("text"))
