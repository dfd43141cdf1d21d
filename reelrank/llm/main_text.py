"""Main text of web pages by site style trees.

The pages of a host share a template. Their element trees are merged into one
style tree, whose branches are paths of tags and classes. Each branch gets an
importance: from how its content differs between pages (the text of a menu
repeats, an article's doesn't), how its layout differs, and what its markup
says it is. Branches that markup says nothing of stand or fall by their content.
Forms, sidebars and the like never come back, and what repeats inside an article
loses importance little by little, the more pages there are to tell; headings and
labels don't. Branches of low importance are removed from each page, and the blocks
that stay are its text.

Only hashes of blocks are aggregated. Pages with equal markup count once, so a
page that was copied a thousand times doesn't look like a template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.store import Store

#: Shares of markup, content and layout in a branch's importance.
MARKUP_SHARE, CONTENT_SHARE, LAYOUT_SHARE = 0.6, 0.3, 0.1
#: What a branch that repeats on all of very many pages loses, and the number of pages at which it loses half of that.
REPEATED_LOSS, HALF_LOSS_PAGES = 0.25, 8
#: Branches of less importance are removed.
LEAST_IMPORTANCE = 0.5

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
#: Elements whose content is never page text.
SKIPPED = frozenset("script style noscript template iframe svg object select textarea button title".split())
#: Those whose content is no markup: without an end tag they take up the rest of the page.
RAW = frozenset("script style iframe textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var "
    "math mi mn mo mtext mrow mfrac msqrt mroot msub msup msubsup munder mover munderover mstyle semantics".split()
)
#: An open element of the first kind is closed by a tag of the second.
CLOSED_BY = {
    "p": frozenset(
        "p div ul ol dl table h1 h2 h3 h4 h5 h6 blockquote pre section article aside nav header footer form hr "
        "main figure address fieldset details".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
}
NESTED_IN = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table",), "th": ("table",)}
#: Markup that says a branch is, or isn't, part of the article.
CONTENT_TAGS = frozenset(["article", "main"])
CONTENT_NAMES = frozenset("article content entry post story main articlebody".split())
FURNITURE_NAMES = frozenset(
    "banner consent cookie cookies footer form gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "popup respond search share sharing sidebar signup social subscribe toolbar widget".split()
)
#: Markup of what differs between pages as articles do, so that only markup can tell it from them.
APART_TAGS = frozenset(["nav", "aside", "footer", "menu", "dialog"])
APART_NAMES = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments disqus pagination promo related "
    "replies reply sponsor sponsored".split()
)
#: Weights of branches by their markup. Hidden ones are never text.
HIDDEN, APART, FURNITURE, UNKNOWN, ARTICLE, ARTICLE_LABEL = -2.0, -1.0, 0.0, 0.5, 1.0, 1.25
#: Elements that name what follows, so that they repeat from article to article.
LABELS = frozenset("h1 h2 h3 h4 h5 h6 th dt caption".split())
#: Of elements around a whole page, names tell which parts it has, not what it is.
WRAPPER_NAMES = frozenset("wrap wrapper container layout".split())
COMMENT_NAMES = frozenset("comment comments reply replies".split())


def _names(attributes: str) -> tuple[frozenset[str], bool]:
    """Words of class, id and role, and whether the element is hidden."""
    names, hidden = [], False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name in ("class", "id", "role", "itemprop"):
            names += re.findall(r"[a-z]+", value)
        hidden |= name == "hidden" or name == "style" and "display:none" in value.replace(" ", "")
    return frozenset(names), hidden


def _markup_weight(tag: str, names: frozenset[str], inherited: float) -> float:
    """What markup says of a branch inside one of weight ``inherited``.

    An article inside furniture is an article again, as wrappers of whole pages
    have names like "content-sidebar-wrap". Among comments and teasers, which
    are often articles of their own, only the main element is.
    """
    if inherited == HIDDEN or tag in ("html", "body"):
        return inherited
    if tag in CONTENT_TAGS and not names & COMMENT_NAMES and (tag == "main" or inherited != APART):
        return ARTICLE
    if names & WRAPPER_NAMES and names & CONTENT_NAMES:
        return inherited
    if inherited == APART or tag in APART_TAGS or names & APART_NAMES:
        return APART
    if inherited == FURNITURE or tag == "form" or names & FURNITURE_NAMES or tag == "header" and inherited < ARTICLE:
        return FURNITURE
    if tag in LABELS and inherited == ARTICLE:
        return ARTICLE_LABEL
    return ARTICLE if names & CONTENT_NAMES else inherited


def _end_of(tag: str, html: str, at: int) -> int | None:
    """Where the skipped element that opened before ``at`` ends; None if it is never closed."""
    if tag in RAW:
        end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
        return end.end() if end else None
    depth = 1
    for found in re.compile(rf"<(/?){tag}(?=[\s/>])[^>]*>", re.I).finditer(html, at):
        if not found[1] and tag in ("button", "select"):  # never nested, so the first one was left open
            return None
        depth += -1 if found[1] else not found[0].endswith("/>")
        if not depth:
            return found.end()
    return None


def page_blocks(html: str | None) -> tuple[list[tuple[str, float, str]], dict[str, list[str]]]:
    """Blocks of a page as (branch, markup weight, text), and the child tags of each branch."""
    blocks: list[tuple[str, float, str]] = []
    layout: dict[str, list[str]] = {}
    stack: list[tuple[str, str, float]] = [("", "", UNKNOWN)]
    pieces: list[str] = []

    def close_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        if text and stack[-1][2] != HIDDEN:
            blocks.append((stack[-1][1], stack[-1][2], text))
        pieces.clear()

    html = html or ""
    at = 0
    while found := TAG.search(html, at):
        pieces.append(html[at : found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in SKIPPED:
            if closing or attributes.endswith("/"):
                continue
            end = _end_of(tag, html, at)
            if end is not None or tag in RAW:
                at = len(html) if end is None else end
                continue
        if tag == "br":
            pieces.append(" ")
            continue
        if tag in INLINE:
            continue
        close_block()
        if tag in VOID:
            continue
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in NESTED_IN.get(tag, ()):
                break
            if tag in CLOSED_BY.get(stack[depth][0], ()):
                del stack[depth:]
                break
        names, hidden = _names(attributes) if attributes else (frozenset(), False)
        _, branch, weight = stack[-1]
        layout.setdefault(branch, []).append(tag)
        branch = f"{branch}/{tag}" + "".join(f".{n}" for n in sorted(names)) + "~" * hidden
        weight = FURNITURE if tag in SKIPPED and weight > FURNITURE else _markup_weight(tag, names, weight)
        stack.append((tag, branch, HIDDEN if hidden else weight))
    pieces.append(html[at:])
    close_block()
    return blocks, layout


FEATURES = T.ArrayType(
    T.StructType()
    .add("branch", T.StringType())
    .add("weight", T.DoubleType())
    .add("layout", T.BooleanType())
    .add("feature", T.LongType())
)
FEATURES_ARROW = pa.list_(
    pa.struct([("branch", pa.string()), ("weight", pa.float64()), ("layout", pa.bool_()), ("feature", pa.int64())])
)


@F.arrow_udf(FEATURES)
def _features(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    def hashed(text: str) -> int:
        return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)

    for batch in pages:
        out = []
        for html in batch:
            blocks, layout = page_blocks(html.as_py())
            weights = {branch: weight for branch, weight, _ in blocks}
            rows = {(b, w, False, hashed(text)) for b, w, text in blocks}
            rows |= {(b, weights[b], True, hashed(" ".join(tags))) for b, tags in layout.items() if b in weights}
            out.append([dict(zip(("branch", "weight", "layout", "feature"), r)) for r in rows])
        yield pa.array(out, FEATURES_ARROW)


@F.arrow_udf(T.StringType())
def _kept_text(pages: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for htmls, removed in pages:
        out = []
        for html, branches in zip(htmls, removed):
            drop = frozenset(branches.as_py() or ())
            out.append("\n".join(text for branch, _, text in page_blocks(html.as_py())[0] if branch not in drop))
        yield pa.array(out, pa.string())


def style_tree(pages: DataFrame) -> DataFrame:
    """Importance of every branch of every host: (host, branch, importance).

    ``pages`` has columns host and html. A feature (a block's text, or the order
    of a branch's children) that is on one page only has entropy 0 and counts
    fully; one that is on all pages of the host has entropy 1 and counts nothing.
    """
    seen = (
        pages.select("host", F.xxhash64("html").alias("page"), F.explode(_features("html")).alias("f"))
        .select("host", "page", "f.*")
    )
    per_feature = (
        seen.groupBy("host", "branch", "weight", "layout", "feature", "page").agg(F.lit(1).alias("once"))
        .groupBy("host", "branch", "weight", "layout", "feature").agg(F.count("*").alias("pages"))
    )
    sizes = (
        pages.groupBy("host", F.xxhash64("html").alias("page")).agg(F.lit(1).alias("once"))
        .groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    # A feature spread evenly over n of m pages has entropy log n / log m.
    unlike = 1 - F.log("pages") / F.log(F.greatest("host_pages", F.lit(2)))
    sure = F.col("host_pages") / (F.col("host_pages") + HALF_LOSS_PAGES)
    importance = (
        MARKUP_SHARE * F.col("weight") + CONTENT_SHARE * F.col("content") + LAYOUT_SHARE * F.col("shape")
        - REPEATED_LOSS * sure * (1 - F.col("content"))
    )
    return (
        per_feature.join(sizes, "host")
        .groupBy("host", "host_pages", "branch", "weight")
        .agg(
            F.avg(F.when(~F.col("layout"), unlike)).alias("content"),
            F.coalesce(F.avg(F.when(F.col("layout"), unlike)), F.lit(1.0)).alias("shape"),
        )
        .select("host", "branch", importance.alias("importance"))
    )


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """(id, url, text) of every page; text is the kept blocks in page order, one a line.

    Character references are decoded and white space within a block is one
    space. Null or empty markup gives an empty text. Pages without a url form
    one host. Repeated rows give repeated results; other columns are not read.
    """
    store = Store.for_run(pages.sparkSession, "style-tree")
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    )
    removed = store.write(
        style_tree(rows.select("host", "html"))
        .where(F.col("importance") < LEAST_IMPORTANCE)
        .groupBy("host")
        .agg(F.collect_set("branch").alias("removed")),
        "removed",
    )
    return rows.join(removed, "host", "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), _kept_text("html", "removed").alias("text")
    )
