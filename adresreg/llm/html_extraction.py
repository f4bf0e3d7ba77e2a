"""The main text of web pages by paths on which a host's pages agree.

Every page is cut into blocks of text, each with the path of containers around
it, such as ``body/div.post-#/article``; digits are generalised, so that pages
of one template share their paths.  A page votes for the container that holds
most of its running text, or for one around it that adds to the article.  The path with most votes on a host is then used for
all of its pages; a page that has no text there uses its own best container.
"""

from __future__ import annotations

import html as markup
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adresreg.llm.tables import read_table, store_table
from adresreg.llm.url_filter import url_part

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*+(?<=/)>"
    r"|<(script|style|title|noscript|template|textarea|iframe|svg|object|select|button)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>"
    r"|<[a-z/!?][^>]*+>", re.I | re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split())
CONTAINERS = frozenset("body main article section div td center".split())
# Elements, and names as class, id or role, that mark what isn't the article.
ASIDE = frozenset("nav footer aside form menu dialog".split())
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    nav navbar navigation menu breadcrumb breadcrumbs header masthead footer contentinfo sidebar complementary
    notice notices cookie cookies consent alert popup modal newsletter subscribe share sharing social related
    comment comments disqus reply replies respond login signup search form widget toolbar pagination pager""".split())
# Words that may stand beside those in a name, as in "site-footer" but not in "has-sidebar".
BESIDE = frozenset("""site main top bottom left right primary secondary global list area bar box block links link items
    item posts post section inner content buttons button icons widgets wrapper wrap container""".split())
HEADERS = frozenset("header masthead banner".split())  # in an article they hold its headline
VOID = frozenset("hr".split())


def marks_aside(names: str, in_article: bool) -> bool:
    """Whether one of the ``names`` as a whole says that this isn't the article."""
    words = ASIDE_WORDS - HEADERS if in_article else ASIDE_WORDS
    for name in names.lower().split():
        parts = {x for x in re.split(r"[^a-z]+", name) if len(x) > 1}
        if not parts.isdisjoint(words) and parts <= words | BESIDE:
            return True
    return False


@dataclass
class Tree:
    """Elements that hold text, numbered so that parents come before their
    children.  Number 0 is the page itself and its own parent."""

    parent: list[int] = field(default_factory=lambda: [0])
    tag: list[str] = field(default_factory=lambda: [""])
    label: list[str] = field(default_factory=lambda: [""])
    aside: list[bool] = field(default_factory=lambda: [False])

    def add(self, parent: int, tag: str, label: str, aside: bool = False) -> int:
        for values, value in ((self.parent, parent), (self.tag, tag), (self.label, label), (self.aside, aside)):
            values.append(value)
        return len(self.tag) - 1

    def sums(self, own: list[int]) -> list[int]:
        """``own`` of every element and all within it."""
        total = own.copy()
        for k in range(len(total) - 1, 0, -1):
            total[self.parent[k]] += total[k]
        return total

    def path(self, element: int) -> list[int]:
        """The elements from below the page down to ``element``."""
        found = []
        while element:
            found.append(element)
            element = self.parent[element]
        return found[::-1]


Block = tuple[int, str, int]  # its element, text, and characters in links


def text_blocks(page: str) -> tuple[Tree, list[Block]]:
    """The page's containers and every block of text that may be article.

    Asides are left out, but not one around the page's main element, its
    longest article or, if it has neither, most of its running text; nor a form
    around most of the text.  The containers returned are those of all
    elements with the same labels, so that a page's equal sections count together.
    """
    tree, found, buffer, linked = Tree(), [], [], 0
    stack = [0]  # open containers and asides
    opened: Counter[str] = Counter()  # by tag
    in_link = False

    def close_block():
        nonlocal linked
        text = " ".join("".join(buffer).split())
        if text:
            found.append((stack[-1], text, linked))
        buffer.clear()
        linked = 0

    def add(raw):
        nonlocal linked
        if raw:
            text = markup.unescape(raw) if "&" in raw else raw
            buffer.append(text)
            linked += len(text) if in_link else 0

    def leave() -> str:
        tag = tree.tag[stack.pop()]
        opened[tag] -= 1
        return tag

    at = 0
    for token in TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            in_link = not token[2]
        if tag == "br":
            add(" ")
        if tag not in BLOCKS:
            continue
        close_block()
        if token[2]:
            if opened[tag]:
                while leave() != tag:
                    pass
            continue
        last = tree.tag[stack[-1]]
        if last == "p" or last == tag == "li":
            leave()  # its end tag was left out
        names = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(token[4])} if token[4] else {}
        in_article = opened["article"] or opened["main"]
        aside = tag in ASIDE or (tag == "header" and not in_article) or (
            tag not in ("html", "body", "article", "main") and marks_aside(" ".join(names.values()), in_article))
        if (aside or tag in CONTAINERS) and tag not in VOID:
            classes = ".".join(re.sub(r"\d+", "#", names.get("class", "")).replace("/", "|").split())
            stack.append(tree.add(stack[-1], tag, f"{tag}.{classes}" if classes else tag, bool(aside)))
            opened[tag] += 1
    add(page[at:])
    close_block()
    return _by_label(tree, found)


def _running(blocks: list[Block], size: int) -> list[int]:
    """Characters of running text of each of ``size`` elements by itself."""
    own = [0] * size
    for element, text, linked in blocks:
        own[element] += max(0, len(text) - 2 * linked)
    return own


def _by_label(tree: Tree, blocks: list[Block]) -> tuple[Tree, list[Block]]:
    """The blocks outside asides, in a tree of the distinct paths of labels."""
    kept = _around_article(tree, blocks)
    merged, known = Tree(), {}
    place: list[int | None] = [0]  # in the merged tree; None within an aside
    for k in range(1, len(tree.tag)):
        outer = place[tree.parent[k]]
        if outer is None or (tree.aside[k] and k not in kept):
            place.append(None)
            continue
        step = (outer, tree.label[k])
        if step not in known:
            known[step] = merged.add(outer, tree.tag[k], tree.label[k])
        place.append(known[step])
    return merged, [(place[e], text, linked) for e, text, linked in blocks if place[e] is not None]


def _around_article(tree: Tree, blocks: list[Block]) -> set[int]:
    """The elements around the page's article."""
    sizes = tree.sums(_running(blocks, len(tree.tag)))
    texts = [0] * len(sizes)
    for element, _, _ in blocks:
        texts[element] = 1
    texts = tree.sums(texts)
    asides = [0]
    for k in range(1, len(sizes)):
        asides.append(asides[tree.parent[k]] + tree.aside[k])
    most = {k for k in range(1, len(sizes)) if 2 * sizes[k] > sizes[0]}
    for tag in ("main", "article"):
        named = [k for k in range(1, len(sizes)) if tree.tag[k] == tag and texts[k]]
        if named:  # those in fewer asides first, as comments and teasers can be articles too
            best = max(named, key=lambda k: (-asides[k], sizes[k]))
            return {*tree.path(best), *(k for k in most if tree.tag[k] == "form")}
    return most


def best_path(tree: Tree, blocks: list[Block]) -> str | None:
    """The container with the highest score.  A block counts for its container
    by its characters outside links, and half as much for the one around it.
    Containers around the best one replace it if they add running text."""
    scores: dict[int, float] = {}
    for element, text, linked in blocks:
        weight = len(text) - 2 * linked
        scores[element] = scores.get(element, 0) + weight
        if element:
            outer = tree.parent[element]
            scores[outer] = scores.get(outer, 0) + weight / 2
    if not scores:
        return None
    return "/".join(tree.label[k] for k in tree.path(_with_surroundings(tree, blocks, max(scores, key=scores.get))))


def _with_surroundings(tree: Tree, blocks: list[Block], best: int) -> int:
    """The widest container around ``best`` that adds running text.

    Within an article any such text counts; elsewhere it must outweigh the links
    that come with it.  Around an article or main element, only text in others
    of them is running text.
    """
    named, article = [False], [False]
    for k in range(1, len(tree.tag)):
        article.append(article[tree.parent[k]] or tree.tag[k] == "article")
        named.append(named[tree.parent[k]] or tree.tag[k] in ("article", "main"))
    whole, running, running_named = ([0] * len(named) for _ in range(3))
    for element, text, linked in blocks:
        whole[element] += len(text)
        if 2 * linked < len(text):
            running[element] += len(text)
            running_named[element] += len(text) if named[element] else 0
    whole, running, running_named = map(tree.sums, (whole, running, running_named))
    outer = best
    while outer:
        outer = tree.parent[outer]
        counted = running_named if named[best] else running
        more = counted[outer] - counted[best]
        if more > (0 if article[outer] else whole[outer] - whole[best] - more):
            best = outer
    return best


def main_text(page: str | None, path: str | None = None) -> str:
    """The blocks under ``path``, or else under the page's best container."""
    tree, blocks = text_blocks(page or "")
    for chosen in (path, best_path(tree, blocks)):
        if chosen is None:
            continue
        labels = chosen.split("/") if chosen else []
        met = [0]  # how many of the labels the path to an element begins with; it is under them once all are met
        for k in range(1, len(tree.tag)):
            outer = met[tree.parent[k]]
            if outer is not None and outer < len(labels):
                outer = outer + 1 if tree.label[k] == labels[outer] else None
            met.append(outer)
        texts = [text for element, text, _ in blocks if met[element] == len(labels)]
        if texts:
            return "\n\n".join(texts)
    return ""


@F.pandas_udf(StringType())
def page_vote(pages: pd.Series) -> pd.Series:
    return pages.map(lambda page: best_path(*text_blocks(page or "")))


@F.pandas_udf(StringType())
def page_text(pages: pd.Series, paths: pd.Series) -> pd.Series:
    return pd.Series([main_text(page, path) for page, path in zip(pages, paths)], dtype=object)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    A null or empty page has an empty text.  Pages without a host in their URL
    have no others to agree with and use their own best container.  Of paths
    with equally many votes the first in code point order wins.
    """
    host = F.lower(url_part(F.col("url"), 1))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    votes = (hosted.filter("host != ''").select("host", page_vote("html").alias("path")).filter("path is not null")
             .groupBy("host", "path").agg(F.count("*").alias("votes")))
    winners = store_table(votes.groupBy("host").agg(F.min(F.struct(-F.col("votes"), "path")).alias("best"))
                          .select("host", F.col("best.path").alias("path")), "host-paths")
    return (hosted.join(winners, "host", "left")
            .select("page_id", "url", page_text("html", "path").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(read_table(spark, folder, "pages"))
