"""Main text of web pages: boosted trees over the nodes of the page's tree.

Every element gets a score from its subtree's text density and link share, the
words in its class and id, its depth and what its siblings look like. The
scores are then decoded over the tree: an element that is left out takes all
below it along, and one that is kept needs all above it kept. Among all such
choices the likeliest one wins, so no part of a menu survives inside a dropped
menu and no article is lost inside a dropped frame.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.batches import map_texts
from runnel.llm.boosted_trees import BoostedTrees, fit_trees
from runnel.llm.page_layouts import training_pages
from runnel.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SKIPPED = frozenset("script style noscript template title head iframe svg select button "
                    "textarea object canvas".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i img ins kbd label mark q s "
                   "samp small span strong sub sup time tt u var wbr del".split())
#: Start tags that end an open element, and up to which element that may reach.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
          "th": ({"td", "th"}, {"tr", "table"}), "dt": ({"dt", "dd"}, {"dl"}),
          "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"})}
#: Elements with a feature of their own.
TAGS = ["nav", "header", "footer", "aside", "form", "article", "main", "p", "h1", "li", "div", "a"]
TAG_NUMBER = {tag: i for i, tag in enumerate(TAGS)}
AROUND_TAGS, MAIN_TAGS = frozenset(["nav", "footer", "aside", "form"]), frozenset(["article", "main"])
AROUND_WORDS = re.compile(
    r"(?:^|[\s_-])(?:nav\w*|menu|breadcrumbs?|header|masthead|top|sidebar|related|widget|footer|copyright|"
    r"ads?|adverts?|advertisement|sponsor\w*|promo\w*|banner|cookies?|consent|newsletter|notice|"
    r"comments?|discussion|search|login|subscribe|share|social)(?=$|[\s_-])")
COMMENT_WORDS = re.compile(r"(?:^|[\s_-])(?:comments?|discussion)(?=$|[\s_-])")
MAIN_WORDS = re.compile(r"(?:^|[\s_-])(?:content|article|body|post|entry|story|main|text)(?=$|[\s_-])")


class PageTree(HTMLParser):
    """Elements as parallel lists, in page order; element 0 is the page."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.marked = ["#page"], [-1], [""], [True]
        self.pieces: list[tuple[int, str]] = []  # (element, text); None text ends a block
        self.open = [0]
        self.places = defaultdict(list)  # of each tag's elements in self.open
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.pieces.append((-1, ""))
            if tag != "#page" and tag not in VOID:
                self.end({"p"}, {"article", "div", "td", "th", "li", "section", "body"})
        if tag in CLOSES:
            self.end(*CLOSES[tag])
        if tag in VOID:
            if tag == "br":
                self.pieces.append((self.open[-1], " "))
            return
        values = dict(attrs)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.names.append(f"{values.get('class') or ''} {values.get('id') or ''} "
                          f"{values.get('role') or ''}".lower())
        self.marked.append("data-main" in values)
        self.places[tag].append(len(self.open))
        self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def end(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` is nearer."""
        def innermost(names: set[str]) -> int:
            return max((self.places[t][-1] for t in names if self.places.get(t)), default=0)

        k = innermost(tags)
        if k and k >= innermost(within):
            for i in self.open[k:]:
                self.places[self.tags[i]].pop()
            del self.open[k:]

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.pieces.append((-1, ""))
        self.end({tag}, set() if tag not in INLINE else {"p", "div", "td", "li", "article", "section"})

    def handle_data(self, data):
        self.pieces.append((self.open[-1], data))

    def unknown_decl(self, data):
        """Sections such as CDATA have no text to show."""


def node_features(tree: PageTree) -> np.ndarray:
    """One row per element."""
    n, parents, tags = len(tree.tags), tree.parents, tree.tags
    text, linked, nodes, children = [0] * n, [0] * n, [1] * n, [0] * n
    depth, position = [0] * n, [0] * n
    around, main, inside_around, inside_main = [0] * n, [0] * n, [0] * n, [0] * n
    comments, holds_main, holds_heading, inside_bare = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for i in range(1, n):
        p = parents[i]
        depth[i] = depth[p] + 1
        in_link[i] = in_link[p] or tags[i] == "a"
        if tree.names[i] != "  ":
            around[i] = bool(AROUND_WORDS.search(tree.names[i]))
            main[i] = bool(MAIN_WORDS.search(tree.names[i]))
            comments[i] = bool(COMMENT_WORDS.search(tree.names[i]))
        comments[i] += comments[p]
        inside_around[i] = inside_around[p] + around[p] + (tags[p] in AROUND_TAGS)
        inside_main[i] = inside_main[p] + main[p] + (tags[p] in MAIN_TAGS)
        children[p] += 1
        position[i] = children[p]
    for i, piece in tree.pieces:
        if i >= 0:
            size = len(piece.strip())
            text[i] += size
            linked[i] += size * in_link[i]
    own = text[:]
    for i in range(n - 1, 0, -1):
        p = parents[i]
        text[p] += text[i]
        linked[p] += linked[i]
        nodes[p] += nodes[i]
        holds_main[p] |= holds_main[i] or tags[i] in MAIN_TAGS or main[i] and not around[i]
        holds_heading[p] |= holds_heading[i] or tags[i] == "h1"
    least = [text[0]] * n  # text of the smallest element above that sounds like no article
    for i in range(1, n):
        p = parents[i]
        odd = around[p] or tags[p] in AROUND_TAGS
        least[i] = min(least[p], text[p]) if odd else least[p]
        inside_bare[i] = inside_bare[p] + (odd and not holds_main[p])
    above = [0, *parents[1:]]
    counts = np.array([text, own, linked, nodes, children, depth, position, around, main,
                       inside_around, inside_main, comments, holds_main, holds_heading, inside_bare,
                       least], dtype=float)
    text, own, linked, nodes, children, depth, position, *names, least = counts
    share = linked / np.maximum(text, 1)
    which = np.zeros((n, len(TAGS) + 1))
    which[np.arange(n), [TAG_NUMBER.get(t, len(TAGS)) for t in tags]] = 1
    return np.column_stack([
        which[:, :-1], np.log1p(np.column_stack([text, own, own[above], text / nodes, nodes, children[above]])),
        share, share[above], depth, *names, position / np.maximum(children[above], 1),
        text / np.maximum(text[above], 1), text / max(text[0], 1),
        least / max(text[0], 1)])


def decode(tree: PageTree, margin: np.ndarray) -> list[bool]:
    """The likeliest choice of elements in which a kept one has only kept ones
    above it. ``margin`` is each element's log odds of belonging to the article."""
    # What keeping an element gains, beyond leaving out all of its subtree.
    best = [-1e9 if tag in SKIPPED else m for tag, m in zip(tree.tags, margin.tolist())]
    best[0] = 0.0
    for i in range(len(best) - 1, 0, -1):
        if best[i] > 0:
            best[tree.parents[i]] += best[i]
    kept = [True] * len(best)
    for i in range(1, len(best)):
        kept[i] = kept[tree.parents[i]] and best[i] > 0
    return kept


def block_text(tree: PageTree, kept: list[bool]) -> str:
    """Texts of the kept elements: one line per block, white space folded."""
    blocks, line = [], []
    for i, piece in [*tree.pieces, (-1, "")]:
        if i < 0:
            joined = " ".join("".join(line).split())
            if joined:
                blocks.append(joined)
            line = []
        elif kept[i]:
            line.append(piece)
    return "\n".join(blocks)


def train_page_model() -> BoostedTrees:
    """Fit the node model to the made-up layouts."""
    trees = [PageTree(page) for page in training_pages()]
    return fit_trees(np.concatenate([node_features(t) for t in trees]),
                     np.concatenate([np.array(t.marked, dtype=float) for t in trees]), n_trees=120, depth=5)


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Main text of each page; empty if it has none. The elements of up to a
    hundred pages are scored together."""
    found = []
    for k in range(0, len(pages), 100):
        trees = [PageTree(page) for page in pages[k:k + 100]]
        margins = model.margin(np.concatenate([node_features(t) for t in trees]))
        ends = np.cumsum([len(t.tags) for t in trees])
        found += [block_text(t, decode(t, m)) for t, m in zip(trees, np.split(margins, ends[:-1]))]
    return found


def extract_main_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``key``, ``text`` and ``n_chars`` (code points) of every page.

    A null or empty page has an empty text. Pages are read whole and one by
    one; repeated rows each get their own result.
    """
    model = pages.sparkSession.sparkContext.broadcast(train_page_model())

    def prepare():
        def extract(texts: list[bytes]) -> list[list]:
            found = main_texts([t.decode("utf-8", "replace") for t in texts], model.value)
            return [found, [len(t) for t in found]]
        return extract

    return map_texts(pages, key, html, prepare, "text string, n_chars long")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its address."""
    pages = read_table(spark, data_dir, "pages").withColumn("page", F.struct("page_id", "url"))
    return extract_main_text(pages, key="page").select("page.page_id", "page.url", "text", "n_chars")
