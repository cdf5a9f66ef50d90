"""Main text of web pages from a tree-structured graphical model of the DOM.

Every block element and every run of text is a node that is content or not. Potentials
between parent and child and between a node and its features are counted on labelled pages; messages
up and down the tree then give each run of text its marginal probability of being content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser


import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 2_000

# Elements whose text is never shown as part of a page's body.
HIDDEN = frozenset("head script style noscript template svg math iframe object select textarea button title".split())
# Elements that may stand in a head; any other one begins the body, as does text.
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var br wbr img input".split()
)

# Words in tag names, classes, ids and roles that mark a part of a page.
MENU_WORDS = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies copyright disqus footer form header legal login masthead menu modal nav navbar navigation newsletter "
    "notice pagination pager popup promo promoted recommended related reply replies search share sharing sidebar "
    "signup social sponsor sponsored subscribe tags toolbar widget".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# How far one feature may move the odds of a run of text. Layouts differ, so length and
# punctuation learned on some pages say little about others; links say much everywhere.
TRUST = {"links": 10.0, "size": 1.1, "end": 1.1}

# Part of each parent-child potential that is not learned: a child is like its parent, and
# a part named as a menu is none of the content.
_PRIOR_WEIGHT = 0.01
_PRIOR = {"menu": (0.001, 0.001), "content": (0.5, 0.999), "plain": (0.01, 0.9), "text": (0.01, 0.9)}

_WORD = re.compile("[a-z]+")

# A tag that the end of a page cut off.
_CUT_TAG = re.compile("<[/!a-zA-Z][^<>]*$")


class PageTree(HTMLParser):
    """Nodes of a page in document order: block elements, and runs of text as leaves.

    ``parent`` holds the number of each node's parent, -1 for the root; ``text`` is None for elements.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.name, self.text, self.links = [-1], ["html"], ["plain"], [None], [0]
        self._open: list[tuple[str, int]] = [("html", 0)]
        self._run: list[str] = []
        self._linked = self._in_link = 0
        self._hidden = 0
        self.feed(_CUT_TAG.sub("", html))
        self.close()
        self._end_run()

    def _add(self, tag: str, name: str, text: str | None, links: int = 0) -> int:
        for column, value in zip(
            (self.parent, self.tag, self.name, self.text, self.links),
            (self._open[-1][1], tag, name, text, links),
            strict=True,
        ):
            column.append(value)
        return len(self.parent) - 1

    def _end_run(self) -> None:
        text = " ".join("".join(self._run).split())
        if text:
            self._add("#text", "text", text, self._linked)
        self._run, self._linked = [], 0

    def _close_to(self, position: int) -> None:
        self._end_run()
        self._hidden -= sum(tag in HIDDEN for tag, _ in self._open[position:])
        del self._open[position:]

    def _end_head(self) -> None:
        if self._open[-1][0] == "head":
            self._close_to(len(self._open) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD:
            self._end_head()
        if tag in INLINE:
            self._in_link += tag == "a"
            if tag == "br":
                self._run.append(" ")
            return
        self._end_run()
        self._in_link = 0
        if tag in VOID:
            return
        # A block ends an open paragraph, and an item or cell the one before it.
        for position in range(len(self._open) - 1, 0, -1):
            above = self._open[position][0]
            if above == "p" or (above == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option")):
                self._close_to(position)
            if above not in ("p", "dt", "dd"):
                break
        words = set(_WORD.findall(" ".join([tag, *(v or "" for k, v in attrs if k in ("class", "id", "role"))]).lower()))
        menu, body = bool(words & MENU_WORDS), bool(words & CONTENT_WORDS)
        # Wrappers of whole pages tend to name everything in them.
        name = "plain" if menu == body or tag == "body" else "menu" if menu else "content"
        self._open.append((tag, self._add(tag, name, None)))
        self._hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash of ordinary elements

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self._in_link = max(0, self._in_link - (tag == "a"))
            return
        for position in range(len(self._open) - 1, 0, -1):
            if self._open[position][0] == tag:
                self._close_to(position)
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self._hidden:
            self._run.append(data)
            if self._in_link:
                self._linked += len(data)

    def features(self, node: int) -> tuple[str, ...]:
        text = self.text[node]
        if text is None:
            return ()
        size = len(text)
        return (
            f"links:{'many' if 2 * self.links[node] > size else 'few'}",
            f"size:{'short' if size < 80 else 'long'}",
            f"end:{'stop' if text[-1] in '.!?…。！？' else 'open'}",
        )


def landmark_labels(tree: PageTree) -> list[bool] | None:
    """Labels of a page that marks its article: text in ``article`` or ``main`` outside any menu part.

    An element is content when most of its text is. None without such an element.
    """
    if not {"article", "main"} & set(tree.tag):
        return None
    n = len(tree.parent)
    inside = [False] * n
    balance = [0] * n
    for i in range(1, n):
        inside[i] = tree.name[i] != "menu" and (tree.tag[i] in ("article", "main") or inside[tree.parent[i]])
        if tree.text[i] is not None:
            balance[i] = len(tree.text[i]) if inside[i] else -len(tree.text[i])
    for i in range(n - 1, 0, -1):
        balance[tree.parent[i]] += balance[i]
    return [b > 0 for b in balance]


class ContentModel:
    """Potentials of the page tree, from counts of (feature, label) and (child's kind and parent's label, label)."""

    def __init__(self, counts: dict[tuple[str, str], float]):
        share = lambda feature, label: (counts.get((feature, label), 0) + 1) / (
            sum(n for (f, of), n in counts.items() if of == label and f.split(":")[0] == feature.split(":")[0]) + 2
        )
        self.weight = {}
        for feature in ("links:many", "links:few", "size:short", "size:long", "end:stop", "end:open"):
            trust = TRUST[feature.split(":")[0]]
            self.weight[feature] = min(max(share(feature, "True") / share(feature, "False"), 1 / trust), trust)
        if not counts:
            self.weight["links:many"] = 1 / TRUST["links"]
        # For each kind of child: its chance to be content below other parts, and below content.
        self.step = {}
        for kind, priors in _PRIOR.items():
            chances = []
            for above, prior in zip(("False", "True"), priors, strict=True):
                no, yes = (counts.get((f"{kind}:{above}", label), 0) for label in ("False", "True"))
                learned = yes / (no + yes) if no + yes else prior
                chances.append((1 - _PRIOR_WEIGHT) * learned + _PRIOR_WEIGHT * prior)
            self.step[kind] = tuple(chances)

    def marginals(self, tree: PageTree) -> list[float]:
        """Probability of every node to be content, by one pass of messages up the tree and one down."""
        n = len(tree.parent)
        bound = lambda odds: min(max(odds, 1e-100), 1e100)
        below = [1.0] * n  # odds for content by the node itself and all below it
        sent = [1.0] * n
        for i in range(n - 1, -1, -1):
            for feature in tree.features(i):
                below[i] *= self.weight[feature]
            if i:
                other, same = self.step[tree.name[i]]
                odds = below[i] = bound(below[i])
                sent[i] = (1 - same + same * odds) / (1 - other + other * odds)
                below[tree.parent[i]] = bound(below[tree.parent[i]] * sent[i])
        odds = list(below)
        for i in range(1, n):
            other, same = self.step[tree.name[i]]
            above = odds[tree.parent[i]] / sent[i]  # the parent without what this node told it
            odds[i] = bound(below[i] * (other + same * above) / (1 - other + (1 - same) * above))
        return [o / (1 + o) for o in odds]

    def main_text(self, html: str) -> str:
        tree = PageTree(html)
        chance = self.marginals(tree)
        return "\n\n".join(t for t, p in zip(tree.text, chance, strict=True) if t is not None and p > 0.5)


def train_content_model(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> ContentModel:
    """Count the potentials on about ``max_pages`` of the pages that mark their article with ``article`` or ``main``.

    Pages are chosen by a hash of their html; what comes to the Spark driver is one count per
    feature and label, some thirty numbers. Without such pages the model rests on its priors.
    """
    labelled = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]")).select("html")
    every = max(1, labelled.count() // max_pages)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for html in batch["html"]:
                tree = PageTree(html)
                labels = landmark_labels(tree)
                for i in range(1, len(tree.parent)) if labels else ():
                    seen[f"{tree.name[i]}:{labels[tree.parent[i]]}", str(labels[i])] += 1
                    seen.update((f, str(labels[i])) for f in tree.features(i))
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["feature", "label", "n"])

    counts = (
        labelled.where(F.pmod(F.xxhash64("html"), F.lit(every)) == 0)
        .mapInPandas(count, "feature string, label string, n long")
        .groupBy("feature", "label")
        .agg(F.sum("n").alias("n"))
    )
    return ContentModel({(r["feature"], r["label"]): r["n"] for r in counts.collect()})


def extract_content(pages: DataFrame, model: ContentModel) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``: the main text of its whole ``html``.

    Character references are decoded, white space inside a block becomes one space, and
    blocks follow each other in page order with an empty line between them. Null, empty
    and text-free pages give an empty text. Repeated rows stay repeated.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [model.main_text(html or "") for html in batch.pop("html")]
            yield batch

    kind = pages.schema["page_id"].dataType.simpleString()
    return (
        pages.select(F.col("page_id").cast("string"), F.col("url").cast("string"), F.col("html").cast("string"))
        .mapInPandas(extract, "page_id string, url string, text string")
        .withColumn("page_id", F.col("page_id").cast(kind))
    )
