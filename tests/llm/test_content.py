"""Main text of given pages and of made-up pages with other layouts; message passing against enumeration."""

from __future__ import annotations

import itertools
import os
import re
from html import unescape

import pytest

from threadlake.llm.content import ContentModel, PageTree, extract_content, train_content_model

SENTENCE = "Some longer sentence about the matter of the day, which readers came for. "

# Made up for the test: (html, main text).
LAYOUTS = [
    (
        f"<body><header><a href=/>Site</a> Daily news</header><div class='sidebar'><p>{SENTENCE}</p></div>"
        f"<div id=content><h1>A title</h1><p>{SENTENCE}<p>Short &amp; <b>bo</b>ld.<br>New&nbsp;line</div>"
        f"<div class='comments'><p>{SENTENCE * 3}</p></div><form><p>Your name</p></form><footer>(c) us</footer>",
        f"A title\n\n{SENTENCE.strip()}\n\nShort & bold. New line",
    ),
    (
        f"<main><div class='cookie-notice'>We use cookies. {SENTENCE}</div><section><p>{SENTENCE * 2}</p><ul><li>One"
        f"<li>Two</ul></section><aside>{SENTENCE}</aside></main><script>if (a < b) '</p>'</script>",
        f"{(SENTENCE * 2).strip()}\n\nOne\n\nTwo",
    ),
    ("", ""),
    ("<nav><a href=x>Only</a> <a href=y>menus</a></nav>", ""),
    ("<p", ""),
    # A page that leaves out </head>.
    (
        f"<!doctype html><html><head><meta charset=utf-8><title>Site</title><style>p {{}}</style><body><nav><a href=/>Home</a></nav>"
        f"<article><h1>A title</h1><p>{SENTENCE}</article>",
        f"A title\n\n{SENTENCE.strip()}",
    ),
]


@pytest.fixture(scope="module")
def pages(spark, small_root):
    return spark.read.parquet(os.path.join(os.path.dirname(small_root), "sf0.01", "pages.parquet"))


def test_given_pages(spark, pages):
    model = train_content_model(pages)
    got = {r["page_id"]: r["text"] for r in extract_content(pages, model).collect()}
    for row in pages.collect():
        article = re.search(r"<article>(.*?)(</article>|$)", row["html"] or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        plain = [" ".join(unescape(re.sub("<[^>]*>", " ", b)).split()) for b in blocks]
        assert got[row["page_id"]] == "\n\n".join(b for b in plain if b)


def test_other_layouts(spark, pages):
    made = spark.createDataFrame(
        [(i, h, "x") for i, (h, _) in enumerate(LAYOUTS)] + [(None, None, None)], "page_id long, html string, url string"
    )
    for model in (train_content_model(pages), train_content_model(made.where("html is null"))):
        got = {r["page_id"]: r["text"] for r in extract_content(made, model).collect()}
        assert got.pop(None) == ""
        assert got == {i: text for i, (_, text) in enumerate(LAYOUTS)}


@pytest.mark.parametrize("body", ["<body>One<p>Two", "<p>One<p>Two", "<b>One</b> two", "One<br>two", "<hr>One"])
def test_body_ends_head(body):
    head = "<html><head><title>Site</title>\n<link href=x><script>let a</script>\n"
    texts = [[t for t in PageTree(head + end + body).text if t] for end in ("", "</head>")]
    assert texts[0] == texts[1] != []


def test_marginals_match_enumeration():
    model = ContentModel({("plain:True", "False"): 3, ("plain:True", "True"): 9, ("text:False", "True"): 5, ("size:long", "True"): 2})
    tree = PageTree("<div class=ad>Buy<p>this thing.</div><article><p>A text.</p>Tail</article>")
    n = len(tree.parent)
    weight = [1.0] * n
    for i in range(n):
        for feature in tree.features(i):
            weight[i] *= model.weight[feature]
    total, content = 0.0, [0.0] * n
    for labels in itertools.product((0, 1), repeat=n):
        p = 1.0
        for i, label in enumerate(labels):
            p *= weight[i] if label else 1.0
            chance = model.step[tree.name[i]][labels[tree.parent[i]]] if i else 0.5
            p *= chance if label else 1 - chance
        total += p
        content = [c + p * label for c, label in zip(content, labels, strict=True)]
    assert model.marginals(tree) == pytest.approx([c / total for c in content])
