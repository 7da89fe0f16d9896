"""Main text of pages: reading blocks, labelling them, and whole pages made up for this test."""

import random

import numpy as np
import pytest

from starmart.llm import main_text
from starmart.llm.page_blocks import page_blocks
from starmart.llm.page_layouts import MARK, training_page

PAGE = """<!DOCTYPE html><html><head><title>A title</title><style>p{margin:0}</style><script>var t="</p><p>no";</script></head>
<body><div class="cookie-consent">We use cookies.</div><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<!-- <p>hidden</p> --><article><h1>Bread &amp;   butter</h1><p>The <b>first</b>
 paragraph&#33;<p>The second one is longer, and it has no end tag.<br><p>caf&eacute;</p></article>
<section id="comments"><h3>2 comments</h3><div class="comment"><p>I liked this article a lot.</p></div></section>
<form><label>Your name</label><input></form><aside class="related">Read this too, it is good.</aside><footer>&copy; 2024</footer>"""


def test_blocks_are_read_in_order():
    texts = [b.text for b in page_blocks(PAGE)]
    assert texts[:5] == ["A title", "We use cookies.", "Home", "News", "Bread & butter"]
    assert texts[5:8] == ["The first paragraph!", "The second one is longer, and it has no end tag.", "café"]
    assert page_blocks(None) == page_blocks("") == page_blocks("<p> \n</p><script>x") == []
    assert [b.text for b in page_blocks("a < b <p>c<table><tr><td>1<td>2<tr><td>3")] == ["a < b", "c", "1", "2", "3"]


def test_gradients_equal_differences():
    rng = random.Random(5)
    pages = [page_blocks(training_page(rng)) for _ in range(5)]
    truth = np.array([b.text.startswith(MARK) for page in pages for b in page], float)
    data, labeller = main_text.Sequences(pages, {}), main_text.Labeller(3)

    def loss():
        scores = labeller.scores(data)
        return -np.mean(truth * np.log(scores) + (1 - truth) * np.log(1 - scores))

    for name, slope in labeller.gradients(data, truth).items():
        weights, at = labeller.weights[name], np.unravel_index(np.abs(slope).argmax(), slope.shape)
        given, losses = weights[at], []
        for step in (1e-5, -1e-5):
            weights[at] = given + step
            losses.append(loss())
        weights[at] = given
        assert slope[at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-3)


def test_new_layouts_are_labelled():
    rng, wrong, total = random.Random(99), 0, 0
    for page in filter(None, (page_blocks(training_page(rng)) for _ in range(300))):
        plain = [b._replace(text=b.text.lstrip(MARK) or "-") for b in page]
        scores = main_text.fit().scores(main_text.Sequences([plain], {}))
        wrong += sum((s > 0.5) != b.text.startswith(MARK) for s, b in zip(scores, page))
        total += len(page)
    assert wrong < 0.01 * total


def test_whole_pages(spark):
    long = "<article>" + "".join(f"<p>Sentence number {i} of a long article.</p>" for i in range(30_000)) + "</article>"
    rows = [(1, PAGE, "x", "y"), (1, PAGE, "x", "y"), (2, None, None, None), (None, "", "x", "y"), (3, long, "x", "y")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, _html string")
    got = main_text.main_text(pages)
    assert got.columns == ["page_id", "text", "_html", "main_text"]
    found = [r.main_text for r in got.collect()]
    article = "Bread & butter\nThe first paragraph!\nThe second one is longer, and it has no end tag.\ncafé"
    assert found[:4] == [article, article, "", ""] and found[4].count("\n") == 29_999
    assert main_text.main_text(pages.limit(0), name="text").collect() == []
