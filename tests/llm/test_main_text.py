"""Main text of pages: parsing, exact inference, and accuracy on pages not trained on."""

from itertools import product

import numpy as np
import pytest

from arcflow.llm import labelled_pages, main_text, tree_model
from arcflow.llm.page_tree import parse


def texts(html):
    return list(parse(html).texts.values())


@pytest.mark.parametrize(
    ("html", "want"),
    [
        (None, []),
        ("", []),
        ("plain &lt;text&gt; 1 < 2 &amp &eacute;", ["plain <text> 1 < 2 & é"]),
        ("<p>one<b> two\n\n<i>three</i><br>four<p>five</p>six", ["one two three four", "five", "six"]),
        ("<ul><li>a<ul><li>b<li>c</ul>d<li>e</ul>", ["a", "b", "c", "d", "e"]),
        ("<table><tr><td>a<td><p>b</div>c<tr><th>d</table>e", ["a", "bc", "d", "e"]),
        ('a<!-- <p>x</p> -->b<script>"</p>"</SCRIPT >c<style>x', ["abc"]),
        ('<p title="a > b">x</p><p title="never closed>y</p>z', ["x", "y", "z"]),
        ("a<!-->b<!-- open", ["ab"]),
        ("<TITLE>t</TITLE><DIV>up&nbsp;per</DIV>", ["up per"]),
        ("a<hr>b</p></nothing>c<", ["a", "b", "c<"]),
    ],
)
def test_text_runs(html, want):
    assert texts(html) == want


def test_deep_and_long_pages_keep_their_text():
    assert texts("<div>" * 20_000 + "deep" + "</div>" * 20_000 + "<p>end") == ["deep", "end"]
    assert len(texts("<p>x" * 50_000)) == 50_000
    assert texts("<a href='" * 2_000)  # never closed: read as text


def test_marginals_equal_enumeration():
    parents = np.array([-1, 0, 0, 1, 1, 3])
    depths = np.array([0, 1, 1, 2, 2, 3])
    edges = np.array([0, 0, 1, 1, 0, 1])
    nodes, signs = np.arange(6), np.array([0, 1, 2, 0, 1, 2])
    rng = np.random.default_rng(1)
    model = tree_model.TreeModel(rng.normal(size=3), rng.normal(size=(2, 2, 2)))
    one, total = np.zeros(6), 0.0
    for labels in product((0, 1), repeat=6):
        score = sum(model.weights[signs[i]] for i in range(6) if labels[i])
        score += sum(model.pairs[edges[i], labels[parents[i]], labels[i]] for i in range(1, 6))
        total += np.exp(score)
        one += np.exp(score) * np.array(labels)
    found, both = model.marginals(tree_model.Forest(parents, depths, edges, nodes, signs))
    assert np.allclose(found, one / total)
    assert np.allclose(both[1:, :, 1].sum(axis=1), found[1:])


@pytest.fixture(scope="module")
def trained():
    return main_text.MainText.fit(labelled_pages.pages(main_text.TRAINING_PAGES))


def test_most_unseen_pages_come_out_whole(trained):
    pages = labelled_pages.pages(300, seed=77)
    right = 0
    for page, got in zip(pages, trained.extract(pages)):
        tree = parse(page)
        marked = [text for node, text in tree.texts.items() if tree.parents[node] in tree.marked]
        right += got == "\n".join(marked)
    assert right >= 0.9 * len(pages)


def test_edges_matter(trained):
    """Without messages between nodes, fewer pages come out whole."""
    alone = main_text.MainText(
        trained.signs, tree_model.TreeModel(trained.model.weights, np.zeros_like(trained.model.pairs))
    )
    pages = labelled_pages.pages(200, seed=5)
    assert sum(a != b for a, b in zip(trained.extract(pages), alone.extract(pages))) > 100


def test_pages_table(spark):
    # A page made up for the test.
    page = """<body><header>My site</header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies.
      </div><article><h1>Title &amp; more</h1><p>First  paragraph\nof <a href=/x>some</a> length, with a sentence.</p>
      <div class=ad>Buy this!</div><p>Short.</p></article><section class=comments><div class=comment><p>I liked
      this text a lot, thank you.</p></div></section><form><p>Sign up</p><input></form><footer>Imprint</footer>"""
    rows = [(1, page, "old"), (2, None, "old"), (3, "", None), (None, page, "old")]
    table = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {(r.page_id, r.text) for r in main_text.add_main_text(table).collect()}
    want = "Title & more\nFirst paragraph of some length, with a sentence.\nShort."
    assert got == {(1, want), (2, ""), (3, ""), (None, want)}
    assert main_text.add_main_text(table.limit(0)).count() == 0
