"""Test message passing against brute-force enumeration, and extraction on synthetic holdouts."""

import html
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm import dom, extraction, layouts
from loanlens.llm.queries import main_page_texts, read_corpus_table
from loanlens.llm.tree_model import Forest, TreeModel
from loanlens.runtime import create_small_table
from tests.llm.support import write_data_dir, prose, with_clashing_columns
from tests.support import sample_dir, sample_table, collect_sorted

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = (
    "< </ > <p> <h1> <div> </div> <nav> <li> <td> <a\thref> = ' x & !--".split(" ")
)
FURNITURE = (
    "<nav><a href=/>{}</a></nav>",
    "<div class='cookie-notice'>{}</div>",
    "<div class=ad><p>{}</p></div>",
    "<aside><p>{}</p></aside>",
    "<section id=comments><div><p>{}</p></div></section>",
    "<footer>{}</footer>",
)


def labelled_page(seed):
    rng = random.Random(seed)

    def make_text():
        return " ".join(prose(rng.getrandbits(32), rng.choice([1, 5, 30, 60])).split())

    def make_boilerplate():
        return "".join(
            part.format(make_text())
            for part in rng.sample(FURNITURE, rng.randint(0, 3))
        )

    title, *paragraphs = (make_text() for _ in range(rng.randint(2, 7)))
    body = (
        f"<h1>{title}</h1>"
        + "".join(f"<p>{p}</p>" for p in paragraphs)
        + make_boilerplate()
    )
    article = rng.choice(["<article>{}</article>", "<div class=post>{}</div>"]).format(
        body
    )
    return make_boilerplate() + article + make_boilerplate(), " ".join(
        [title, *paragraphs]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(labelled_page, range(200)),
        (None, "a"),
        ("<p>a", None),
        ("<p>a", "not there"),
    ]
    return extraction.fit_extractor(
        create_small_table(spark, rows, "html string, text string")
    )


@pytest.mark.parametrize("seed", range(5))
def test_marginals_match_brute_force_enumeration(seed):
    rng = np.random.default_rng(seed)
    parents, depths = [-1, -1], [0, 0]
    for node in range(2, 9):
        parents.append(int(rng.integers(node)))
        depths.append(depths[parents[-1]] + 1)
    parents = np.array(parents)
    kinds = rng.integers(3, size=9)
    forest = Forest(parents, np.array(depths), kinds, rng.normal(size=(9, 4)))
    model = TreeModel(rng.normal(size=4), rng.normal(0, 2, (3, 2)))

    states = np.array(list(product([0, 1], repeat=9)))
    edges = model.couplings[kinds, states[:, parents]] * (parents >= 0)
    probs = np.exp((states * (forest.features @ model.weights + edges)).sum(axis=1))
    probs /= probs.sum()
    node_marginals, edge_marginals = model.marginals(forest)
    np.testing.assert_allclose(node_marginals, probs @ states)
    edge_states = states * states[:, parents] * (parents >= 0)
    np.testing.assert_allclose(edge_marginals, probs @ edge_states)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<P>un<b>cut</b><br>line\n &amp;&#32;&lt;p&gt;<p>next",
            ["uncut line & <p>", "next"],
        ),
        ("<script>'</p>'</script>a<!-- <p>b -->c<style>d", ["ac"]),
        (
            "<p title='a > b' class=\"x'y\">1 < 2</span></div><li>a<li>b",
            ["1 < 2", "a", "b"],
        ),
        (
            "<p>a<span class=ad>b<span hidden>c</span></span>d<span hidden>e<p>f",
            ["abd", "f"],
        ),
        ("<svg/>a<svg><title>b</title></svg> c <a href='", ["a c"]),
    ],
)
def test_parser_matches_browser_behavior(page, blocks):
    assert [node.text for node in dom.parse(page) if node.text] == blocks


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_normalized_text(model, fragments):
    [text] = extraction.extract_batch_texts(model, ["".join(fragments)])
    assert text == " ".join(text.split())


def test_accuracy_on_held_out_pages(model):
    pages, expected = zip(*map(labelled_page, range(1000, 1200)))
    assert (
        np.mean(np.equal(extraction.extract_batch_texts(model, pages), expected))
        >= 0.98
    )


def test_handles_edge_case_rows(spark, model):
    line = "a long enough line of running text, as an article would have."
    page = "<nav><a href=/>Home</a></nav><article><h1>\U0001f3e0</h1>{}</article>"
    long = page.format(f"<p>{line}" * 30_000)
    nested = "<div>" * 5000 + page.format(f"<p>{line}")
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", long),
        (3, None, nested),
        (3, None, nested),
    ]
    pages = with_clashing_columns(create_small_table(spark, rows, PAGE_SCHEMA))
    texts = [
        "",
        "",
        " ".join(["\U0001f3e0"] + [line] * 30_000),
        *[f"\U0001f3e0 {line}"] * 2,
    ]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert collect_sorted(extraction.extract_main_text(pages, model)) == expected
    assert extraction.extract_main_text(pages.limit(0), model).collect() == []


def test_trains_on_labels_derived_from_markup(spark):
    pages = read_corpus_table(spark, sample_dir("sf0.01"), "pages")
    model = extraction.fit_extractor(
        extraction.label_by_markup(pages.filter("page_id < 100"))
    )
    for row in extraction.extract_main_text(pages, model, carry=["html"]).collect():
        article = re.search("(?s)<article>(.*)</article>", row.html)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_training_requires_labelled_pages(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        extraction.fit_extractor(
            create_small_table(spark, [], "html string, text string")
        )


def test_f1_on_held_out_layouts(spark):
    model = extraction.fit_default_extractor(create_small_table(spark, [], PAGE_SCHEMA))
    scores = defaultdict(list)
    for seed in range(5000, 6000):
        generator = layouts.PageGenerator(seed)
        page, text = generator.page()
        expected = text.split()
        actual = extraction.extract_batch_texts(model, [page])[0].split()
        overlap = (Counter(expected) & Counter(actual)).total()
        scores[generator.naming].append(
            (2 * overlap + 1) / (len(expected) + len(actual) + 1)
        )
    thresholds = {"tags": 0.95, "classes": 0.95, "mixed": 0.9, "none": 0.8}
    assert all(
        np.mean(scores[naming]) >= threshold for naming, threshold in thresholds.items()
    )


def test_query_keeps_content_with_misleading_attributes_and_drops_boilerplate(
    spark, tmp_path
):
    line = "The council met on Monday, and talked at some length about the old harbour road."
    parts = [
        '<p>It closed at <span class="share-price">$41.20</span> on Friday.</p>',
        '<p>All the <span class="search-highlight">bridge</span>s were shut.</p>',
        '<p>They applied <span class="legal-term">habeas corpus</span> to the case.</p>',
        f'<h2 id="side-effects">Side effects</h2><p>{line}</p>',
        '<h2><span id="Social_life">Social life</span></h2>',
        f'<section id="related-work"><h2>Related work</h2><p>{line}</p></section>',
        f'<section id="social-impact"><p>{line}</p><ul><li>Jobs</li></ul></section>',
        f'<section id="banner-years"><h2>Banner years</h2><p>{line}</p></section>',
        '<table class="share-prices"><tr><td>ACME</td><td>12</td></tr></table>',
    ]
    boilerplate = [
        '<div class="ad-slot"><p>Buy two kettles today and get a third one free.</p></div>',
        '<span class="advert">Advertisement</span>',
        '<div class="related-posts"><h3>More</h3><a href="/a">Another story</a></div>',
        f'<section id="comments"><h2>Comments</h2><p>{line}</p><p>Me too!</p></section>',
    ]
    layout = (
        "<nav><a href=/>Home</a></nav><article>{}</article><footer>All rights</footer>"
    )
    articles = [f"<h1>Harbour</h1><p>{line}</p>{part}<p>{line}</p>" for part in parts]
    cases = [
        (layout.format(body + extra), body)
        for body in articles
        for extra in ["", *boilerplate]
    ]
    samples = sample_table("sf0.01", "pages")["html"].to_pylist()
    cases += [
        (page, re.search("(?s)<article>(.*)</article>", page)[1]) for page in samples
    ]
    cases += [(None, ""), ("", "")]

    pages = create_small_table(
        spark, [(n, None, page) for n, (page, _) in enumerate(cases)], PAGE_SCHEMA
    )
    actual = collect_sorted(
        main_page_texts(spark, write_data_dir(pages, tmp_path / "some", "pages"))
    )
    for (_, _, text, n_chars), (_, article) in zip(actual, cases, strict=True):
        plain_text = re.sub("<[^>]*>", " ", re.sub("</?span[^>]*>", "", article))
        assert text == " ".join(html.unescape(plain_text).split()) and n_chars == len(
            text
        )
    assert (
        main_page_texts(
            spark, write_data_dir(pages.limit(0), tmp_path, "pages")
        ).collect()
        == []
    )
