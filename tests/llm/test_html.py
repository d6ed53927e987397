"""Test main text extraction on hand-written and held-out pages. All pages are synthetic."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from tests.support import make_df, rows
from toxledger.llm.html.boosting import fit_boosted_trees
from toxledger.llm.html.dom import parse_pages
from toxledger.llm.html.extraction import (
    select_best_subtrees,
    extract_main_text,
    fit_content_model,
    layout_model,
    predict_main_texts,
)
from toxledger.llm.html.layouts import generate_example_pages
from toxledger.llm.queries import page_texts
from toxledger.sources.tables import read_table

FIRST_PARAGRAPH = (
    "The river rose through the night, and by morning the lower fields lay under water."
)
SECOND_PARAGRAPH = "Farmers moved their herds to the ridge while engineers checked the old stone bridge."
ARTICLE = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>No.</p><p>{SECOND_PARAGRAPH}</p>"
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a></ul>"
READER_COMMENT = "<p>I have lived here for forty years and have never seen anything quite like it.</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1><nav>{MENU}</nav></header><main><article>{ARTICLE}
        </article><aside>{READER_COMMENT}</aside></main><footer>{READER_COMMENT}</footer>""",
    "classes": f"""<div id=topMenu>{MENU}</div><div class="cookie-notice">{READER_COMMENT}</div>
        <div class="post-body">{ARTICLE}</div><div class=sidebar>{READER_COMMENT}</div>""",
    "unmarked": f"<div>{MENU}</div><div>{ARTICLE}</div><div>&copy; 2020 Daily</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>&copy; 2020 Daily</table>",
    "long comments": f"""<article>{ARTICLE}<section id=comments><h2>Comments</h2>{READER_COMMENT * 30}
        </section></article>""",
    "advert inside": f"""<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<div class=ad>Buy boots
        today</div><p>No.<p>{SECOND_PARAGRAPH}<form><p>Sign up for news</p><input></form></article>""",
    "wrapper": f"""<div class="page with-sidebar"><nav>{MENU}</nav><article>{ARTICLE}</article>
        <div class=sidebar>{READER_COMMENT}</div></div>""",
    "line breaks": f"""<div class=nav>{MENU}</div><div id=content><h2>Flood</h2>{FIRST_PARAGRAPH}<br>No.<br>
        <br>{SECOND_PARAGRAPH}</div><ol class=commentlist><li>{READER_COMMENT}<li>{READER_COMMENT}</ol>""",
    "flat": f"<body><nav>{MENU}</nav>{ARTICLE}<footer>{READER_COMMENT}</footer></body>",
    "bare": ARTICLE,
}


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a &amp;\n b&nbsp;&#233;<b>c</b><br>d<p>e", ["a & b éc", "d", "e"]),
        (
            "<script>x='</p>'</script><style>p{}</style><!-- no --><title>t</title>a",
            ["a"],
        ),
        (
            "<div>a<p hidden>b<p>c</div>d<span style='display: none'>e</span>",
            ["a", "c", "d"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul></div></p><![endif]>",
            ["a", "b", "c", "d"],
        ),
        ("<b><p>a</b>b</p>1 < 2", ["ab", "1 < 2"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [text for text in parse_pages([page]).texts if text] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert predict_main_texts([LAYOUTS[layout]], layout_model()) == [
        f"Flood\n{FIRST_PARAGRAPH}\nNo.\n{SECOND_PARAGRAPH}"
    ]


H2_ARTICLE = (
    f"<h2>Flood</h2><p>{FIRST_PARAGRAPH}</p><p>No.</p><p>{SECOND_PARAGRAPH}</p>"
)
EXTRA_PARAGRAPH = (
    "Older maps show that the same fields were flooded twice in the last century."
)
LINKS = "<ul><li><a href=/a>River survey</a></li><li><a href=/b>County archive</a></li></ul>"


@pytest.mark.parametrize(
    "addition, lines",
    [
        (
            f"<section id=research><h2>Research</h2><p>{EXTRA_PARAGRAPH}</p></section>",
            ["Research", EXTRA_PARAGRAPH],
        ),
        (
            f"<section id=discussion><h2>Debate</h2><p>{EXTRA_PARAGRAPH}</p></section>",
            ["Debate", EXTRA_PARAGRAPH],
        ),
        (
            f"<section id=related-work><h2>Others</h2><p>{EXTRA_PARAGRAPH}</p></section>",
            ["Others", EXTRA_PARAGRAPH],
        ),
        (
            f"<h2 id=social-impact>Impact</h2><p>{EXTRA_PARAGRAPH}</p>",
            ["Impact", EXTRA_PARAGRAPH],
        ),
        (
            f"<p><a href=/report>The full report</a></p><p>{EXTRA_PARAGRAPH}</p>",
            ["The full report", EXTRA_PARAGRAPH],
        ),
        (f"<h2>Sources</h2>{LINKS}", ["Sources", "River survey", "County archive"]),
        (
            f"<p>{EXTRA_PARAGRAPH[:15]} <span class=advert>Buy boots today</span>{EXTRA_PARAGRAPH[15:]}</p>",
            [EXTRA_PARAGRAPH],
        ),
        (
            f"<p>{EXTRA_PARAGRAPH[:6]}<span class=highlight>{EXTRA_PARAGRAPH[6:9]}</span>{EXTRA_PARAGRAPH[9:]}</p>",
            [EXTRA_PARAGRAPH],
        ),
        (f"<article>{READER_COMMENT}</article><article>{READER_COMMENT}</article>", []),
        (
            f"<section><h2>Comments</h2><article><b>Jo</b>{READER_COMMENT}</article></section>",
            [],
        ),
    ],
)
def test_handles_misleading_markup_and_links_inside_article(addition, lines):
    page = f"<nav>{MENU}</nav><article>{ARTICLE}{addition}</article><footer>{READER_COMMENT}</footer>"
    (actual,) = predict_main_texts([page], layout_model())
    assert actual.split("\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        "No.",
        SECOND_PARAGRAPH,
        *lines,
    ]


@pytest.mark.parametrize(
    "body",
    [
        f"<div class=commentary>{ARTICLE}</div>",
        f'<article class="post has-comments">{H2_ARTICLE}</article>',
    ],
)
def test_handles_misleading_class_names_on_article_container(body):
    page = f"<nav>{MENU}</nav>{body}<footer>{READER_COMMENT}</footer>"
    assert predict_main_texts([page], layout_model()) == [
        f"Flood\n{FIRST_PARAGRAPH}\nNo.\n{SECOND_PARAGRAPH}"
    ]


def test_model_learns_site_specific_attribute_tokens(spark):
    # The class attribute is the only feature that distinguishes the two divs.
    rng, pages = random.Random(1), []
    for i in range(100, 200):
        divs = [f"<div class=inhalt>Gut {i}</div>", f"<div class=werbung>Weg {i}</div>"]
        pages.append(("".join(rng.sample(divs, 2)), f"Gut {i}"))
    labelled_df = make_df(spark, "html string, text string", pages)
    model = fit_content_model(labelled_df, max_pages=50)
    assert model.names.weights["inhalt"] > 1 > -1 > model.names.weights["werbung"]
    assert rows(extract_main_text(labelled_df.select("html"), model)) == rows(
        labelled_df
    )


def test_pages_without_article_return_empty_text():
    boilerplate = f"<nav>{MENU}</nav><div class=ad>Buy boots</div>{{}}<footer>{READER_COMMENT}</footer>"
    pages = [
        "",
        "<html></html>",
        boilerplate.format(""),
        boilerplate.format("<article></article>"),
    ]
    assert predict_main_texts(pages, layout_model()) == [""] * 4


def test_long_and_deeply_nested_pages_are_not_truncated():
    long_page = (
        f"<nav>{MENU}</nav><article>{ARTICLE}" + f"<p>{FIRST_PARAGRAPH}" * 20_000
    )
    pages = [long_page, "<div>" * 20_000 + ARTICLE]
    assert [text.count("\n") for text in predict_main_texts(pages, layout_model())] == [
        20_003,
        3,
    ]


def test_precision_and_recall_on_generated_holdout_layouts():
    pages, articles = zip(*generate_example_pages(400, seed=99))
    actual = {
        line
        for text in predict_main_texts(list(pages), layout_model())
        for line in text.split("\n")
    }
    expected = {line for text in articles for line in text.split("\n")}
    assert len(actual & expected) > 0.98 * max(len(actual), len(expected))


def test_extracts_exact_article_text_from_sample_pages(spark, medium_export):
    expected = []
    for page_id, url, page in read_table(spark, medium_export, "pages").collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert rows(page_texts(spark, medium_export)) == sorted(expected)


def test_model_learns_from_labelled_pages(spark):
    # On this site, the main content is in the footer.
    notes = [f"Note {i}" for i in range(60)]
    pages = [
        (f"<article>{ARTICLE}</article><footer>{note}</footer>", note) for note in notes
    ]
    labelled_df = make_df(spark, "html string, text string", [*pages, (None, "")])
    model = fit_content_model(labelled_df, max_pages=30)
    assert rows(extract_main_text(labelled_df.select("html"), model)) == rows(
        labelled_df
    )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).integers(10, size=(3, 4_000)).astype(np.float32)
    labels = (features[0] > 2) ^ (features[1] > 6)
    model = fit_boosted_trees(features[:, :2_000], labels[:2_000], trees=10, depth=3)
    assert np.array_equal(model.log_odds(features[:, 2_000:]) > 0, labels[2_000:])


def test_subtree_selection_matches_brute_force():
    rng = random.Random(0)
    for _ in range(100):
        parents = [rng.randrange(-1, node) for node in range(9)]
        texts = [
            "" if node in parents else rng.choice(["", "x", "x"]) for node in range(9)
        ]
        log_odds = [rng.uniform(-2, 2) for _ in parents]
        valid_masks = [
            list(mask)
            for mask in product([False, True], repeat=9)
            if {parent for parent, selected in zip(parents, mask) if selected} - {-1}
            == {
                node
                for node, selected in enumerate(mask)
                if selected and not texts[node]
            }
        ]
        assert select_best_subtrees(parents, log_odds, texts) == max(
            valid_masks, key=np.array(log_odds).dot
        )


# These layouts were written after the model was frozen. To keep the evaluation unbiased, do not
# use them to tune its features or training pages.
HOLDOUT_LAYOUTS = [
    f"""<div id=page><div id=branding><a href=/>Daily</a></div><div id=access>{MENU}</div>
        <div id=primary><div class="hentry type-post">{ARTICLE}</div><div id=respond>{READER_COMMENT}</div>
        </div><div id=secondary class=widget-area>{MENU}</div><div id=colophon>Daily</div></div>""",
    f"""<div class="navbar fixed-top">{MENU}</div><div class=container><div class=row><div
        class=col-md-8>{ARTICLE}</div><div class=col-md-4><h4>Old</h4>{MENU}</div></div></div>""",
    f"""<div role=banner>Daily</div><div role=navigation>{MENU}</div><div role=main>{ARTICLE}</div>
        <div role=complementary>{READER_COMMENT}</div><div role=contentinfo>{READER_COMMENT}</div>""",
    f"""<header class="flex p-4">{MENU}</header><main class="mx-auto max-w-2xl"><div class="prose
        dark:prose-invert">{ARTICLE}</div></main><footer class="text-sm">{READER_COMMENT}</footer>""",
    f"""<nav class=toc>{MENU}</nav><div class=document><div class=body><section id=flood>{ARTICLE}
        </section></div></div><div class=prev-next><a href=/1>Back</a> <a href=/3>Next</a></div>""",
    f"""<form id=everything><div id=header>{MENU}</div><div id=mainContent>{ARTICLE}</div>
        <div id=footer>{READER_COMMENT}</div></form>""",
    f"""<nav>{MENU}</nav><div class=hero><h1>Flood</h1></div><div itemprop=articleBody><p>{FIRST_PARAGRAPH}
        <p>No.<p>{SECOND_PARAGRAPH}</div><div class=newsletter-signup>{READER_COMMENT}</div>""",
    f"""<main><ol class=breadcrumb><li><a href=/>Home</a><li>Flood news</ol><article>{ARTICLE}<div
        class=share-buttons>{MENU}</div></article><section class=related-posts><h2>More</h2>{LINKS}
        </section></main><dialog open>{READER_COMMENT}</dialog>""",
    f"""<div class=kopf>{MENU}</div><div class=inhalt>{ARTICLE}</div><div class=fuss>
        <a href=/i>Impressum</a> | <a href=/d>Datenschutz</a></div>""",
    f"""<div id=app><div class=css-1x9>{MENU}</div><div class=css-7q2><div class=css-k3p>{ARTICLE}
        </div></div><div class=css-0zz><a href=/t>Terms</a></div></div>""",
    f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><aside class=promo>{READER_COMMENT}</aside><p>No.</p><div
        id=ad-slot-2>Advertisement</div><p>{SECOND_PARAGRAPH}</p></article><div id=disqus_thread>{READER_COMMENT}""",
    f"<center>{MENU}</center><hr>{ARTICLE}<hr><address>Last changed in May</address>",
]


def test_precision_and_recall_on_hand_written_holdout_layouts(record_property):
    expected = {"Flood", FIRST_PARAGRAPH, "No.", SECOND_PARAGRAPH}
    predictions = [
        set(text.splitlines())
        for text in predict_main_texts(HOLDOUT_LAYOUTS, layout_model())
    ]
    true_positives = sum(len(blocks & expected) for blocks in predictions)
    precision = true_positives / sum(map(len, predictions))
    recall = true_positives / (len(expected) * len(predictions))
    record_property(
        "exact pages, precision and recall",
        (predictions.count(expected), precision, recall),
    )
    assert min(precision, recall) >= 0.9
