"""All pages built in this module are synthetic."""

import html
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rangeledger.llm.html_extraction import (
    find_max_subarray,
    extract_main_text,
    fit_weights,
    extract_page_text,
    page_texts,
)
from tests.llm.support import CONFLICTING_COLUMNS, make_corpus, prose
from tests.support import rows_of

pytestmark = pytest.mark.concurrent

PAGE_SCHEMA = "page_id long, html string"
TITLE, FIRST, SECOND, NOISE = (
    prose(random.Random(count), count) for count in (6, 60, 45, 30)
)
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
LINKS = "".join(f'<div><a href="/{i}">Link {i}</a></div>' for i in range(8))
COMMENTS = f"<div><b>Somebody</b><p>{NOISE}</p></div>" * 6
TEASERS = f"<article><h2>More</h2><p>{NOISE}</p></article>" * 3
LAYOUTS = {
    "unnamed boxes": f"<div><div>Welcome back</div>{LINKS}</div><div>{BODY}</div><div>{LINKS}<div>A site</div></div>",
    "table": f"<table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{FIRST}<br><br>{SECOND}<tr><td>{LINKS}</table>",
    "comments": f'<header><p>{NOISE}</header><div>{BODY}</div><div id="readerComments">{f"<p>{NOISE}" * 9}</div>',
    "advert inside": f'<main><h1>{TITLE}</h1><p>{FIRST}<div class="ad-slot">{LINKS}{NOISE}</div><p>{SECOND}</main>',
    "own header": f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}<p>{SECOND}<footer>{NOISE}</footer></article>",
    "wrapped": f'<form><div class="has-comments">{NOISE}<main>{BODY}</main></div></form><aside><article>{NOISE}',
    "hidden": f'<title>{NOISE}</title>{BODY}<p hidden>{NOISE}<p style="display: none">x<script>"</p>{NOISE}"</script>',
    "hidden and left open": f"<h1>{TITLE}</h1><p hidden>{NOISE}<p>{FIRST}<p>{SECOND}",
    "form around boxes": f'<form><div>{LINKS}</div><div>{BODY}</div><div id="footer"><p>{NOISE}</div></form>',
    "state in a class": f'<div class="page ad-free"><article class="post comments-open">{BODY}</article></div>',
    "unnamed text beside": f"<div><p>{NOISE}</p></div><article>{BODY}</article><div>{COMMENTS}</div>",
    "teasers after": f"<main><article>{BODY}</article>{TEASERS}</main>",
    "only a teaser is marked": f"<article><h1>More</h1><p>Read on</p></article>{LINKS}<div>{BODY}</div>",
    "headed comments": f"<div>{BODY}</div><section><h3>6 Comments</h3>{COMMENTS}</section>",
    "deep boxes": f'<article><h1><a href="/">{TITLE}</a></h1>{"<div>" * 9}<p>{FIRST}<p>{SECOND}</article>',
    "widget around": f'<div class="widget Blog"><article>{BODY}</article></div>',
    "widget inside": f'<main><article><div class="elementor-widget-container">{BODY}</div></article></main>',
    "widgets below": f'<h1>{TITLE}</h1><div class="text-widget"><p>{FIRST}</div><div class="text-widget"><p>{SECOND}',
    "topic in a class": f'<article class="post topic-social-media tag-advertising">{BODY}</article>',
    "layout in a class": f'<div>Welcome back</div>{LINKS}<div class="content sidebar-right">{BODY}</div>',
    "topic in an id": f'<article><h1>{TITLE}</h1><section id="binary-search"><p>{FIRST}</section><p>{SECOND}</article>',
    "unmarked header": f'<div class="post"><header><h1>{TITLE}</h1></header><p>{FIRST}<p>{SECOND}</div>',
    "site name above": f"<header><h1>A site</h1></header><div><h2>{TITLE}</h2><p>{FIRST}<p>{SECOND}</div>",
    "18 unnamed comments": f"<article>{BODY}</article>{COMMENTS * 3}",
    "3000 unnamed comments": f"<article>{BODY}</article><div>{COMMENTS * 500}</div>",
    "3000 named comments": f'<div>{BODY}<section class="post-comments">{COMMENTS * 500}</section></div>',
}


def extract_expected_article(page):
    blocks = re.split(
        "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(block.replace("<b>", "")).split())
                for block in blocks
            ),
        )
    )


def test_extracts_articles_from_sample_pages(session, sample_dir):
    pages = pq.read_table(Path(sample_dir) / "pages.parquet").to_pylist()
    expected = [
        (
            row["page_id"],
            row["url"],
            text := extract_expected_article(row["html"]),
            len(text),
        )
        for row in pages
    ]
    assert rows_of(page_texts(session, sample_dir)) == sorted(expected)


def test_extracts_unseen_pages_without_article_tags(learnt_weights, data_root):
    for page in pq.read_table(data_root / "sf0.1" / "pages.parquet")[
        "html"
    ].to_pylist()[:300]:
        assert extract_page_text(
            page.replace("article>", "div>"), learnt_weights
        ) == extract_expected_article(page)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_across_layouts(prior_weights, learnt_weights, layout):
    for weights in (prior_weights, learnt_weights):
        assert (
            extract_page_text(LAYOUTS[layout], weights) == f"{TITLE}\n{FIRST}\n{SECOND}"
        )


def test_max_subarray_alone_separates_article_from_unlabeled_boilerplate(
    session, tmp_path
):
    pages = [
        (page_id, "url", LAYOUTS[layout])
        for page_id, layout in enumerate(["unnamed boxes", "table"])
    ]
    make_corpus(session, pages, "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert (
        rows_of(page_texts(session, str(tmp_path)), "text")
        == [(f"{TITLE}\n{FIRST}\n{SECOND}",)] * 2
    )


def test_learns_boilerplate_class_names(session, prior_weights):
    training_page = (
        f'<article>{BODY}</article><div class="leserbriefe"><p>{NOISE}</div>'
    )
    fitted_weights = fit_weights(
        make_corpus(
            session,
            [(page_id, f"{training_page}<!-- {page_id} -->") for page_id in range(300)],
            PAGE_SCHEMA,
        )
    )
    page = f'<div><p>{FIRST}<p class="leserbriefe">Write to us<p>{SECOND}</div>'
    assert (
        extract_page_text(page, fitted_weights)
        == f"{FIRST}\n{SECOND}"
        != extract_page_text(page, prior_weights)
    )


def test_numeric_table_does_not_truncate_article(prior_weights):
    cells = [str(i) for i in range(120)]
    table = "".join(
        f"<tr><td>{left}</td><td>{right}</td></tr>"
        for left, right in zip(cells[::2], cells[1::2])
    )
    page = f"<div>{LINKS}</div><div><p>{FIRST}</p><table>{table}</table><p>{SECOND}</p></div>"
    assert extract_page_text(page, prior_weights).split("\n") == [FIRST, *cells, SECOND]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ('<h2 id="related-work">Related work</h2>', "Related work"),
        (
            '<pre><code>x = 1 <span class="token comment"># one</span></code></pre>',
            "x = 1 # one",
        ),
        ("<h2>Comments</h2>", "Comments"),
    ],
)
def test_keeps_content_with_boilerplate_like_names(prior_weights, markup, text):
    assert (
        extract_page_text(
            f"<div><p>{FIRST}</p>{markup}<p>{SECOND}</div>", prior_weights
        )
        == f"{FIRST}\n{text}\n{SECOND}"
    )


def test_fitting_updates_weights_but_preserves_signs(session, prior_weights):
    training_page = f"<ul><li>{TITLE}</ul><article>{BODY}</article><ul><li>{TITLE}</ul>"
    fitted_weights = fit_weights(
        make_corpus(
            session,
            [(page_id, f"{training_page}<!-- {page_id} -->") for page_id in range(300)],
            PAGE_SCHEMA,
        ),
        100,
    )
    before = prior_weights.tokens
    after = fitted_weights.tokens
    assert after["li"] < before["li"] / 3 and after["<li>"] < 3 * before["<li>"]
    assert all(
        (weight < 0) == feature.startswith("<") for feature, weight in after.items()
    )
    unlabeled_page = training_page.replace("article>", "div>")
    assert (
        extract_page_text(unlabeled_page, fitted_weights)
        == f"{TITLE}\n{FIRST}\n{SECOND}"
        != extract_page_text(unlabeled_page, prior_weights)
    )


def test_max_subarray_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        scores = rng.choices(range(-5, 5), k=rng.randint(0, 12))
        assert sum(scores[find_max_subarray(scores)]) == max(
            sum(scores[start:end]) for end in range(13) for start in range(end + 1)
        )


def test_keeps_blocks_intact_and_decodes_html_entities(prior_weights):
    page = '<p><a href="/">Li</a>nked&nbsp;&amp;\n <i>&#233;</i>t&eacute; &amp;lt; and some more <a href="/">words</a>'
    assert (
        extract_page_text(page, prior_weights)
        == "Linked & été &lt; and some more words"
    )


def test_malformed_html_does_not_raise(prior_weights):
    rng = random.Random(0)
    fragments = [
        *'<>x"\0',
        "</",
        "<p",
        "<![",
        "<!",
        "<!--",
        "]]>",
        "&#",
        " a=",
        "<svg>",
        "<a>",
        "</div>",
        "<?",
    ]
    for _ in range(2000):
        extract_page_text("".join(rng.choices(fragments, k=12)), prior_weights)
    assert (
        extract_page_text(f"<p>one &#{'9' * 5000}; two", prior_weights) == "one � two"
    )


def test_edge_case_rows(session, prior_weights):
    long_page = "<div>" * 20_000 + f"<p>{FIRST}" * 3000
    rows = [
        (None, "plain"),
        (1, None),
        (2, ""),
        (3, "<nav>menu</nav>"),
        (4, "<p>a"),
        (4, "<p>a"),
        (5, long_page),
    ]
    pages_df = make_corpus(
        session, [(*row, "old") for row in rows], f"{PAGE_SCHEMA}, text string"
    )
    extracted_df = extract_main_text(pages_df, fit_weights(pages_df))
    assert rows_of(extracted_df, "page_id", "text") == [
        *[(None, "plain"), (1, ""), (2, ""), (3, "")],
        *[(4, "a"), (4, "a"), (5, "\n".join([FIRST] * 3000))],
    ]
    assert set(CONFLICTING_COLUMNS) < set(extracted_df.columns)
    assert (
        extract_main_text(make_corpus(session, [], PAGE_SCHEMA), prior_weights).count()
        == 0
    )
