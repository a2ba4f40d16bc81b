"""All pages in this module, including their notices and reader comments, are synthetic test data."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapewick.llm import queries
from tapewick.llm.extraction import main_text, with_main_text
from tests.llm.corpus import count_rows_by, create_df, random_text, sample

BLOCKS = [
    "A headline",
    random_text(1, 60),
    "Short.",
    random_text(2, 80),
    random_text(3, 40),
]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(n, 3)}</a>' for n in range(10, 18))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<article><p>{random_text(n, 150)}</p></article>" for n in range(20, 24)
)
FRAGMENTS = (
    "<p> </p> <div> </div> <h1> </h1> <article> <a> <li> <![x <!-- < > &#0; x".split()
)


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS_HTML}</div><div>We use cookies.</div><div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div>"
        "</div><div><p>All rights reserved. <a href=/>Terms</a></p></div>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>Buy now!</table>",
        f"<header><h1>Site</h1></header><article>{ARTICLE_HTML}</article><div id=comments>{COMMENTS_HTML}",
        f"<form><div class='page has-sidebar'><div>{ARTICLE_HTML}</div><aside>{random_text(4, 99)}</aside>",
        f"<main>{ARTICLE_HTML}</main><div>{COMMENTS_HTML}</div>",
        f"<div>{ARTICLE_HTML}<div class=ad-slot>Buy!</div>{LINKS_HTML}<form><p>Sign up</p></form></div>",
        f"<div>{ARTICLE_HTML}<script>'</div>'</script><p hidden>no<p style='display: none'>no</div>",
        f"<article><header><h1>{BLOCKS[0]}</h1></header><p>{BLOCKS[1]}<p>{BLOCKS[2]}"
        f"<section><p>{BLOCKS[3]}<p>{BLOCKS[4]}</section><footer>Posted today</footer></article>",
        f"{LINKS_HTML}<h1>{BLOCKS[0]}</h1><div><p>{BLOCKS[1]}<p>{BLOCKS[2]}</div>"
        f"<div><a href=/>Ad</a></div><div><p>{BLOCKS[3]}<p>{BLOCKS[4]}</div>{LINKS_HTML}",
    ],
    ids=[
        "unnamed",
        "table",
        "comments",
        "wrapper",
        "main",
        "ads",
        "hidden",
        "sections",
        "parts",
    ],
)
def test_extracts_article_from_different_layouts(page):
    assert main_text(
        f"<html><head><title>Title</title></head><body>{page}"
    ) == "\n\n".join(BLOCKS)


def entries(template: str) -> str:
    return "".join(
        template.format(random_text(n, 2), random_text(n, 150)) for n in range(30, 36)
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<article>{ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div>",
        f"<main><article>{ARTICLE_HTML}</article><section>{COMMENTS_HTML}</section></main>",
        f"<article class='post has-comments'>{ARTICLE_HTML}</article><div id=comments>{COMMENTS_HTML}</div>",
        f"<div>{ARTICLE_HTML}</div><ol class=commentList>{COMMENTS_HTML}</ol>",
        f"<div>{ARTICLE_HTML}</div><div id=rightSidebar><p>{random_text(5, 400)}</div>",
        f"<div>{ARTICLE_HTML}</div><div><h3>Readers</h3>{entries('<div><div>{}</div><p>{}</div>')}",
        f"<div>{ARTICLE_HTML}</div><ol>{entries('<li><p><b>{}</b> wrote:<p>{}')}</ol>",
        f"<article><h1><a href=/>Other news</a></h1><p>Read on.</article><main>{ARTICLE_HTML}</main>",
    ],
    ids=[
        "article",
        "in main",
        "classed",
        "list",
        "sidebar",
        "bylines",
        "signed",
        "teaser",
    ],
)
def test_ignores_denser_text_outside_article(page):
    assert main_text(page) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{ARTICLE_HTML}</div><div>{entries('<div><h2>{}</h2><p>{}</div>')}</div>",
        f"<article>{ARTICLE_HTML}{entries('<div><div>{}</div><p>{}</div>')}</article>",
    ],
    ids=["sections", "interview"],
)
def test_article_sections_are_not_classified_as_comments(page):
    assert {random_text(n, 150) for n in range(30, 36)} <= set(
        main_text(page).split("\n\n")
    )


@pytest.mark.parametrize(
    "wrapper",
    ["<form>", "<div class='page has-sidebar'>", "<article class='post tag-social'>"],
)
def test_extracts_wrapped_article_without_h1(wrapper):
    page = (
        f"<nav>{LINKS_HTML}</nav>{wrapper}<div>{ARTICLE_HTML.replace('h1', 'h2')}</div>"
    )
    assert main_text(page) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize(
    ("inset", "kept"),
    [
        ("<span class=ad>Buy!</span>", []),
        ("<ins class=adsbyvendor>Buy!</ins>", []),
        ("<a class=sponsored href=/>Buy!</a>", []),
        ("<cookie-banner>We use cookies.</cookie-banner>", []),
        (
            "<div role='alert'>Your browser is old.</div><div role=dialog>Sign up</div>",
            [],
        ),
        ("<div class=inArticleAd>Buy!</div><div id=commentsThread><p>First!</div>", []),
        ("<section id=reader-comments><h2>Reader comments</h2><p>First!</section>", []),
        ("<section id=related-posts><h2>Related posts</h2><p>Read on.</section>", []),
        ("<!--><!---><!-- a --!>", []),
        ("<h2 id=related-work>Related work</h2>", ["Related work"]),
        (
            "<section id=Social_life><h2>2 Social life</h2>Ants</section>",
            ["2 Social life", "Ants"],
        ),
        ("<pre><span class=comment># one</span> x = 1</pre>", ["# one x = 1"]),
        (
            "<ul><li>See <a class=related href=/>this</a> as well.</ul>",
            ["See this as well."],
        ),
        ("<p>a</br>b</p>", ["a b"]),
    ],
)
def test_removes_embedded_boilerplate_and_preserves_article_text(inset, kept):
    page = f"<nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}{inset}<p>The end.</p></article>"
    assert main_text(page).split("\n\n") == [*BLOCKS, *kept, "The end."]


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<div>Loose<p> Fish &amp;\n\t<b>ch</b>ips&nbsp;&#233;<br>&lt;p&gt; "
    page += "<a href=/>here</a>.<p> </p></p>End"
    assert main_text(page) == "Loose\n\nFish & chips é <p> here.\n\nEnd"


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_parses_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip()


def test_handles_edge_case_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        "<nav><a href=/>Only a menu</a></nav>": "",
        "<form><h2>Sign in</h2><p>Only a form</form>": "",
        "no markup": "no markup",
        "a < b &#" + "9" * 5000: "a < b \N{REPLACEMENT CHARACTER}",
        "cut" + "<a " * 100_000: "cut",
        "cut" + "<!--" * 100_000: "cut",
        "<p title='>'>a<![CDATA[x]]><?php ?><svg/><SCRIPT>'<!--'</Script >b": "ab",
        "<div>" * 20_000 + "deep": "deep",
        "<p>many</p>" * 20_000: "\n\n".join(["many"] * 20_000),
    }
    rows = [
        {"page_id": None, "html": page, "text": text}
        for page, text in expected_by_page.items()
    ] * 2
    pages = create_df(
        spark, rows, pa.schema({"page_id": pa.int64(), "html": pa.string()})
    )
    extracted_df = with_main_text(pages.withColumnRenamed("doc", "text"))
    assert count_rows_by(extracted_df, "html", "text") == count_rows_by(
        rows, "html", "text"
    )


def test_page_texts_on_sample_data(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"<p>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", b)).split()) for b in blocks
        )
        return "\n\n".join(filter(None, texts))

    assert sorted(
        map(tuple, queries.page_texts(spark, sample_dir).collect())
    ) == sorted(
        (row["page_id"], row["url"], text, len(text))
        for row in sample(sample_dir, "pages")
        for text in [extract_article(row["html"])]
    )
