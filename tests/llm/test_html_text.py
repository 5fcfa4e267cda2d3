"""Tests for main-text extraction from pages with and without semantic markup. All pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from scorepath.llm.html_text import extract, extract_main_text
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_same_rows

PARAGRAPHS = [prose(1, 70), "Short.", prose(2, 90), prose(3, 50)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{seed}'>{prose(seed, 3)}</a>" for seed in range(12))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><a href='/u'>reader</a><p>{prose(seed, 80)}</p></div>"
    for seed in range(20, 29)
)
TITLE = "<h1>The title</h1>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{TITLE}</header>{BODY}"
    f"<footer>Filed under news</footer></article><aside><p>{prose(9, 400)}</p></aside></main><footer>Legal</footer>",
    "named": f"<div id=topNav>{LINKS}</div><div class='cookie-notice'>{prose(8)}</div><div class='page with-sidebar'>"
    f"<div>{TITLE}<div>{BODY}<div class=ad>Buy now</div></div></div></div>",
    "unnamed": f"<div>{LINKS}</div><div>Sale ends today</div><div><div>{TITLE}{BODY}</div><div>{LINKS}</div></div>"
    "<div>All rights reserved. <a href=/t>Terms</a></div>",
    "flat": f"{LINKS}{TITLE}{BODY}<p><a href=/a>About us</a> | <a href=/b>Contact</a> | <a href=/c>Terms</a>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<tr><td><a href=/c>Contact</a></table>",
    "long comments": f"<div>{TITLE}{BODY}</div><section id=comments><h2>Replies</h2>{COMMENTS}</section>",
    "split by links": f"<div>{LINKS}</div><div>{TITLE}<div><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</div><div>{LINKS}</div>"
    f"<div><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div></div>",
    "inside a form": f"<form><div>{LINKS}</div><div>{TITLE}{BODY}<form><label>Mail</label><input></form></div></form>",
    "filed under topics": f"{TITLE}<div class='post has-sidebar category-social tag-cookies'>{BODY}</div>",
    "framed, with long comments": f"<div class=sidebar-layout><article>{TITLE}{BODY}</article></div>"
    f"<div id=comments>{COMMENTS}</div>",
    "teaser in a sidebar": f"<div>{TITLE}{BODY}</div><div class=sidebar><article><h1>More</h1>{prose(7, 60)}</div>",
    "comments known by their heading": f"<div>{TITLE}{BODY}</div><div><h3>9 Comments</h3>{COMMENTS}</div>",
    "comments inside the article": f"<article>{TITLE}{BODY}<h2>Kommentare (9)</h2><h3>Neueste</h3>{COMMENTS}</article>",
    "title in its own header": f"<div>{LINKS}</div><div><div class=entry-header>{TITLE}</div><div>{BODY}</div></div>",
    "title outside the article": f"<nav>{LINKS}</nav>{TITLE}<article>{BODY}</article>",
    "site name as a heading": f"<div><h1><a href=/>Site</a></h1></div><article>{TITLE}{BODY}</article>",
    "menu left open": f"<nav>{LINKS}<main>{TITLE}{BODY}</main>",
    "labelled advert": f"<article>{TITLE}<div aria-label=Advertisement>Buy now</div>{BODY}</article>",
    "scripts": f"<div>{TITLE}<script>let p = '</p><p>no';</script><style>p {{}}</style><!-- <p>no</p> -->{BODY}"
    "<p hidden>no<p style='display: none'>no</p><noscript>no</noscript><svg><text>no</text></svg></div>",
}
FRAGMENTS = "<p> </p> <div> </div> <a href=x> </a> <li> <td> </h2> <script> <!-- <![ <? < > & &#xD800; x \0".split()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract(page).split("\n\n") == ["The title", *PARAGRAPHS]


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<h2 id=related-work>Related work</h2>", ["Related work"]),
        ("<pre>x = 1 <span class=comment># one</span></pre>", ["x = 1 # one"]),
        (
            "<table><thead class=header><tr><th>Year</thead><tr><td>1999</table>",
            ["Year", "1999"],
        ),
        (
            "<h2>Comments</h2><p>They start with a hash.</p>",
            ["Comments", "They start with a hash."],
        ),
    ],
)
def test_keeps_content_with_boilerplate_keywords(markup, blocks):
    assert extract(f"{LINKS}<div>{TITLE}{BODY}{markup}</div>").split("\n\n") == [
        "The title",
        *PARAGRAPHS,
        *blocks,
    ]


@pytest.mark.parametrize(
    "clutter",
    [
        f"<div id=comments>{COMMENTS * 9}</div>",
        f"<aside>{COMMENTS * 9}</aside>",
        f"<div><h3>More</h3>{LINKS * 50}</div>",
    ],
    ids=["comments", "sidebar", "menus"],
)
def test_removes_long_boilerplate_without_dropping_parent_element(clutter):
    assert extract(f"<article><div>{TITLE}{BODY}{clutter}</div></article>").split(
        "\n\n"
    ) == ["The title", *PARAGRAPHS]
    page = f"<article><div>{TITLE}{BODY}</div><div><p>The end.</p>{clutter}</div></article>"
    assert extract(page).split("\n\n") == ["The title", *PARAGRAPHS, "The end."]


def test_link_heavy_main_content_is_not_treated_as_navigation():
    sources = [prose(seed, 12) for seed in range(200)]
    links = " ".join(f"<a href=/source>{source}</a>" for source in sources)
    page = f"<article><div><div>{TITLE}{BODY}{links}</div></div></article>"
    assert extract(page).split("\n\n") == ["The title", *PARAGRAPHS, " ".join(sources)]


@pytest.mark.parametrize("repeats", [3, 100])
@pytest.mark.parametrize("part", ["<div>{}</div>", "<div><p>{}</p></div>"])
def test_keeps_all_parts_of_unevenly_split_article(part, repeats):
    intro, conclusion = prose(4, 40), prose(5, 40)
    page = f"<div>{TITLE}{part.format(intro)}<div>{BODY * repeats}</div><div class=ad>Buy now</div>{part.format(conclusion)}"
    assert extract(page).split("\n\n") == [
        "The title",
        intro,
        *PARAGRAPHS * repeats,
        conclusion,
    ]


def test_keeps_final_paragraph_that_shares_parent_with_comments():
    conclusion = prose(5, 40)
    page = f"<div>{TITLE}<div>{BODY * 9}</div><div><p>{conclusion}</p><div id=comments>{COMMENTS}</div></div></div>"
    assert extract(page).split("\n\n") == ["The title", *PARAGRAPHS * 9, conclusion]


def test_keeps_sentences_outside_main_container_but_drops_slogan_and_legal_notice():
    intro = f"{prose(4, 20)}."
    conclusion = "Copyright law has not changed since."
    page = (
        f"{LINKS}<div>News you can use</div><div>{intro}</div><div>{TITLE}<div>{BODY}</div></div>"
        f"<div>{conclusion}</div><div>&copy; The Made-up Gazette</div>"
    )
    assert extract(page).split("\n\n") == [intro, "The title", *PARAGRAPHS, conclusion]


def test_keeps_text_dense_siblings_of_article_element():
    intro, conclusion = prose(4, 40), prose(5, 40)
    page = (
        f"<nav>{LINKS}</nav><div>{intro}</div><article>{TITLE}{BODY}</article><div class=ad>Buy now</div>"
        f"<div><p>{conclusion}</p></div><div>In <a href=/n>Local news</a></div><div>{LINKS}</div><footer>Legal</footer>"
    )
    assert extract(page).split("\n\n") == [intro, "The title", *PARAGRAPHS, conclusion]


def test_keeps_short_section_next_to_long_section():
    sections = f"<section>{BODY}</section><section><h2>End</h2><p>That is all.</section><section>{LINKS}</section>"
    assert extract(f"<main>{TITLE}{sections}</main>").split("\n\n") == [
        "The title",
        *PARAGRAPHS,
        "End",
        "That is all.",
    ]


def test_form_wrapping_entire_page_is_not_boilerplate():
    assert (
        extract(f"<form><div>{LINKS}</div><div>{BODY}</div></form>").split("\n\n")
        == PARAGRAPHS
    )
    assert (
        extract(
            "<form><h2>Sign in</h2><div><label>Your name</label><input></div></form>"
        )
        == ""
    )


def test_blocks_are_decoded_trimmed_and_joined_in_order():
    page = (
        "<article> lead <h2>Fish &amp;\n chips&nbsp;&#233;&#x1F642;</h2><p><b>un<i>bro</i>ken<br>line<p> </p>"
        "<p>see <a href=x>this link</a>, 1 &lt; 2</p><ul><li>one<li>two</ul><pre>a\n  b</pre>tail"
    )
    blocks = [
        "lead",
        "Fish & chips é🙂",
        "unbroken line",
        "see this link, 1 < 2",
        "one",
        "two",
        "a b",
        "tail",
    ]
    assert extract(page) == "\n\n".join(blocks)


@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_handles_malformed_html(page):
    text = extract(page)
    assert text.encode().decode() == text.strip()


def test_handles_edge_case_pages(spark):
    long_text = "\n\n".join(prose(seed) for seed in range(3000))
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>Home</nav>{LINKS}", ""),
        *[("\ufeffjust  text", "just text")] * 2,
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        ("<p>" + long_text.replace("\n\n", "<p>"), long_text),
        ("<p>big &#" + "9" * 5000 + "; number", "big � number"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(cases, "html string, wanted string")
    )
    assert_same_rows(
        pages_df.select(extract_main_text("html"), "wanted"),
        [(text, text) for _, text in cases],
    )
