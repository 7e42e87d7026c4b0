"""Tests for HTML main-text extraction. All pages are synthetic."""

import random
import re
import time

import pyarrow.parquet as pq
import pytest

from petalvault.llm.html_text import extract_text, extract_main_text
from tests.llm.support import prose
from tests.support.frames import assert_same_rows, create_df

FIRST, SECOND, THIRD = (prose(seed, 50) for seed in range(3))
LINKS = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(30))
STORY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
STORY_TEXT = f"Title\n\n{FIRST}\n\n{SECOND}"


def test_text_density_finds_article_without_semantic_tags():
    page = f"""<body><div><div>Welcome, guest</div></div><div><div><ul>{LINKS}</ul></div></div>
        <div><div><h2>Title</h2><p>{FIRST}<p>Yes.<div><p>{SECOND}</p></div><p>The end.</div></div>
        <div><div>Buy our hats</div></div><div><div><p>{THIRD}</p></div></div>
        <div><div>All rights reserved</div></div>"""
    assert extract_main_text(page).split("\n\n") == [
        "Title",
        FIRST,
        "Yes.",
        SECOND,
        "The end.",
        THIRD,
    ]
    assert extract_main_text(page, surge=10).startswith("Welcome, guest\n\nTitle")


def test_ad_between_paragraphs_does_not_split_article():
    advert = '<div><div class="ad"><div>Buy our hats</div></div></div>'
    assert (
        extract_main_text(f"<div><p>{FIRST}</p>{advert}<p>The end.</p></div>")
        == f"{FIRST}\n\nThe end."
    )


def test_removes_tagged_boilerplate_regardless_of_length():
    page = f"""<html><head><title>{THIRD}</title><style>p {{}}</style>
        <script>var closing = "</p>";</script></head><body class="has-sidebar">
        <header>{THIRD}</header><nav>{LINKS}</nav><div id="cookieNotice">{THIRD}</div>
        <article><header><h1>Short</h1></header><p>Tiny.<div class="ad-slot">{THIRD}</div>
        <!-- <p>{THIRD} --><p hidden>{THIRD}<p>See <a href="a>b">this link</a></p>
        <form><label>{THIRD}</label></form>
        <section class="comments"><article>{THIRD}</article></section></article>
        <div>{THIRD}</div><aside>{THIRD}</aside><footer>{THIRD}"""
    assert extract_main_text(page) == "Short\n\nTiny.\n\nSee this link"


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{STORY}</div><div><article><p>Read also: hats</p></article></div>",
        f"<form><div class=header><h1>Site</h1></div><div>{STORY}</div><form>Search</form></form>",
        f"<form><article>{STORY}</article><label>{THIRD}</label>",
        f"Hello<div class='page sidebar-left'><div>{STORY}</div>"
        f"<div class=sidebar>{THIRD}</div></div>",
        f"<main><ul>{LINKS}</ul>{STORY}<ul>{LINKS}</ul><p>All rights reserved</main>",
        f"<main><h1><a href=x>Title</a></h1><ul>{LINKS}</ul><p>{FIRST}<p>{SECOND}</main>",
    ],
    ids=[
        "teaser",
        "form",
        "open form",
        "layout class",
        "menus in main",
        "menu below headline",
    ],
)
def test_text_distribution_overrides_misleading_tags(page):
    assert extract_main_text(page) == STORY_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f'<article class="post comments-open">{STORY}</article>',
        f'<div class="ad-free"><article>{STORY}</article></div>',
        f'<div class="ad-free">{STORY}<div class="ad-leaderboard">Buy our hats</div></div>',
        f'<article><h1 id="share">Title</h1><section id="social-history"><p>{FIRST}</section>'
        f'<section id="related-work"><p>{SECOND}</section><div id=comment-7>{THIRD}</div>',
        f"<article><ul>{LINKS}</ul>{STORY}<ul>{LINKS}</ul></article>",
        f"<article><h1>Title</h1><p>{LINKS.replace('<li>', ' | ')}<p>{FIRST}<p>{SECOND}</article>",
        *[
            f"<article>{decl}{STORY}{decl}"
            for decl in ("<![ endif ]>", "<![]>", "<![foo[ x ]]>")
        ],
        f"{STORY}<![y",
    ],
    ids=range(10),
)
def test_extracts_article_despite_misleading_attributes_menus_and_malformed_declarations(
    page,
):
    assert extract_main_text(page) == STORY_TEXT


def reference_line_block_extract(lines, window=3, threshold=120):
    """Extract text with the standard line-block algorithm. A None line represents a link."""
    lengths = [0] * window + [len(line or "") for line in lines] + [0] * window
    window_sums = [
        sum(lengths[start : start + window]) for start in range(len(lengths))
    ]
    content_lines, region_start = [], None
    for start, total in enumerate(window_sums):
        if total and region_start is None:
            region_start = start
        elif not total and region_start is not None:
            if max(window_sums[region_start:start]) >= min(threshold, max(window_sums)):
                content_lines += lines[region_start - 1 : start - window]
            region_start = None
    return "\n\n".join(line or "link" for line in content_lines)


def test_flat_pages_match_reference_line_block_extraction():
    rng = random.Random(0)
    for _ in range(300):
        sizes = rng.choices([0, 0, 0, 2, 5, 30], k=rng.randint(0, 25))
        lines = [prose(rng.random(), size) or None for size in sizes]
        page = "".join(f"<p>{line or '<a>link</a>'}</p>" for line in lines)
        assert (
            extract_main_text(page)
            == extract_main_text(f"<article>{page}</article>")
            == reference_line_block_extract(lines)
        )


def test_text_density_finds_sample_articles_without_semantic_markup(sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist()
    exact_matches = 0
    for page in pages:
        stripped_page = re.sub(
            "<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page
        )
        exact_matches += extract_main_text(stripped_page) == extract_main_text(page)
    assert exact_matches >= 0.85 * len(pages)


def test_fuzzed_markup_does_not_raise():
    parts = "< > </ /> <! <![ ]]> <!-- --> <? & &# &#x ; = \" ' a li p br main h1 script ad".split()
    parts += [
        "<article>",
        "<div class=",
        "<form>",
        "<a>",
        "<td>",
        "<ul>",
        " ",
        "\0",
        "99999",
        "İ",
    ]
    rng = random.Random(0)
    for _ in range(5000):
        assert isinstance(
            extract_main_text("".join(rng.choices(parts, k=rng.randint(1, 40)))), str
        )


@pytest.mark.parametrize(
    "unit",
    [
        "<b><li></li>",
        "<b><td><a>",
        "<a b='",
        "<a ",
        "<!--",
        "<![",
        "</",
        "&a",
        "<div id=ad-x>y",
    ],
)
def test_extraction_runs_in_linear_time(unit):
    start = time.process_time()
    extract_main_text("<li><a><td><ul>" + unit * (400_000 // len(unit)))
    assert time.process_time() - start < 5


def test_boilerplate_with_heading_is_not_treated_as_content_wrapper():
    assert (
        extract_main_text(f"<form><h1>Sign in</h1><label>{FIRST}</label></form>") == ""
    )
    assert (
        extract_main_text(f"<div class=comments><article>{STORY}</article></div>") == ""
    )
    assert (
        extract_main_text(f"<article>Short.</article><div class=sidebar>{STORY}</div>")
        == "Short."
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain  words", "plain words"),
        ("<p>a &amp;amp; &lt;b&gt;\n\t&#233;&nbsp;&#x1F338;</p>", "a &amp; <b> é 🌸"),
        (
            "<P><b>un<i>closed<br><p>one<br>line<br> <br>two",
            "unclosed\n\none line\n\ntwo",
        ),
        ("<p>1 < 2</span></div>", "1 < 2"),
        ("<ul><li class=ad>advert<li>item<ul><li>inner</ul></ul>", "item\n\ninner"),
        ("<form><nav>unclosed<main><p>wrapped</p></main></form>", "wrapped"),
        ("<html><article><p>first<p>last</html>", "first\n\nlast"),
        ("<p>cut off<script>var a = 1", "cut off"),
        ("<p>a&#" + "9" * 5000 + ";", "a\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<ul>{LINKS}</ul>", ""),
    ],
    ids=range(11),
)
def test_handles_markup_edge_cases(html, text):
    assert extract_main_text(html) == text


def test_extracts_text_for_every_row(spark):
    schema = "page_id long, `a.b` string, text string, other_0 string, html string"
    rows = [
        (1, None, "old", "x", None),
        (None, "u", None, None, ""),
        *[(2, "u", "old", "x", "<p>twice</p>")] * 2,
        (3, "u", "old", "x", f"<p>{FIRST}</p>" * 5000),
    ]
    texts = ["", "", "twice", "twice", "\n\n".join([FIRST] * 5000)]
    result = extract_text(create_df(spark, rows, schema))
    assert result.columns == ["page_id", "a.b", "other_0", "text"]
    assert_same_rows(
        result, [(*r[:2], r[3], text) for r, text in zip(rows, texts, strict=True)]
    )
    assert extract_text(create_df(spark, [], schema)).count() == 0
