"""Tests for main text extraction. The pages defined here, including their reader comments, are synthetic."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from droveway.llm import queries
from droveway.llm.html_page import Page
from droveway.llm.main_text import extract_main_text, vote_on_paths
from tests.llm.texts import random_text
from tests.support import assert_rows, collect_column, read_rows

ARTICLE_TEXT = random_text(1, 60)


def pages(spark, rows):
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "page_id long, url string, html string",
    )


def make_unlabelled_page(index: int, article: str, comment: str) -> str:
    return f'<div class="k post-{1000 + index}"><p>{article}</p></div><div class="r"><div><p>{comment}</p></div></div>'


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>Home</nav>",
        "<aside><p>Elsewhere</p></aside>",
        "<footer>Imprint</footer>",
        '<div class="cookie-notice">We use cookies</div>',
        "<div id=adSlot>Buy this</div>",
        '<span class="ad">Buy this</span>',
        "<form><label>Your name</label><input name=q><button>Send</button></form>",
        '<script>document.write("</p><p>Written")</script><style>p { margin: 0 }</style><!-- <p>Old</p> -->',
        '<ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul>',
        '<p style="display: none">Unseen</p><p hidden>Unseen</p>',
        f'<section id="comments"><article><p>{random_text(2, 500)}</p></article></section>',
    ],
)
def test_removes_boilerplate_inside_and_outside_article(furniture):
    source = furniture.join(
        [
            "<header><h1>Site</h1></header>",
            "<article><h1>Title</h1>",
            f"<p>{ARTICLE_TEXT}</article>",
            "",
        ]
    )
    assert Page(source).extract([]) == (f"Title\n\n{ARTICLE_TEXT}", "body>article")


@pytest.mark.parametrize(
    "source, text",
    [
        ("<p>a &amp; b&#33; &lt;p&gt; caf&eacute;&nbsp;\n x</p>", "a & b! <p> café x"),
        (
            "<P><b>un</B>closed<br>line<p>next<br> <br>last",
            "unclosed line\n\nnext\n\nlast",
        ),
        ('<p title="a > b">1 < 2</p></div></span>', "1 < 2"),
        (
            "<article>lead<ul><li>one<li>two</ul>tail</article>",
            "lead\n\none\n\ntwo\n\ntail",
        ),
        (
            "<article><header><h1>T</h1></header><div class=text><p>long text</p></div></article>",
            "T\n\nlong text",
        ),
        (
            '<article><p>same</p><h2 id="social-life">x</h2><p>same</p></article>',
            "same\n\nx\n\nsame",
        ),
        (
            '<form><div class="sidebar-layout"><nav>m</nav><main><p>kept</p></main></div></form>',
            "kept",
        ),
        (
            "<div class=part>one</div><div class=ad>x</div><div class=part>and another</div>",
            "one\n\nand another",
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\N{REPLACEMENT CHARACTER}"),
        ("<title>T</title><nav>only a menu</nav>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(11),
)
def test_extracts_text_blocks(source, text):
    assert Page(source).extract([])[0] == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' x&",
                *"<p <div </div> </p> <a href <td> <!-- <nav> <svg>".split(),
            ]
        )
    )
)
def test_parses_arbitrary_malformed_html(fragments):
    text, _ = Page("".join(fragments)).extract([])
    assert text == text.strip()


def test_host_vote_overrides_misleading_page(spark):
    misleading = make_unlabelled_page(99, "Short story.", random_text(3, 300))
    typical_rows = [
        (
            f"https://www.Site.example/{i}",
            make_unlabelled_page(i, ARTICLE_TEXT, "Nice."),
        )
        for i in range(8)
    ]
    df = pages(
        spark,
        [
            ("http://site.example:80/x?y", misleading),
            ("http://other.example", misleading),
            *typical_rows,
        ],
    )
    assert collect_column(extract_main_text(df), "text", "page_id") == [
        "Short story.",
        random_text(3, 300),
        *[ARTICLE_TEXT] * 8,
    ]


@pytest.mark.parametrize(
    "source",
    [
        '<div class="content-sidebar-wrap"><div><h2>{}</h2><p>{}</p><p>{}</p></div><div class="sidebar">x</div></div>',
        "<form><input name=q><div><h2>{}</h2><p>{}</p><p>{}</p></div></form><div>Imprint</div>",
        '<article><h1>{}</h1><div class="article-body share-enabled"><p>{}</p><p>{}</p></div></article>',
        '<h1>{}</h1><article class="post comments-open"><p>{}</p><p>{}</p></article>',
        '<article><h1>{}</h1><p>{}</p><section id="related-work"><p>{}</p></section></article>',
        '<article><h1>{}</h1><p>{}</p><pre><code><span class="token comment">{}</span></code></pre></article>',
        "<div><section><h2>{}</h2><p>{}</p></section><section><p>{}</p></section></div>",
    ],
)
def test_misleading_markup_does_not_drop_article_text(source):
    blocks = "Title", ARTICLE_TEXT, random_text(4, 20)
    assert Page(source.format(*blocks)).extract([])[0] == "\n\n".join(blocks)


def test_path_votes_match_reference_counts_and_keep_twenty_templates(spark):
    rng = random.Random(1)
    template_ids = [*range(20), *range(20), *rng.choices(range(3), k=150)]
    comment = "<div class=r{}><div>{}</div></div>"
    sources = [
        f"<div class=t{t}>{random_text(i, 30)}</div>{comment.format(t, i)}"
        for i, t in enumerate(template_ids)
    ]
    sources += [
        f"<div class=t{t}>Short {t}</div>{comment.format(t, random_text(-t, 90))}"
        for t in range(20)
    ]
    candidates = [
        [path for path in Page(source).ballot() if path.startswith("body")]
        for source in sources
    ]
    votes = Counter(paths[0] for paths in candidates)
    page_counts = Counter(p for paths in candidates for p in paths)
    df = pages(spark, [("//h.example", source) for source in sources])
    assert_rows(
        vote_on_paths(df),
        [("h.example", path, votes[path], page_counts[path]) for path in votes],
    )
    assert collect_column(extract_main_text(df), "text", "page_id")[-20:] == [
        f"Short {t}" for t in range(20)
    ]


def test_removes_unlabelled_host_boilerplate_but_keeps_duplicate_articles(spark):
    template = '<form><article><h2>T</h2><div><p>{}</p></div><div class="x7">Join our club</div></article></form>'
    rows = [("//a.example", template.format(random_text(i, 40))) for i in range(4)]
    rows += [
        ("//b.example", template.format(ARTICLE_TEXT) + f"<!-- {i} -->")
        for i in range(4)
    ]
    expected = [f"T\n\n{random_text(i, 40)}" for i in range(4)] + [
        f"T\n\n{ARTICLE_TEXT}\n\nJoin our club"
    ] * 4
    assert (
        collect_column(extract_main_text(pages(spark, rows)), "text", "page_id")
        == expected
    )


def test_article_path_from_one_template_does_not_select_note_in_another(spark):
    plain = f"<div>{ARTICLE_TEXT}</div>"
    with_note = f"<div>A note.</div><div class=story>{ARTICLE_TEXT}</div>"
    with_article_tag = f"<div>A note.</div><article><h1>{ARTICLE_TEXT}</h1></article>"
    df = pages(
        spark,
        [
            ("//h.example", source)
            for source in [*[plain] * 30, *[with_note] * 10, with_article_tag]
        ],
    )
    assert (
        collect_column(extract_main_text(df), "text", "page_id") == [ARTICLE_TEXT] * 41
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_html = "<p>word</p>" * 30_000
    df = pages(
        spark,
        [
            (None, "<p>no url"),
            ("::", None),
            ("h.example", ""),
            *[("h.example", long_html)] * 2,
        ],
    )
    result = extract_main_text(
        df.withColumns(dict.fromkeys(["host", "paths", "row", "text"], F.lit("own")))
    )
    assert collect_column(result, "text", "page_id") == [
        "no url",
        "",
        "",
        *["\n\n".join(["word"] * 30_000)] * 2,
    ]
    assert result.select("host", "paths", "row").distinct().collect() == [("own",) * 3]
    assert extract_main_text(pages(spark, [])).collect() == []


def test_page_texts_matches_reference_extraction(spark, data_dir):
    def extract_article(source: str | None) -> str:
        match = re.search("<article>(.*)</article>", source or "", re.S)
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1)>", match[1] if match else "")
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [extract_article(row["html"]) for row in read_rows(data_dir, "pages")]
    assert (
        collect_column(queries.page_texts(spark, data_dir), "text", "page_id")
        == expected
    )
