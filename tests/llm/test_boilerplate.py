"""Tests for HTML boilerplate removal. All pages are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, xxhash64

from halfstar.llm.boilerplate import extract_main_text
from halfstar.llm.corpus import SCHEMAS
from halfstar.llm.html_blocks import FURNITURE, parse_blocks
from halfstar.llm.repeats import count_covered_words, find_repeat_candidates
from halfstar.sources.workspace import create_local_dataframe
from tests.llm.support import random_sentence, with_clashing_columns
from tests.support import assert_rows_equal

SEMANTIC_HTML_PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p {}</style>
<script>var t = "</p><p>script";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li>Home<li>About</ul></nav><div id="cookieNotice">Ok?</div>
<main><p>teaser</p><article class="post tag-cookies"><header><h1>The  head&shy;line</h1></header>
<p>Fish &amp;amp; <b>chi</b>ps&#33;<!-- hidden -->\n and&nbsp;more<p><i>unclosed<br>line
<div class="ad-slot">Buy</div><ul><li>first<li>second<ul><li>inner</ul></ul>
<table><tr><td>a<td>b</table><p hidden>secret</p><form><label>Name</label></form>
<section id="comments"><article><p>First!</p></article></section>tail</article>
<aside>More</aside></main><footer>&copy; us</footer></body></html>"""


def pages(spark, rows):
    return with_clashing_columns(create_local_dataframe(spark, rows, SCHEMAS["pages"]))


def make_non_semantic_page(paragraphs: list[str]) -> str:
    """Build a page whose markup does not distinguish the template from the article."""
    article_html = "".join(f"<p>{text}</p>" for text in paragraphs)
    return (
        f"<div class=k><div>Start</div><div>Our shop</div></div><div class=m>{article_html}</div>"
        f"<div class=z>{random_sentence(9_999, 30)} page {len(article_html)}</div>"
    )


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            SEMANTIC_HTML_PAGE,
            [
                "The head\xadline",
                "Fish &amp; chips! and more",
                "unclosed",
                "line",
                "first",
            ]
            + ["second", "inner", "a", "b", "tail"],
        ),
        (
            "<p><a href=a>A</a> | <a href=b>B</a><p>1 < 2 <a href=c>says C</a>",
            ["1 < 2 says C"],
        ),
        ("</p></div><p>a</b><![bogus[x]]></p>b<p class=", ["a", "b"]),
        (
            "<form><div class=sidebar>x</div><article>in a form</article></form>",
            ["in a form"],
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        ("&#" + "9" * 9_000 + ";&#0065;" + "<a " * 200_000, ["\ufffdA"]),
        (None, []),
    ],
    ids=[
        "marked up",
        "links",
        "broken",
        "in a form",
        "deeply nested",
        "hostile",
        "null",
    ],
)
def test_parse_blocks_separates_content_from_boilerplate(html, lines):
    assert [
        block.text for block in parse_blocks(html) if block.role != FURNITURE
    ] == lines


ARTICLE_TEXT = random_sentence(1, 60)
MISLEADING_PAGES = {
    "named wrapper": f'<div class="layout sidebar-right"><article><p>{ARTICLE_TEXT}</article></div>',
    "named wrapper, no article": f'<div class="sidebar-right"><p>{ARTICLE_TEXT}<div id=menu>Menu</div>',
    "teaser in a sidebar": f"<div class=sidebar><article>Also</article></div><article>{ARTICLE_TEXT}",
    "section named alike": f'<article><section id="related-work"><p>{ARTICLE_TEXT}</section></article>',
    "link named alike": f'<article><p>{ARTICLE_TEXT[:9]}<a class="search-term">{ARTICLE_TEXT[9:]}</a></article>',
    "story beside a teaser": f"<main><p>{ARTICLE_TEXT}</p><article><p>Read on</p></article></main>",
    "unnamed comment": f"<article><p>{ARTICLE_TEXT}</p><article><p>{ARTICLE_TEXT} First!</article></article>",
    "article in an article": f"<article><article><p>{ARTICLE_TEXT}</p></article></article>",
    "long advert": f'<article><div class="share-box">{ARTICLE_TEXT * 2}</div><p>{ARTICLE_TEXT}</p></article>',
    "hinted links": f'<article><p>{ARTICLE_TEXT}<ul class="related-recipes"><li><a href=a>Pie</a></ul>',
}


@pytest.mark.parametrize("html", MISLEADING_PAGES.values(), ids=MISLEADING_PAGES)
def test_parse_blocks_handles_misleading_attributes_and_nesting(html):
    assert [block.text for block in parse_blocks(html) if block.role != FURNITURE] == [
        ARTICLE_TEXT
    ]


def test_removes_suspected_boilerplate_only_when_repeated(spark):
    def make_page(seed: int) -> str:
        ambiguous_html = (
            f"<p>{random_sentence(50 + seed, 40)}<p>Follow us for more of the same"
        )
        return (
            f"<nav>Home</nav><aside>{random_sentence(90 + seed, 9)}</aside>"
            f'<article><p>{random_sentence(seed, 60)}<div id="related-work">{ambiguous_html}</div></article>'
        )

    result_df = extract_main_text(
        pages(spark, [(i, "//a.example", make_page(i)) for i in range(4)])
    )
    expected = [
        (i, f"{random_sentence(i, 60)}\n{random_sentence(50 + i, 40)}", 1, 2)
        for i in range(4)
    ]
    assert_rows_equal(result_df.drop("url"), expected)


@pytest.mark.parametrize(
    "group_bytes", [4 << 20, 100], ids=["whole hosts", "split hosts"]
)
def test_removes_repeated_template_but_keeps_shared_quotation(spark, group_bytes):
    articles = {
        i: [random_sentence(i, 60), random_sentence(1000 + i, 3 + i % 20)]
        for i in range(120)
    }
    for i in range(0, 120, 3):
        articles[i].insert(1, random_sentence(5000, 25))
    rows = [
        (i, f"https://A.example:80/{i}", make_non_semantic_page(lines))
        for i, lines in articles.items()
    ]
    other_host_row = (500, "https://other.example/", make_non_semantic_page(["only"]))
    result_df = extract_main_text(
        pages(spark, [*rows, other_host_row]), group_bytes=group_bytes
    )
    expected = [(i, "\n".join(lines), 3) for i, lines in articles.items()]
    expected += [
        (500, f"Start\nOur shop\nonly\n{random_sentence(9_999, 30)} page 11", 0)
    ]
    assert_rows_equal(
        result_df.select("page_id", "text", "n_repeated_blocks"), expected
    )


@pytest.mark.parametrize(
    "group_bytes", [4 << 20, 200], ids=["whole hosts", "split hosts"]
)
def test_covered_words_match_brute_force(spark, group_bytes):
    rng, width = random.Random(0), 4
    texts = [" ".join(rng.choices("abcde", k=rng.randint(1, 14))) for _ in range(150)]
    rows = [
        (rng.randrange(2), rng.randrange(12), rng.randrange(150)) for _ in range(260)
    ]

    def get_ngrams(text_id: int) -> list[tuple]:
        words = texts[text_id].split()
        return [
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        ]

    pages_by_ngram = defaultdict(set)
    for host, page, text_id in rows:
        for ngram in get_ngrams(text_id):
            pages_by_ngram[host, ngram].add(page)

    def count_covered(host: int, text_id: int) -> int:
        repeated_ngrams = [
            (i, ngram)
            for i, ngram in enumerate(get_ngrams(text_id))
            if len(pages_by_ngram[host, ngram]) >= 3
        ]
        return len(
            {i + offset for i, ngram in repeated_ngrams for offset in range(len(ngram))}
        )

    schema = "host BIGINT, page BIGINT, number BIGINT, text STRING"
    blocks_df = create_local_dataframe(
        spark, [(*row, texts[row[2]]) for row in rows], schema
    )
    blocks_df = blocks_df.withColumn("block", expr("1000 * host + number"))
    expected = {
        (1000 * host + text_id, count_covered(host, text_id))
        for host, _, text_id in rows
    }
    assert_rows_equal(count_covered_words(blocks_df, width, 3, group_bytes), expected)

    passages_df = find_repeat_candidates(
        blocks_df.withColumnRenamed("block", "whole"), 2_000, width, 3
    )
    passages_df = passages_df.withColumn("block", xxhash64("host", "text"))
    coverage_df = count_covered_words(passages_df, width, 3, group_bytes)
    result_df = (
        passages_df.select("whole", "start", "block")
        .distinct()
        .join(coverage_df, "block")
    )
    coverage_by_block = dict(result_df.groupBy("whole").sum("n_covered").collect())
    assert {
        (block, coverage_by_block.get(block, 0)) for block, _ in expected
    } == expected


def test_split_host_removes_notice_on_three_pages_but_keeps_notice_on_two(
    spark, no_broadcast
):
    notices = [f"{random_sentence(700 + i // 3, 20)} {i}" for i in range(5)] + [""] * 55
    rows = [
        (i, "//a.example", f"<p>{random_sentence(i, 50)}</p><div>{notice}</div>")
        for i, notice in enumerate(notices)
    ]
    expected = [
        (i, random_sentence(i, 50) + f"\n{notices[i]}" * (i in (3, 4)))
        for i in range(60)
    ]
    result_df = extract_main_text(pages(spark, rows), group_bytes=10)
    assert_rows_equal(result_df.select("page_id", "text"), expected)


@pytest.mark.parametrize(
    "group_bytes", [4 << 20, 200], ids=["whole hosts", "split hosts"]
)
def test_removes_repeated_notice_with_varying_middle_word(spark, group_bytes):
    notices = [
        f"{random_sentence(800, 6)} 12:{i:02} {random_sentence(801, 13)}"
        for i in range(20)
    ]
    rows = [
        (i, "//a.example", f"<p>{random_sentence(i, 50)}</p><div>{notice}</div>")
        for i, notice in enumerate(notices)
    ]
    result_df = extract_main_text(pages(spark, rows), group_bytes=group_bytes)
    expected = [(i, random_sentence(i, 50), 1) for i in range(20)]
    assert_rows_equal(
        result_df.select("page_id", "text", "n_repeated_blocks"), expected
    )


def test_occurrences_inside_paragraphs_count_towards_repeat_threshold(spark):
    notice = random_sentence(800, 10)
    texts = [
        random_sentence(0, 50),
        *(f"{random_sentence(i, 50 + i)} {notice}" for i in (1, 2)),
    ]
    rows = [
        (i, "//a.example", f"<p>{text}</p>" + f"<div>{notice}</div>" * (i == 0))
        for i, text in enumerate(texts)
    ]
    result_df = extract_main_text(pages(spark, rows))
    assert_rows_equal(result_df.select("page_id", "text"), list(enumerate(texts)))


def test_removes_template_inside_articles_but_keeps_duplicate_articles_intact(spark):
    def make_page(*texts: str, extra_html: str = "") -> str:
        return f"<article><h1>News</h1><p>{'<p>'.join(texts)}</p>{extra_html}</article>"

    promo_html = "<div>Tell a friend about us</div>"
    article_text = random_sentence(99, 50)
    rows = [
        (i, "//a.example", make_page(random_sentence(i, 30), extra_html=promo_html))
        for i in range(5)
    ]
    rows += [
        (10 + i, "//b.example", make_page(article_text) + f"<aside>{i}</aside>")
        for i in range(5)
    ]
    rows += [
        (20 + i, "//c.example", make_page(article_text, f"edit {i}")) for i in range(5)
    ]
    expected = [(i, f"News\n{random_sentence(i, 30)}") for i in range(5)]
    expected += [(10 + i, f"News\n{article_text}") for i in range(5)]
    expected += [(20 + i, f"News\n{article_text}\nedit {i}") for i in range(5)]
    assert_rows_equal(
        extract_main_text(pages(spark, rows)).select("page_id", "text"), expected
    )


def test_handles_edge_case_rows(spark, no_broadcast):
    long_text = random_sentence(1, 300_000)
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "::", "<p>x</p>"),
        (3, "http://a", f"<p>{long_text}"),
    ]
    result_df = extract_main_text(
        pages(spark, [*rows, *[rows[2]] * 50]), group_bytes=1_000
    )
    expected = [
        (None, None, ""),
        (1, "", ""),
        *[(2, "::", "x")] * 51,
        (3, "http://a", long_text),
    ]
    assert_rows_equal(result_df.select("page_id", "url", "text"), expected)
    assert extract_main_text(pages(spark, [])).isEmpty()
