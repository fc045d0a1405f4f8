from __future__ import annotations

import html
import re

import numpy as np
import pytest

from holdfast.llm import extraction
from holdfast.llm.extraction import extract_main_text
from holdfast.llm.html_blocks import extract_blocks
from holdfast.llm.jobs import extract_pages, read_corpus
from holdfast.llm.suffix_array import LongSubstrings, build_suffix_array
from holdfast.operators import partitioning
from holdfast.sources.storage import materialize
from tests.llm.support import (
    random_text,
    shuffled_columns,
    make_df,
    with_clashing_columns,
)
from tests.support import LARGE_DATA_SPARK_CONF, session_settings

FIELDS = "page_id bigint, url string, html string"

# Synthetic site templates. Only the last one uses semantic HTML.
TEMPLATES = {
    "flat": "<p>Welcome to the example site</p><p>Home</p>{article}<p>Print</p><p>Copyright {n} by the owners of"
    " this site, who keep all rights to every word that is printed here</p>",
    "nested": '<div class="a"><div class="b"><a href="/">{other}</a></div><div class="c">{advert}</div>'
    '<div class="d">{article}</div><div class="e"><h3>Readers say</h3><div class="f">{other}</div></div></div>',
    "table": "<table><tr><td>Latest news<td>{advert}<tr><td class=x>{article}<tr><td>Imprint</table>",
    "semantic": '<header>{other}</header><main><article>{article}<p>Tell a friend</p></article><div id="comments">'
    "{other} {other}</div></main><aside>{advert}</aside>",
}


def make_paragraphs(page_id: int) -> list[str]:
    return [
        random_text(1000 + page_id, 5),
        random_text(2000 + page_id, 60),
        random_text(3000 + page_id, 2),
        random_text(4000 + page_id, 30),
    ]


def make_site_page(template: str, page_id: int, blocks: list[str]) -> tuple:
    article = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    body = TEMPLATES[template].format(
        article=article,
        n=page_id,
        advert=random_text(page_id % 4, 12),
        other=random_text(5000 + page_id, 15),
    )
    return (
        page_id,
        f"https://{template}.example.org/{page_id}",
        f"<html><body>{body}</body></html>",
    )


def extract_page_texts(spark, rows) -> dict:
    return dict(
        extract_main_text(make_df(spark, rows, FIELDS))
        .select("page_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a <b>b</b>c\n\t d<br>e<p><i>f<P>g", ["a bc d e", "f", "g"]),
        ("one<br> <br>two<hr>three", ["one", "two", "three"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;1 < 2 & 3",
            ["<p> &amp; é😀 1 < 2 & 3"],
        ),
        (
            '<title>t</title><script>a="</p><p>x"</script><style>p{}</style><!-- <p>c --><p title="a>b">d',
            ["d"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul></div></p>d<script>never closed",
            ["a", "b", "c", "d"],
        ),
        (
            '<nav>a</nav><div class="top ad">b<div>c</div></div><p hidden>d<form>e</form><p class="read">f',
            ["f"],
        ),
        (
            '<form><div class="has-sidebar"><article><header>a</header><article>b</article></article>',
            ["a"],
        ),
        (
            '<div id="sidebar-left">a<main><article class="post comments-open">b</article></main></div>',
            ["b"],
        ),
        pytest.param("&#" + "9" * 5000 + ";", ["\ufffd"], id="overlong reference"),
    ],
)
def test_extracts_text_blocks(page, expected):
    assert [block.text for block in extract_blocks(page)] == expected


def test_suffix_array_repeated_substrings_match_brute_force():
    tokens = np.random.default_rng(0).integers(0, 3, 600)
    page_ids = np.arange(600) // 50
    tokens[49::50] = 10 + np.arange(12)
    windows = [tuple(tokens[start : start + 5]) for start in range(600)]
    assert [windows[start] for start in build_suffix_array(tokens, 5)[0]] == sorted(
        windows
    )
    page_counts = [
        len({page_id for page_id, other in zip(page_ids, windows) if other == window})
        for window in windows
    ]
    expected = [
        max(page_counts[max(position - 4, 0) : position + 1]) for position in range(600)
    ]
    assert (
        LongSubstrings(tokens, np.full(600, 5), page_ids, np.full(12, True))
        .pages_sharing()
        .tolist()
        == expected
    )


@pytest.mark.parametrize("template", TEMPLATES)
def test_removes_host_boilerplate_but_keeps_quotations_and_duplicates(spark, template):
    articles = [make_paragraphs(page_id) for page_id in range(12)]
    for page_id in (1, 2, 3):
        articles[page_id].insert(2, random_text(99, 70))
    articles += [articles[0], [*articles[4], "Updated today"]]
    actual = extract_page_texts(
        spark,
        [
            make_site_page(template, page_id, blocks)
            for page_id, blocks in enumerate(articles)
        ],
    )
    assert actual == {
        page_id: "\n\n".join(blocks) for page_id, blocks in enumerate(articles)
    }


@pytest.mark.parametrize("template", ["nested", "semantic"])
@pytest.mark.parametrize("part_pages", [5, 150, 10_000])
def test_output_is_independent_of_host_partition_size(
    spark, monkeypatch, template, part_pages
):
    monkeypatch.setattr(extraction, "PART_PAGES", part_pages)
    articles = [make_paragraphs(page_id) for page_id in range(300)]
    # A div adjacent to the article is kept if unique, and removed if even one other page has a near-duplicate.
    div_texts = {
        page_id: f"{random_text(9000 + page_id // 2, 20)} {page_id}"
        for page_id in range(21 * (template == "nested"))
    }
    articles_with_divs = [
        [*blocks[:-1], f"{blocks[-1]}<div>{div_texts.get(page_id, '')}</div>"]
        for page_id, blocks in enumerate(articles)
    ]
    rows = [
        make_site_page(template, page_id, blocks)
        for page_id, blocks in enumerate(articles_with_divs)
    ]
    rows += [(duplicate_id, *rows[20][1:]) for duplicate_id in range(300, 500)]
    expected = {page_id: "\n\n".join(blocks) for page_id, blocks in enumerate(articles)}
    expected[20] = f"{expected[20]}\n\n{div_texts.get(20, '')}".strip()
    assert extract_page_texts(spark, rows) == expected | dict.fromkeys(
        range(300, 500), expected[20]
    )


@pytest.mark.parametrize("part_pages", [150, 10_000])
def test_removes_duplicated_second_article_for_any_partition_size(
    spark, monkeypatch, part_pages
):
    monkeypatch.setattr(extraction, "PART_PAGES", part_pages)
    layout = "<article class=a><p>{}</article><article class=b><p>{}</article>"
    rows = [
        (
            page_id,
            "//example.org",
            layout.format(
                random_text(page_id, 60), random_text(900 + page_id // 2, 20)
            ),
        )
        for page_id in range(299)
    ]
    expected = {page_id: random_text(page_id, 60) for page_id in range(299)}
    assert extract_page_texts(spark, rows) == expected | {
        298: f"{expected[298]}\n\n{random_text(900 + 149, 20)}"
    }


def test_removes_boilerplate_that_is_rare_within_a_partition(spark, monkeypatch):
    monkeypatch.setattr(extraction, "PART_PAGES", 60)
    footers = "<p>Tell a friend", ""
    candidates = [
        (
            page_id,
            "//example.org",
            f"<article><p>{random_text(page_id, 30)}{footers[page_id % 2]}",
        )
        for page_id in range(2000)
    ]
    pages = make_df(spark, candidates, FIELDS)
    ids_in_partition = {
        row.page_id
        for row in pages.filter("pmod(xxhash64('example.org', html), 10) = 0").collect()
    }
    other_ids = [
        page_id for page_id in range(0, 2000, 2) if page_id not in ids_in_partition
    ][:539]
    selected_ids = [
        *other_ids,
        min(page_id for page_id in ids_in_partition if page_id % 2 == 0),
        *sorted(page_id for page_id in ids_in_partition if page_id % 2)[:60],
    ]
    assert len(selected_ids) == 600
    assert extract_page_texts(
        spark, [candidates[page_id] for page_id in selected_ids]
    ) == {page_id: random_text(page_id, 30) for page_id in selected_ids}


def test_extracts_article_spanning_sibling_containers(spark):
    layouts = [
        "<div class=a><h1>{}</h1><p>{}</p></div><div class=b><p>{}</p><p>{}</p></div>",
        "<div class=a><h1>{}</h1><p>{}</p></div><div class=c><p>Tell a friend</div><div class=b><h2>{}</h2>{}</div>",
        "<article class=a><h1>{}</h1><p>{}</p></article><article class=b><ul><li>{}<li>{}</ul></article>",
    ]
    rows = [
        (
            page_id,
            f"//host{page_id % 3}.example.org",
            layouts[page_id % 3].format(*make_paragraphs(page_id)),
        )
        for page_id in range(18)
    ]
    assert extract_page_texts(spark, rows) == {
        page_id: "\n\n".join(make_paragraphs(page_id)) for page_id in range(18)
    }


def test_boilerplate_is_detected_per_host(spark):
    rows = [
        (
            page_id,
            f"http://host{page_id}.example.org",
            f"<p>The same words</p><p>{page_id}</p>",
        )
        for page_id in range(8)
    ]
    assert extract_page_texts(spark, rows) == {
        page_id: f"The same words\n\n{page_id}" for page_id in range(8)
    }


def test_keeps_articles_when_all_host_pages_are_near_duplicates(spark):
    rows = [
        (
            page_id,
            "//example.org",
            f"<article><p>{random_text(1, 200)}<p>Copy{page_id}</article>",
        )
        for page_id in range(8)
    ]
    assert extract_page_texts(spark, rows) == {
        page_id: f"{random_text(1, 200)}\n\nCopy{page_id}" for page_id in range(8)
    }


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    rows = [
        (None, "a", "😀 x"),
        (1, None, None),
        (2, None, ""),
        (3, "::", "<nav>menu</nav>"),
    ]
    rows += [(4, "b", "<div>" * 5000 + long_text), *[(5, "http://c", "<p>again")] * 9]
    pages = with_clashing_columns(make_df(spark, rows, FIELDS), "text")
    actual = [
        (row.text, row.n_chars)
        for row in extract_main_text(pages).orderBy("page_id").collect()
    ]
    assert actual == [
        ("😀 x", 3),
        *[("", 0)] * 3,
        (long_text, len(long_text)),
        *[("again", 5)] * 9,
    ]


def test_handles_empty_input(spark):
    assert extract_page_texts(spark, []) == {}


def expected_article_text(page_html: str) -> str:
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
    )
    return "\n\n".join(
        filter(
            None,
            (" ".join(html.unescape(re.sub("<.*?>", " ", b)).split()) for b in blocks),
        )
    )


def test_job_extracts_articles_from_sample_pages(spark, samples):
    data_dir = str(samples / "sf0.1")
    expected = {
        row.page_id: expected_article_text(row.html)
        for row in read_corpus(spark, data_dir, "pages").collect()
    }
    assert (
        dict(extract_pages(spark, data_dir).select("page_id", "text").collect())
        == expected
    )


@pytest.mark.parametrize("host", [None, "//example.org"])
def test_extracts_most_articles_without_semantic_markup(spark, samples, host):
    def strip_semantic_markup(page_html: str) -> str:
        renamed = re.sub(
            "<(nav|article|footer)>",
            lambda match: f"<div class=x{len(match[1])}>",
            page_html,
        )
        return re.sub("</(nav|article|footer)>", "</div>", renamed).replace(
            'class="ad"', "class=y"
        )

    pages = read_corpus(spark, str(samples / "sf0.1"), "pages").collect()
    actual = extract_page_texts(
        spark,
        [
            (row.page_id, host or row.url, strip_semantic_markup(row.html))
            for row in pages
        ],
    )
    assert sum(
        actual[row.page_id] == expected_article_text(row.html) for row in pages
    ) >= 0.98 * len(pages)


def test_html_is_not_shuffled_when_hosts_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(partitioning, "HOT_ROWS", 10)
    monkeypatch.setattr(extraction, "PART_PAGES", 16)
    article_by_page = {page_id: min(page_id, 40) for page_id in range(70)}
    rows = [
        (page_id, *make_site_page("flat", article_id, make_paragraphs(article_id))[1:])
        for page_id, article_id in article_by_page.items()
    ]
    with session_settings(spark, LARGE_DATA_SPARK_CONF):
        result = extract_main_text(materialize(make_df(spark, rows, FIELDS)))
        assert shuffled_columns(result) & {"blocks", "html"} == {"blocks"}
        actual = dict(result.select("page_id", "text").collect())
    assert actual == {
        page_id: "\n\n".join(make_paragraphs(article_id))
        for page_id, article_id in article_by_page.items()
    }
