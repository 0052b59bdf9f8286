"""Tests for block parsing, suffix arrays and text extraction on synthetic pages with and without semantic markup."""

import html
import re
from collections import Counter, defaultdict
from statistics import median_low

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staplestat.llm import queries
from staplestat.llm.html_blocks import parse_page
from staplestat.llm.html_extraction import (
    _hash_tokens,
    extract_main_text,
    build_suffix_array,
)
from staplestat.llm.html_layout import copy_hashes, main_text
from staplestat.sources.tables import from_rows
from tests.helpers import read_table, records
from tests.llm.corpus import prose, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"

_FRAGMENTS = [
    *"<>/&#;'= x![-",
    "<p",
    "</p>",
    "<li>",
    "<svg>",
    "<a>",
    "class",
    "&#xD800;",
    "&#" + "9" * 5000,
]


def _extract_texts(spark, pages, **options):
    pages_df = from_rows(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        row.text
        for row in extract_main_text(pages_df, **options).orderBy("page_id").collect()
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 9))
def test_suffix_array_is_sorted_to_requested_depth(tokens, depth):
    starts, is_new_prefix = build_suffix_array(np.array(tokens, np.int64), depth)
    assert starts.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start : start + depth]
    )
    prefixes = [tokens[start : start + depth] for start in starts]
    assert is_new_prefix.tolist() == [
        prefix != previous for prefix, previous in zip(prefixes, [None, *prefixes])
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "\0", "é", "12345678", "87654321"]), max_size=4
        ).map("".join)
    )
)
def test_token_hashes_match_only_for_equal_tokens(tokens):
    hashes = _hash_tokens("".join(f"{token} " for token in tokens).encode()).tolist()
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e &amp;lt; &#233;&nbsp;f", ["a bc d", "e &lt; é f"]),
        (
            "<title>t</title><style>p{}</style><p>a<script>'</p>'</script> b<!-- <p>c -->",
            ["a b"],
        ),
        (
            "<ul><li>a<li>b<br>c</ul><table><tr><td>d<td>e</table>1 < 2",
            ["a", "b", "c", "d", "e", "1 < 2"],
        ),
        (
            "<p class=ad>x<p>a<div id='cookieBanner'><p>x</div>b</span></div>",
            ["a", "b"],
        ),
        (
            "<p>a <span class=share>x</span>b</p><p><span class=ad>x</span>c",
            ["a b", "c"],
        ),
        (
            "<header>x</header><article><header><h1>a</h1></header><footer>x</footer></article>",
            ["a"],
        ),
        (
            "<body class=sidebar><div class='has-sidebar shadow'>a</div><p hidden>x<p style='display: none'>x",
            ["a"],
        ),
        (
            "<form><main>a</main><label>x</label></form><![odd]><p title='>'>b",
            ["a", "b"],
        ),
        (
            "<P>a<SVG><path d='M0'/></SVG><svg/> <A HREF=/>b</A><Script>x</SCRIPT ><!--> c<p title='",
            ["a b c"],
        ),
    ],
)
def test_parse_page_extracts_content_blocks(page, expected):
    assert [
        block.text for block in parse_page(page).blocks if not block.mark
    ] == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(_FRAGMENTS)))
def test_parse_page_handles_malformed_markup(fragments):
    assert all(block.text.encode() for block in parse_page("".join(fragments)).blocks)


def _build_non_semantic_page(page_id, paragraphs):
    advert = prose(f"advert {page_id // 2}", 12)
    return (
        f"<div class=x1>{prose('menu', 8)}</div><div class=x2>{advert} (offer {page_id})</div>"
        f"<div class=x3>{''.join(f'<p>{text}</p>' for text in paragraphs)}<p>{prose('sign-off', 15)}</p></div>"
        f"<div class=x4>{prose('legal', 200)}</div><div><a href=/>{prose(page_id, 3)}</a></div>"
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 3000])
def test_detects_boilerplate_by_repetition_regardless_of_partitioning(
    spark, part_bytes
):
    articles = [[prose(f"{i} {n}", 10 + 20 * n) for n in range(3)] for i in range(30)]
    articles[3] = articles[9]
    articles[4][1] = articles[10][1]
    pages = [
        (f"https://Site.example/{i}", _build_non_semantic_page(i, article))
        for i, article in enumerate(articles)
    ]
    other_host_page = (
        "https://other.example/",
        f"<div>{prose('menu', 8)}</div><p>{prose('legal', 200)}",
    )
    expected = [*map("\n".join, articles), f"{prose('menu', 8)}\n{prose('legal', 200)}"]
    assert (
        _extract_texts(spark, [*pages, other_host_page], part_bytes=part_bytes)
        == expected
    )


@pytest.mark.parametrize(
    "part_bytes", [1 << 22, 40_000], ids=["one part", "parts of dozens of pages"]
)
def test_rare_long_notice_is_excluded_from_main_text(spark, part_bytes):
    articles = [prose(i, 100) for i in range(600)]
    notice = f"<div class=x2>{prose('notice', 200)}</div>"
    pages = [
        (
            f"http://a.example/{i}",
            f"<div class=x1>{article}</div>{notice * (i % 100 == 0)}",
        )
        for i, article in enumerate(articles)
    ]
    assert _extract_texts(spark, pages, part_bytes=part_bytes) == articles


@pytest.mark.parametrize("part_bytes", [1 << 20, 10])
def test_removes_repeated_block_marked_as_boilerplate_on_another_page(
    spark, part_bytes
):
    pages = [
        (
            f"http://a.example/{tag}",
            f"<p>{prose(tag, 60)}</p><{tag}>{prose('legal', 20)}</{tag}>",
        )
        for tag in ("div", "footer")
    ]
    assert _extract_texts(spark, pages, part_bytes=part_bytes) == [
        prose("div", 60),
        prose("footer", 60),
    ]


def test_duplicates_across_partitions_keep_captions(spark):
    texts = [(prose(i % 200, 20), prose(f"caption {i % 200}", 8)) for i in range(400)]
    pages = [
        (
            f"http://a.example/{i}",
            f"<article><p>{body}<p class=caption>{caption}<div>{prose('appeal', 9)}",
        )
        for i, (body, caption) in enumerate(texts)
    ]
    assert _extract_texts(spark, pages, part_bytes=30_000) == list(
        map("\n".join, texts)
    )


@pytest.mark.parametrize(
    ("shared_words", "own_words", "part_bytes"),
    [(5, 20, 1 << 20), (5, 20, 3000), (20, 4, 3000)],
)
def test_pages_sharing_only_a_prefix_are_not_duplicates(
    spark, shared_words, own_words, part_bytes
):
    reports = [
        f"{prose('opening', shared_words)} {prose(i, own_words)}" for i in range(40)
    ]
    pages = [
        (
            f"http://a.example/{i}",
            f"<article><p>{report}</p><div>{prose('appeal', 9)}</div></article>",
        )
        for i, report in enumerate(reports)
    ]
    assert _extract_texts(spark, pages, part_bytes=part_bytes) == reports


def test_near_duplicates_keep_captions(spark):
    texts = [
        (f"{i} {prose(i // 2, 30)}", prose(f"caption {i // 2}", 8)) for i in range(10)
    ]
    pages = [
        ("http://a.example/", f"<article><p>{body}<p class=caption>{caption}")
        for body, caption in texts
    ]
    assert _extract_texts(spark, pages) == list(map("\n".join, texts))


def test_extracts_article_element_from_single_page(spark):
    page = """<header>Site</header><div>stray</div><main><article><h1>Title</h1><p>Read <a href=/>this link here</a>.
        <aside>aside</aside><figure class=wide><figcaption>Caption</figcaption></figure><blockquote>Quote</blockquote>
        <section id=comments><article><p>A reader writes more than the author ever did</article></section></article>"""
    assert _extract_texts(spark, [("http://a.example", page)]) == [
        "Title\nRead this link here.\nCaption\nQuote"
    ]


_STORY = f"<p>{prose('first', 60)}</p><p>{prose('second', 90)}</p>"
_OTHER = prose("other", 12)
_STORY_TEXT = f"{prose('first', 60)}\n{prose('second', 90)}"
_LAYOUTS = {
    f"<div class=content-sidebar-wrap><article>{_STORY}</article><div class=sidebar>{_OTHER}</div></div>": _STORY_TEXT,
    f"<div>{_OTHER}</div><article class='post comments-open'>{_STORY}</article>": _STORY_TEXT,
    f"<form id=aspnetForm><div><article>{_STORY}</article></div><div>{_OTHER}</div></form>": _STORY_TEXT,
    f"<form id=aspnetForm><div>{_STORY}</div><label>Name</label><div class=site-footer>{_OTHER}</div></form>": _STORY_TEXT,
    f"<main>{_STORY}</main><article><p>{_OTHER}</p></article>": _STORY_TEXT,
    f"<article>{_OTHER}</article><div class=sidebar-wrap><article><h1>Head</h1>{_STORY}</article>": f"Head\n{_STORY_TEXT}",
    f"<article>{_STORY}<section id=related-work><p>{_OTHER}</p></section></article>": f"{_STORY_TEXT}\n{_OTHER}",
    f"<section id=intro>{_STORY}</section><section id=related-work><p>{_OTHER}</p></section>": f"{_STORY_TEXT}\n{_OTHER}",
    f"<article><h2 id=social-policy>Social policy</h2>{_STORY}</article>": f"Social policy\n{_STORY_TEXT}",
    f"<article><h1 class=t><a href=/x>The headline</a></h1>{_STORY}</article>": f"The headline\n{_STORY_TEXT}",
    f"<article>{_STORY}<div class=share-buttons><p>x</div><div class=leaderboard-ad>{_OTHER}</div></article>": _STORY_TEXT,
    f"<article><p>{_OTHER}</article><div id=comments><article>{_STORY * 20}</article></div>": _OTHER,
    f"<article>{_STORY}<div class=comment-entry><p>{_OTHER}</p></div></article>": _STORY_TEXT,
    f"<article>{_STORY}<section id=ad-hoc-networks><p>{_OTHER}</p></section></article>": f"{_STORY_TEXT}\n{_OTHER}",
    f"<article><h1>Head</h1><div class=notice>{_STORY}</div></article>": f"Head\n{_STORY_TEXT}",
    f"<article><p>{_OTHER}</p><ol class=comments>{f'<li class=comment>{_STORY * 5}' * 9}</ol></article>": _OTHER,
    f"<div class=post>{_STORY}</div><div id=comments>{_STORY * 9}</div><div class=cookie-law><p>{_OTHER}</div>": _STORY_TEXT,
    f"<article></article><div class=ad>{_STORY}</div>": "",
    f"<div class=ad>{_OTHER}</div><footer>{_STORY}</footer>": "",
}


def test_attribute_and_layout_heuristics_preserve_article(spark):
    pages = [(f"http://site{i}.example/", page) for i, page in enumerate(_LAYOUTS)]
    assert dict(zip(_LAYOUTS, _extract_texts(spark, pages))) == _LAYOUTS


@pytest.mark.parametrize("n_others", [0, 6])
def test_duplicate_non_semantic_pages_keep_full_text(spark, n_others):
    texts = [
        (prose(f"headline {i}", 8), prose(i, 80)) for i in [0, *range(1 + n_others)]
    ]
    pages = [
        (
            "http://a.example/",
            f"<div class=x1>{title}</div><div class=x2><p>{body}</div>",
        )
        for title, body in texts
    ]
    assert _extract_texts(spark, pages, part_bytes=500) == list(map("\n".join, texts))


def test_edge_case_rows(spark, low_limits):
    long_text = prose(1, 60_000)
    duplicate = (7, "http://copies.example/", f"<p>{prose(2, 30)}")
    rows = [
        (1, None, None),
        (2, "nonsense", ""),
        (None, "http://a.example", "<div>" * 3000 + long_text),
        *[duplicate] * 6,
    ]
    result = extract_main_text(
        with_clashing_columns(
            from_rows(spark, rows, PAGES_SCHEMA), "text", "host", "part"
        )
    ).collect()
    assert sorted((row.page_id or 0, row.text) for row in result) == [
        (0, long_text),
        (1, ""),
        (2, ""),
        *[(7, prose(2, 30))] * 6,
    ]
    assert all(row.n_chars == len(row.text) for row in result)
    assert extract_main_text(from_rows(spark, [], PAGES_SCHEMA)).collect() == []


def _extract_article_text(page):
    parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
    return "\n".join(
        filter(None, (" ".join(html.unescape(part).split()) for part in parts))
    )


def test_query_on_sample_data_returns_each_article(spark, sample_dir):
    expected = {
        row["page_id"]: _extract_article_text(row["html"])
        for row in records(read_table(sample_dir, "pages"))
    }
    assert {
        row.page_id: row.text for row in queries.page_texts(spark, sample_dir).collect()
    } == expected


def _extract_by_ngram_frequency(pages, depth=6):
    """Yield the reference extraction for each page of one host, using the number of pages containing each n-gram."""
    tokenized = [
        [
            [f"<{block.slot}>", *block.text.split(), f"</{block.slot}>"]
            for block in page.blocks
        ]
        for page in pages
    ]
    streams = [[token for block in page for token in block] for page in tokenized]
    page_ngrams = [
        [tuple(stream[i : i + depth]) for i in range(len(stream) - depth + 1)]
        for stream in streams
    ]
    doc_freqs = Counter(ngram for ngrams in page_ngrams for ngram in set(ngrams))
    hash_counts = Counter(
        content_hash for page in pages for content_hash in copy_hashes(page).values()
    )
    for page, blocks, ngrams, stream in zip(pages, tokenized, page_ngrams, streams):
        counts = [doc_freqs[ngram] for ngram in ngrams]
        token_freqs = (
            max(counts[max(0, pos - depth + 1) : pos + 1], default=1)
            for pos in range(len(stream))
        )
        block_freqs = [
            median_low([next(token_freqs) for _ in block][1:-1]) for block in blocks
        ]
        duplicate_counts = {
            key: hash_counts[content_hash]
            for key, content_hash in copy_hashes(page).items()
        }
        yield main_text(page, block_freqs, duplicate_counts, len(pages))


@pytest.mark.parametrize("part_bytes", [8 << 20, 50_000])
def test_boilerplate_removal_matches_per_host_ngram_reference(
    spark, data_root, part_bytes
):
    by_host, expected = defaultdict(dict), {}
    for row in records(read_table(data_root / "sf0.1", "pages")):
        by_host[row["url"].split("/")[2].lower()][row["page_id"]] = parse_page(
            row["html"]
        )
    for pages in by_host.values():
        expected.update(zip(pages, _extract_by_ngram_frequency(list(pages.values()))))
    actual = extract_main_text(
        queries.load(spark, str(data_root / "sf0.1"), "pages"), part_bytes=part_bytes
    ).collect()
    assert {
        row.page_id: (row.text, row.n_repeated_blocks, row.n_marked_blocks)
        for row in actual
    } == expected
    assert (
        sum(row.n_repeated_blocks for row in actual)
        > sum(row.n_marked_blocks for row in actual)
        > 0
    )


def _remove_markup_hints(page):
    for i, tag in enumerate(["nav", "article", "footer"]):
        page = page.replace(f"<{tag}>", f"<div class=x{i}>").replace(
            f"</{tag}>", "</div>"
        )
    return page.replace('class="ad"', "class=y")


def test_accuracy_on_sample_pages_without_semantic_markup(spark, data_root):
    """Allow a few errors: ads and footers that appear only once on a host are kept and can outweigh a short article."""
    rows = records(read_table(str(data_root / "sf0.1"), "pages"))
    pages = [(page["url"], _remove_markup_hints(page["html"])) for page in rows]
    hosts = [url.split("/")[2] for url, _ in pages]
    block_texts = [
        {block.text for block in parse_page(page).blocks} for _, page in pages
    ]
    doc_freqs = Counter(
        (host, text) for host, texts in zip(hosts, block_texts) for text in texts
    )
    has_full_article, has_boilerplate = [], []
    for host, page, text in zip(hosts, rows, _extract_texts(spark, pages), strict=True):
        before, article, after = text.partition(_extract_article_text(page["html"]))
        has_full_article.append(bool(article))
        has_boilerplate.append(
            any(doc_freqs[host, line] > 1 for line in (before + after).split("\n"))
        )
    assert np.mean(has_full_article) > 0.995 and np.mean(has_boilerplate) < 0.02
