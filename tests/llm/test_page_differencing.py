import html
import random
import re
from functools import cache
from itertools import product
from os.path import commonprefix

import pytest

from safetylake.llm import queries
from safetylake.llm.alignment import lcs_indices
from safetylake.llm.html_lines import FURNITURE, extract_text_lines
from safetylake.llm.page_differencing import SEARCH_RADIUS, extract_main_text
from tests.llm.corpora import (
    LONG_TEXT,
    generate_text,
    stored_rows,
    with_clashing_columns,
)
from tests.support import rows, override_spark_conf

PAGE_SCHEMA = "page_id long, url string, html string"
# Expected text for each HTML input. Some inputs are deliberately malformed.
EXPECTED_TEXT_BY_HTML = {
    "<p>a &amp; b&#33; &lt;p&gt;\n c<b>d</b><br>e<p>1 < 2": "a & b! <p> cd e 1 < 2",
    '<title>t</title><script>x="</p>"</script><!-- <p>no --><STYLE>p{}</style><p title="a>b">yes<script>cut': "yes",
    "<header>site</header><article><header><h1>A</h1></header><p>body<aside>side</aside></article>more": "A body",
    '<main><p>a<span class="ad">buy</span> b<div id="user-comments"><article>first!</article></div></main>': "a b",
    '<body class="sidebar"><div class="has-sidebar"><p>text<form><p>name</form><div hidden>no</div>end': "text end",
    '<p><a href="/">Home</a> | <a href="/b">Back</a><p class="notice">cookies<p>see <a href="/c">this</a>': "see this",
    '<article class="tag-social"><svg/><p>post</article><article class="comment">reply</article>': "post",
    "<div>" * 50_000 + "deep" + "</span>" * 50_000 + "<a href=" * 50_000: "deep",
}


def make_non_semantic_page(*lines: str) -> str:
    """Build an HTML page with one plain div per line and no semantic markup."""
    return "".join(f"<div>{line}</div>" for line in lines)


def test_query_extracts_article_text(spark, medium_data):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = stored_rows(medium_data, "pages", "page_id", "url", "html")
    expected = sorted(
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    )
    assert (
        rows(
            queries.page_main_text(spark, medium_data),
            "page_id",
            "url",
            "text",
            "n_chars",
        )
        == expected
    )


def test_extracts_visible_non_boilerplate_text():
    actual = [
        " ".join(text for text, role in extract_text_lines(page) if role != FURNITURE)
        for page in EXPECTED_TEXT_BY_HTML
    ]
    assert actual == list(EXPECTED_TEXT_BY_HTML.values())


def test_alignment_is_longest_common_subsequence():
    @cache
    def lcs_length(left: tuple, right: tuple) -> int:
        if not (left and right):
            return 0
        diagonal = (left[0] == right[0]) + lcs_length(left[1:], right[1:])
        return max(diagonal, lcs_length(left[1:], right), lcs_length(left, right[1:]))

    rng = random.Random(0)
    for _ in range(500):
        left, right = (
            tuple(rng.choices(range(5), k=rng.randrange(14))) for _ in range(2)
        )
        positions, remaining = lcs_indices(left, right), iter(right)
        assert positions == sorted(set(positions)) and all(
            left[position] in remaining for position in positions
        )
        assert len(positions) == lcs_length(left, right)


@pytest.mark.parametrize("block_pages", [2, 64])
def test_removes_lines_shared_with_nearest_pages_on_same_host(
    spark, table, block_pages
):
    pages, expected = [], []
    for host, section, number in product(
        ("a.example", "b.example"), ("news", "sport"), range(4)
    ):
        body_lines = [
            generate_text((host, section, number, line), 8) for line in range(2)
        ]
        body_lines += ["Copyright"] * (number == 0)
        page = make_non_semantic_page(
            f"Welcome to {host}",
            f"All about {section}",
            *body_lines,
            "Read more",
            "Copyright",
        )
        pages.append((len(pages), f"https://{host}/{section}/{number}#top", page))
        expected.append(" ".join(body_lines))
    pages.append(
        (len(pages), "http://A.example:80/news/1?utm_source=feed", pages[1][2])
    )
    pages.append(
        (
            len(pages),
            "https://alone.example/news/1",
            make_non_semantic_page("Read more", "Copyright"),
        )
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        texts = rows(
            extract_main_text(table(PAGE_SCHEMA, pages), block_pages), "page_id", "text"
        )
    assert texts == list(enumerate([*expected, expected[1], "Read more Copyright"]))


def test_removes_boilerplate_when_duplicates_exceed_search_radius(table):
    def make_page(page_id: int, query: str = "", menu: str = "") -> tuple:
        return (
            page_id,
            f"//a.example/news/{page_id}{query}",
            menu + make_non_semantic_page("Welcome", f"Story {page_id}", "Copyright"),
        )

    copy_indices = range(2 * SEARCH_RADIUS + 3)
    pages = [make_page(page_id) for page_id in range(4)] + [
        make_page(2) for _ in copy_indices
    ]
    pages += [
        make_page(2, f"?utm_source={i}", f"<nav>Offer {i}</nav>" * i)
        for i in copy_indices
    ]
    texts = rows(extract_main_text(table(PAGE_SCHEMA, pages)), "page_id", "text")
    assert texts == sorted((page_id, f"Story {page_id}") for page_id, *_ in pages)


@pytest.mark.parametrize("block_pages", [2, 64])
def test_neighbour_selection_matches_brute_force_search_within_host(table, block_pages):
    def compute_expected_text(site: dict[str, list[str]], path: str) -> str:
        rank = sorted(site).index
        candidates = [
            other for other in sorted(site) if not set(site[path]) <= set(site[other])
        ]
        candidates.sort(
            key=lambda other: (
                -len(commonprefix([path, other])),
                abs(rank(other) - rank(path)),
            )
        )
        neighbours = [site[other] for other in candidates[:2]] or [[]]
        return " ".join(
            line
            for line in site[path]
            if not all(line in neighbour for neighbour in neighbours)
        )

    reply_pages = {
        f"/news/2/{i:03d}": ["Welcome", "News", "Story", f"Reply {i}"]
        for i in range(120)
    }
    reply_pages["/news/2/060"] = ["Welcome", "News", "Story"]
    sites = [
        reply_pages,
        reply_pages
        | {
            "/news/1": ["Welcome", "News", "One"],
            "/news/3": ["Welcome", "News", "Three"],
        },
    ]
    sites.append(
        {path: lines for path, lines in sites[1].items() if path >= "/news/2/060"}
    )
    sites[2] |= {
        "/about": ["Welcome", "Us"],
        "/help": ["Welcome", "Help"],
        "/news/4": ["Welcome", "News", "Four"],
    }
    rng = random.Random(0)
    for _ in range(20):
        contents = sorted(
            {tuple(line for line in "abcdef" if rng.random() < 0.7) for _ in range(40)}
        )
        rng.shuffle(contents)
        sites.append(
            {
                f"/{rng.choice('xyz')}/{i}": list(lines)
                for i, lines in enumerate(contents)
            }
        )

    site_pages = [
        (f"//{host}.example{path}", site, path)
        for host, site in enumerate(sites)
        for path in site
    ]
    pages = table(
        PAGE_SCHEMA,
        [
            (0, url, make_non_semantic_page(*site[path]))
            for url, site, path in site_pages
        ],
    )
    expected = sorted(
        (url, compute_expected_text(site, path)) for url, site, path in site_pages
    )
    assert rows(extract_main_text(pages, block_pages), "url", "text") == expected


def test_keeps_article_paragraphs_shared_across_pages(table):
    def make_page(page_id: int) -> tuple:
        return (
            page_id,
            f"//a.example/{page_id}",
            f"<article><p>Quoted<p>Own {page_id}</p><div>Print this</div></article>",
        )

    extracted = extract_main_text(table(PAGE_SCHEMA, list(map(make_page, range(3)))))
    assert rows(extracted, "text", "n_shared_lines") == [
        (f"Quoted Own {page_id}", 1) for page_id in range(3)
    ]


def test_returns_text_for_every_edge_case_page(table):
    url = "http://a.example/x"
    long_page = make_non_semantic_page(*LONG_TEXT.split())
    pages = [
        (1, url, None),
        (2, None, ""),
        (3, "", "<p>😀"),
        *[(4, url, "twice")] * 2,
        (None, url, long_page),
    ]
    assert rows(
        extract_main_text(with_clashing_columns(table(PAGE_SCHEMA, pages))),
        "page_id",
        "text",
        "n_chars",
    ) == [
        (None, LONG_TEXT, len(LONG_TEXT)),
        (1, "", 0),
        (2, "", 0),
        (3, "😀", 1),
        *[(4, "twice", 5)] * 2,
    ]
    assert extract_main_text(table(PAGE_SCHEMA, [])).isEmpty()
