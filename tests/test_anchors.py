"""Tests for browser-compatible link extraction and URL resolution, using synthetic HTML."""

import random
from collections import Counter

from pyspark.sql import functions as F

from doctriage.functions import html
from doctriage.operators import anchors, links
from doctriage.plans import crawl
from tests.support import plain_crawl, rows

HREF_CASES = {
    "<a href=plain><A HREF = 'single'><a\nhref=\"double\">": [
        "plain",
        "single",
        "double",
    ],
    "<a href><a href=><a href=''><a name=none>": ["", "", ""],
    '<a title="x > y" data-href=no href=first href=second>': ["first"],
    '<a title="href=no"href="tight"/><a/href=slash/>': ["tight", "slash/"],
    '<img alt="<a href=no>"><area href=no><abbr href=no></a href=no>': [],
    "<!-- <a href=no> --><!--><a href=after><!-- <a href=unclosed>": ["after"],
    "<SCRIPT>if (a<b) '<a href=no></scripts>'</script ><a href=after>": ["after"],
    "1 < 2 <<a href=yes> <a href='never closed": ["yes"],
    '<a href=" \t\n\xa0x y \f\r">': ["\xa0x y"],
    '<a href="?a=1&amp;b=&lt;&#65;&#x42;&eacute;&#150;&amp;amp;">': [
        "?a=1&b=<ABé–&amp;"
    ],
    '<a href="?a&copy=2&copy;&nosuch;&&#32;">': ["?a&copy=2©&nosuch;&"],
    '<a href="&#0;&#xD800;&#99999999999999999999;&#x1F600;">': [
        "\ufffd" * 3 + "\U0001f600"
    ],
}

# Examples from RFC 3986, section 5.4, for the base URL http://a/b/c/d;p?q.
RFC_3986_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q",
    "g;x?y#s": "http://a/b/c/g;x?y",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../..": "http://a/",
    "../../../g": "http://a/g",
    "/./g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g",
    "http:g": "http:g",
}


def hrefs_of(spark, pages):
    df = spark.createDataFrame([(page,) for page in pages], "html string")
    return [
        hrefs for (hrefs,) in df.select(html.extract_hrefs(F.col("html"))).collect()
    ]


def resolve_urls(spark, pairs):
    fetches = [
        {"run_id": index, "url": base, "http_status": 200, "html": f'<a href="{href}">'}
        for index, (base, href) in enumerate(pairs)
    ]
    links_df = anchors.extract_page_links(rows.frame(spark, "page_fetches", fetches))
    return [url for _, _, url in sorted(rows.to_tuples(links_df))]


def test_extracts_hrefs_from_malformed_html(spark):
    assert dict(zip(HREF_CASES, hrefs_of(spark, HREF_CASES))) == HREF_CASES


def test_extracts_href_at_end_of_large_page(spark):
    filler = "<p class='a b'>text</p><!-- note -->" * 100_000
    long_anchor = "<a " + "x=1 " * 50_000 + "href=last>"
    assert hrefs_of(spark, [filler + long_anchor]) == [["last"]]


def test_resolves_rfc_3986_examples(spark):
    actual = resolve_urls(
        spark, [("http://a/b/c/d;p?q", href) for href in RFC_3986_EXAMPLES]
    )
    assert dict(zip(RFC_3986_EXAMPLES, actual)) == RFC_3986_EXAMPLES


def test_url_resolution_matches_reference_on_random_hrefs(spark):
    rng = random.Random(1)
    tokens = [
        "/",
        "/",
        ".",
        "..",
        "a",
        "B c",
        "é",
        "%2e",
        "?",
        "#",
        ":",
        "//",
        "https://h:80",
        "[",
    ]
    bases = [
        "https://H",
        "http://h?q=/x",
        "https://h/a//b/",
        "https://h/a/../b?q#f",
        "http://h/./",
    ]
    pairs = [
        (rng.choice(bases), "".join(rng.choices(tokens, k=rng.randint(0, 7))))
        for _ in range(4000)
    ]
    actual = dict(zip(pairs, resolve_urls(spark, pairs)))
    assert actual == {pair: plain_crawl.resolve_url(*pair) for pair in pairs}


def test_link_filter_matches_reference_on_random_urls(spark):
    rng = random.Random(2)
    prefixes = ["https://", "HTTP://", "http://www.", "ftp://", ""]
    tokens = ["/", "/", "?", "#", ":80", ".pdf", ".PDF", "a", "é", "News", "://"]
    run = {"run_id": 1, "site_domain": "WWW.town.pdf"}
    urls = {
        rng.choice(prefixes)
        + "Town.pdf"
        + "".join(rng.choices(tokens, k=rng.randint(0, 5)))
        for _ in range(5000)
    }
    links_df = rows.frame(
        spark, "link_log", [{"run_id": 1, "url": url} for url in urls]
    )
    crawlable_df = links.filter_crawlable_links(
        links_df, rows.frame(spark, "crawl_runs", [run])
    ).select("url", "is_pdf")
    kinds = {url: plain_crawl.classify_link(url, run) for url in urls}
    assert dict(rows.to_tuples(crawlable_df)) == {
        url: kind == "pdf" for url, kind in kinds.items() if kind
    }


def test_extract_links_matches_reference_parser(spark, folder):
    expected = [
        (fetch["fetch_id"], position, href)
        for fetch in plain_crawl.get_successful_fetches(
            rows.read(folder, "page_fetches")
        )
        for position, href in enumerate(plain_crawl.hrefs(fetch["html"]), 1)
    ]
    rows.assert_same_rows(crawl.extract_links(spark, folder), expected)


def test_resolve_links_matches_reference_parser(spark, folder):
    link_counts = Counter(plain_crawl.page_links(rows.read(folder, "page_fetches")))
    expected = [(*link, count) for link, count in link_counts.items()]
    rows.assert_same_rows(crawl.resolve_links(spark, folder), expected)
