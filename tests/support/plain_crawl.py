"""Row-by-row reference implementation of the crawl rules in pure Python."""

import re
from collections import defaultdict
from html.parser import HTMLParser

SKIP_WORDS = "department spec council please 311 phone press release news".split()

_URL_PARTS_PATTERN = re.compile(
    r"(?s)([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?"
)


def hrefs(html):
    links = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            href_values = [
                value or "" for name, value in attrs if (tag, name) == ("a", "href")
            ]
            links.extend(href.strip("\t\n\f\r ") for href in href_values[:1])

    parser = AnchorParser()
    parser.feed(html or "")
    parser.close()
    return links


def resolve_url(base, href):
    """Resolve ``href`` against ``base`` per RFC 3986, section 5.2, dropping the fragment."""
    base_scheme, base_host, base_path, base_query = _URL_PARTS_PATTERN.match(
        base
    ).groups("")
    scheme, host, path, query = _URL_PARTS_PATTERN.match(href).groups("")
    if not scheme and not host:
        host = base_host
        if not path:
            return base_scheme + host + base_path + (query or base_query)
        if not path.startswith("/"):
            path = (base_path[: base_path.rfind("/") + 1] or "/") + path
    if path.startswith("/"):
        stack, segments = [], path.split("/")[1:]
        for segment in segments:
            stack = (
                stack[:-1] if segment == ".." else stack + [segment] * (segment != ".")
            )
        path = "/" + "/".join(stack + [""] * (segments[-1] in (".", "..")))
    return (scheme or base_scheme) + host + path + query


def classify_link(url, run):
    """Return ``page`` or ``pdf`` if the link is crawlable in this run, otherwise ``None``."""
    match = re.match(r"(?s)https?://([^/:?#]*)[^/?#]*([^?#]*)", url.lower())
    if not match or any(word in url.lower() for word in SKIP_WORDS):
        return None
    if match[1].removeprefix("www.") != run["site_domain"].lower().removeprefix("www."):
        return None
    return "pdf" if match[2].endswith(".pdf") else "page"


def get_successful_fetches(fetches):
    return {
        row["fetch_id"]: row for row in fetches if row["http_status"] == 200
    }.values()


def page_links(fetches):
    return [
        (row["run_id"], row["url"], resolve_url(row["url"], href))
        for row in get_successful_fetches(fetches)
        for href in hrefs(row["html"])
    ]


def simulate_crawl(run, links):
    """Return a run's pages in visit order, and its PDFs paired with their first referring page."""
    outlinks = defaultdict(set)
    for run_id, page, url in links:
        if run_id == run["run_id"]:
            outlinks[page, classify_link(url, run)].add(url)

    visited, frontier = [], [run["start_page"]]
    while frontier:
        visited += frontier
        frontier = sorted(
            {url for page in frontier for url in outlinks[page, "page"]} - set(visited)
        )
    visited = visited[: run["web_processes"] * run["pages_per_process"]]

    pdfs = {}
    for page in visited:
        for url in sorted(outlinks[page, "pdf"]):
            pdfs.setdefault(url, page)
    return (
        visited,
        list(pdfs.items())[: run["pdf_processes"] * run["pdfs_per_process"] + 20],
    )
