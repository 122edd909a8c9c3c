"""Tests for budgets and crawl summaries of a synthetic run, with hand-computed expected values."""

from doctriage.plans import crawl
from tests.support import rows

SITE = "https://town.example/"
RUN = {
    "run_id": 1,
    "start_page": SITE,
    "site_domain": "town.example",
    "web_processes": 2,
    "pages_per_process": 3,
    "pdf_processes": 2,
    "pdfs_per_process": 1,
}


def test_only_the_last_worker_has_extra_budget(spark, tmp_path):
    attempts = [
        (1, "a", None),
        (1, "a", "text"),
        (1, "b", None),
        (1, "c", ""),
        (1, None, "text"),
    ]
    attempts += [(2, "d", None), (2, "e", None)]
    extracts = [
        dict(zip(("run_id", "worker", "pdf_url", "text"), (1, *row)))
        for row in attempts
    ]
    folder = rows.write_folder(
        tmp_path, {"crawl_runs": [RUN], "pdf_extracts": extracts}
    )
    budget_df = crawl.pdf_worker_budget(spark, folder)
    assert budget_df.columns[1:] == [
        "worker",
        "budget",
        "pdfs",
        "over_budget",
        "without_text",
    ]
    rows.assert_same_rows(budget_df, [(1, 1, 1, 3, 2, 1), (1, 2, 21, 2, 0, 2)])


def test_crawl_summary_counts_each_page_under_one_status(spark, tmp_path):
    def make_rows(*paths):
        return [{"run_id": 1, "url": SITE + path} for path in paths]

    fetches = zip(
        make_rows("", "retried", "retried", "gone", "offline"),
        (200, 500, 200, 404, None),
    )
    tables = {
        "crawl_runs": [RUN],
        "page_fetches": [{**page, "http_status": status} for page, status in fetches],
        "link_log": make_rows(
            "gone", "open", "open", "news", "a.pdf", "a.pdf", "b.PDF", "press.pdf"
        ),
        "visit_queue": make_rows("open", "saved", "retried"),
    }
    summary_df = crawl.crawl_summary(spark, rows.write_folder(tmp_path, tables))
    expected_counts = {
        "visited": 2,
        "failed": 2,
        "waiting": 2,
        "pdf_links": 2,
        "page_budget": 6,
    }
    assert rows.to_dicts(summary_df) == [{"run_id": 1, **expected_counts}]
