"""A small crawl dataset dominated by edge cases: ties, duplicates, nulls and malformed input.

All sites, pages, texts and corrupt files are synthetic test data.
"""

import functools
import random
from datetime import datetime, timedelta

from tests.support import pdf_files

# Just before the US daylight saving time transition, when clocks skip from 02:00 to 03:00.
START = datetime(2025, 3, 9, 1, 30)
TIMES = [
    START + timedelta(hours=hours, microseconds=micros)
    for hours in (0, 0.5, 1, 24, 24.5, 49)
    for micros in (0, 0, -1, 999_999)
]

SITES = {
    1: "www.alder.example",
    2: "ALDER.example",
    3: "alder.example",
    4: "WWW.Birch.example",
}
RUN_IDS = [1, 1, 1, 2, 3, 4, 4, 99]
STATUSES = [200, 200, 200, 200, 404, 503, None]
FLAGS = ["Not fillable."] * 5 + [
    "Unreadable PDF.",
    "fillable pdf.",
    "Fillable PDF. ",
    "",
    None,
]
PAGE_COUNTS = [None, -1, 0, 1, 1, 2, 7, 2_147_483_647]

PAGES = [f"/p/{number}.html" for number in range(14)] + [
    "/",
    "/News/today",
    "/inspection",
    "/a b/é.html",
    "/\N{FULLWIDTH TILDE}",
    "/\N{GRINNING FACE}",
    "/view?file=a.pdf",
    "/a.pdf/",
    ":8080/p/1.html",
    "?page=2",
    "",
]
PDFS = [f"/files/{number}.pdf" for number in range(40)] + [
    "/files/A.PDF",
    "/files/a.pdf?dl=1",
    "/files/a.pdf#page=2",
    "/files/form-13110.pdf",
    "/press/release.pdf",
]
FOREIGN_URLS = [
    "mailto:clerk@alder.example",
    "javascript:void(0)",
    "ftp://www.alder.example/a.pdf",
    "https://sub.alder.example/a.pdf",
    "https://www.www.alder.example/",
    "https://www.alder.example.evil.example/",
    "HTTP://ALDER.EXAMPLE/Upper.Pdf",
    " https://www.alder.example/",
    "files/relative.pdf",
    "://",
    "",
    None,
]
ANCHORS = [
    '<a href="{}">',
    "<A class=x\nHREF = '{}'>",
    '<a title="a > b" data-href="/no" href=" {}\t" href="/second">x</a>',
    '<a href="../x/.{}#top">',
    '<!-- <a href="{}"> -->',
    "<script>document.write('<a href=\"{}\">')</script>",
    '<abbr href="{}"><a name=only>',
    '<a href="{}?a=1&amp;b=&#50;">',
]

FORM_WORDS = "signature applicant date name address ____ check box please print".split()
OTHER_WORDS = (
    "minutes motion budget agenda report x9 2024 a_b vote ward street park".split()
)
EDGE_CASE_WORDS = [
    "The",
    "DON'T",
    "café",
    "ﬁle",
    "İstanbul",
    "\N{KELVIN SIGN}elvin",
    "市役所",
    '"`"',
]
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " ",
    " \f ",
    "\t\n",
    "NA",
    "\xa0x\xa0",
    " " * 30,
    "\f" * 11,
] + [
    character * length
    for character in "x\N{GRINNING FACE}"
    for length in (10, 11, 20, 21)
]

HEADER = "pdf_id`text`from_page`pdf_url`num_pages`num_pages_scraped`is_fillable"
EDGE_CASE_RECORDS = [
    HEADER,
    "",
    "``````",
    "1``````",
    '"2"`""`""`""`"3"`""`""',
    '3`5" pipe`a"`b""`007`-0`NA',
    '4`"never closed`p`u`1`1`f',
    '5`"closed"early`p`u`1`1`f',
    '6`t`p`u`1`1`"',
    '7`""""`p`u`1`1`"f""',
    "8`too`few",
    "9`t`p`u`1`1`f`",
    "9223372036854775807`t`p`u`2147483647`-2147483648`f",
    "9223372036854775808`t`p`u`1`1`f",
    "10`t`p`u`2147483648`1`f",
    "11`t`p`u`1`three`f",
    "+12`t`p`u`1`1`f",
    " 13`t`p`u`1`1`f",
    "14\n`t`p`u`1`1`f",
    "15`t`p`u`1.0`1`f",
    "\N{ARABIC-INDIC DIGIT ONE}`t`p`u`1`1`f",
    '16` "a`p`u`1`1`f\n',
]


class _CrawlDataGenerator(random.Random):
    def with_copies(self, records):
        records = (
            records + self.choices(records, k=len(records) // 6) + [records[0]] * 9
        )
        self.shuffle(records)
        return records

    def url(self, run_id, paths):
        return f"https://www.{'birch' if run_id == 4 else 'alder'}.example{self.choice(paths)}"

    def any_url(self, run_id, paths):
        return (
            self.choice(FOREIGN_URLS)
            if self.random() < 0.12
            else self.url(run_id, paths)
        )

    def extracted(self):
        is_form = self.random() < 0.35
        words = FORM_WORDS * (4 if is_form else 1) + OTHER_WORDS * 2 + EDGE_CASE_WORDS
        text = self.choice([" ", "\n", ", "]).join(
            self.choices(words, k=self.randint(1, 14))
        )
        is_fillable = is_form and self.random() < 0.7
        return {
            "text": self.choice(EDGE_CASE_TEXTS) if self.random() < 0.3 else text,
            "num_pages": self.choice(PAGE_COUNTS),
            "num_pages_scraped": self.choice(PAGE_COUNTS),
            "is_fillable": "Fillable PDF." if is_fillable else self.choice(FLAGS),
        }

    def run(self, run_id):
        return {
            "run_id": run_id,
            "start_page": self.url(run_id, ["/News/today" if run_id == 3 else "/"]),
            "site_domain": SITES.get(run_id, "offline.example"),
            "web_processes": 2_000_000_000 if run_id == 1 else 2,
            "pages_per_process": 4,
            "pdf_processes": 2,
            "pdfs_per_process": 2_000_000_000 if run_id == 2 else 3,
            "file_prefix": f"town {run_id}/ä",
            "started_at": START + timedelta(days=run_id // 2),
        }

    def fetch(self, fetch_id):
        run_id = self.choice(RUN_IDS)
        hrefs = self.choices(
            PAGES * 2 + PDFS + FOREIGN_URLS[:-1], k=self.randint(0, 16)
        )
        html = "".join(self.choice(ANCHORS).format(href) for href in hrefs)
        return {
            "fetch_id": fetch_id,
            "run_id": run_id,
            "crawler": self.randint(1, 2),
            "url": self.url(run_id, PAGES + ["/", "/orphan"]),
            "fetched_at": self.choice(TIMES),
            "http_status": self.choice(STATUSES),
            "html": None if self.random() < 0.05 else html,
        }

    def link(self, link_id):
        run_id = self.choice(RUN_IDS)
        return {
            "link_id": link_id,
            "run_id": run_id,
            "from_page": self.any_url(run_id, PAGES + ["/", PDFS[0]]),
            "url": self.any_url(run_id, PAGES + PDFS),
            "found_at": self.choice(TIMES),
        }

    def queued(self):
        run_id = self.choice(RUN_IDS)
        url = self.url(run_id, PAGES + PDFS[:3])
        return {"run_id": run_id, "url": url, "queued_at": self.choice(TIMES)}

    def download(self, download_id, status, body):
        return {
            "download_id": download_id,
            "run_id": 1,
            "pdf_url": self.url(1, PDFS),
            "downloaded_at": START,
            "http_status": status,
            "body": body,
        }

    def extract(self, extract_id):
        run_id = self.choice(RUN_IDS)
        return {
            "extract_id": extract_id,
            "run_id": run_id,
            "worker": self.randint(1, 3),
            "pdf_url": self.any_url(run_id, PDFS),
            "scraped_at": self.choice(TIMES),
            **self.extracted(),
            **({"text": None} if self.random() < 0.25 else {}),
        }

    def document(self):
        run_id = self.choice(RUN_IDS)
        rare_site_url = f"http://WWW.Town{self.randint(1, 4)}.example:81/a.pdf"
        return {
            "pdf_id": self.randint(-20, 400),
            "from_page": self.any_url(run_id, PAGES),
            "pdf_url": (
                rare_site_url if self.random() < 0.2 else self.any_url(run_id, PDFS[8:])
            ),
            **self.extracted(),
        }

    def record(self):
        def format_field(value):
            value = "" if value is None else str(value)
            needs_quotes = "`" in value or "\n" in value or value.startswith('"')
            return '"' + value.replace('"', '""') + '"' if needs_quotes else value

        document = self.document()
        return "`".join(format_field(document[name]) for name in HEADER.split("`"))

    def shard(self, run_id, worker, records):
        key = {"run_id": run_id, "worker": worker}
        return [
            {
                **key,
                "record_no": 3 * index,
                "written_at": self.choice(TIMES),
                "raw_record": record,
            }
            for index, record in enumerate([HEADER, *records])
        ]

    def model(self, name):
        return {
            "model_name": name,
            "saved_at": START,
            "intercept": -0.25,
            "coefficients": [round(self.gauss(0, 0.4), 2) for _ in range(10_000)],
        }


def _make_download_bodies():
    pdf = pdf_files.build_pdf([["Name of applicant: ________"], []], field_type="Tx")
    padded_pdfs = [b" " * pad_length + pdf for pad_length in (3, 1019, 1020)]
    padded_pdfs += [pdf.rstrip() + b"\xff" * pad_length for pad_length in (1019, 1020)]
    return [
        pdf,
        *padded_pdfs,
        pdf[:200],
        pdf.lower(),
        b"<html>",
        b"%PDF-%%EOF",
        b"",
        None,
    ]


@functools.cache
def tables():
    """Generate the rows of every input table, keyed by table name."""
    gen = _CrawlDataGenerator(7)
    responses = [(200, body) for body in _make_download_bodies()] + [
        (None, None),
        (404, _make_download_bodies()[0]),
    ]
    shards = [
        *gen.shard(1, 1, [gen.record() for _ in range(90)] + EDGE_CASE_RECORDS),
        *gen.shard(1, 2, []),
        *gen.shard(99, 1, [gen.record() for _ in range(10)]),
    ]
    logs = {
        "page_fetches": [gen.fetch(fetch_id) for fetch_id in range(170)],
        "link_log": [gen.link(link_id) for link_id in range(700)],
        "visit_queue": [gen.queued() for _ in range(25)],
        "pdf_downloads": [
            gen.download(i, *response) for i, response in enumerate(responses)
        ],
        "pdf_extracts": [gen.extract(extract_id) for extract_id in range(260)],
        "shard_records": shards,
        "pdf_corpus": [gen.document() for _ in range(300)],
    }
    return {
        **{name: gen.with_copies(records) for name, records in logs.items()},
        "crawl_runs": [gen.run(run_id) for run_id in range(1, 6)],
        "stop_words": [
            {"word": word} for word in ["the", "The", "PLEASE", "don't", "t"]
        ],
        "saved_models": [gen.model("current"), gen.model("previous")],
    }
