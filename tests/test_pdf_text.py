"""Round-trip tests for PDF text extraction. All files, including corrupt ones, are synthetic."""

import base64
import random
import re
import zlib

import pyarrow as pa
import pytest
from doctriage.operators import downloads, pdf_pages
from doctriage.plans import ingest
from doctriage.sources.inputs import read_corpus
from tests.support import rows
from tests.support.pdf_files import (
    assemble_pdf,
    build_content_stream,
    objects,
    build_pdf,
    stream,
)

PLAIN = "Not fillable."
FILLABLE = "Fillable PDF."
UNREADABLE = "Unreadable PDF."
TWO_PAGES = objects([build_content_stream(["one"]), build_content_stream(["two"])])


def make_pdf_with_content(content):
    return assemble_pdf(objects([content]))


def make_pdf_with_overrides(overrides):
    return assemble_pdf({**TWO_PAGES, **overrides})


def make_pdf_with_font(subtype, cmap, content, extra_objects=()):
    """Build a single-page PDF with a second font that has a ToUnicode CMap."""
    return make_pdf_with_overrides(
        {
            2: b"<</Type/Pages/Kids[10 0 R]/Resources 20 0 R>>",
            20: b"<</XObject<</X 23 0 R>>/Font<</F1 3 0 R/F2 21 0 R>>>>",
            21: b"<</Type/Font/Subtype/%s/ToUnicode 22 0 R>>" % subtype,
            22: stream(cmap, compress=True),
            11: stream(content),
            **dict(extra_objects),
        }
    )


def make_pdf_with_form(fields, extra_objects=()):
    return make_pdf_with_overrides(
        {
            1: b"<</Type/Catalog/Pages 2 0 R/AcroForm 30 0 R>>",
            30: b"<</Fields%s>>" % fields,
            **dict(extra_objects),
        }
    )


def make_pdf_with_object_stream():
    packed = {
        number: body for number, body in TWO_PAGES.items() if b"stream" not in body
    }
    index, bodies = b"", b""
    for number, body in packed.items():
        index = index + b"%d %d " % (number, len(bodies))
        bodies = bodies + body + b"\n"
    entries = b"/Type/ObjStm/N %d/First %d" % (len(packed), len(index))
    top_level = {
        number: body for number, body in TWO_PAGES.items() if number not in packed
    }
    return assemble_pdf(
        {**top_level, 50: stream(index + bodies, entries, compress=True)}
    )


TO_UNICODE_CMAP = (
    b"2 beginbfchar <0001> <00660069> <0002> <D83DDE00> endbfchar "
    b"2 beginbfrange <0003> <0005> <0061> <0028> <0029> [<00E9> <7533>] endbfrange"
)
NESTED_PARENTHESES = "(a" * 50 + "b)" * 50 + " end"
PDF_KEYWORD_TEXT = "endstream endobj 7 0 obj and more"
ASCII85_FLATE_CONTENT = (
    base64.a85encode(zlib.compress(build_content_stream(["packed"]))) + b"~>"
)
TEXT_FIELD = {
    31: b"<</T(group)/Kids[32 0 R]>>",
    32: b"<</FT/Tx/Kids[33 0 R]>>",
    33: b"<</T(a)>>",
}

CASES = {
    "deep brackets": (
        make_pdf_with_content(f"({NESTED_PARENTHESES}) Tj".encode()),
        (NESTED_PARENTHESES, 1, 1, PLAIN),
    ),
    "end of stream as text": (
        build_pdf([[PDF_KEYWORD_TEXT]]),
        (PDF_KEYWORD_TEXT, 1, 1, PLAIN),
    ),
    "length by pointer": (
        make_pdf_with_overrides(
            {
                11: b"<</Length 9 0 R>>stream\n(%s)Tj\nendstream"
                % PDF_KEYWORD_TEXT.encode(),
                9: b"37",
            }
        ),
        (f"{PDF_KEYWORD_TEXT}\ftwo", 2, 2, PLAIN),
    ),
    "contents by pointer": (
        make_pdf_with_overrides(
            {10: b"<</Type/Page/Contents 20 0 R>>", 20: b"[13 0 R 11 0 R]"}
        ),
        ("two\none\ftwo", 2, 2, PLAIN),
    ),
    "other filters": (
        make_pdf_with_overrides(
            {
                11: stream(
                    ASCII85_FLATE_CONTENT, b"/Filter[/ASCII85Decode/FlateDecode]"
                ),
                13: stream(
                    build_content_stream(["hex"]).hex(" ").encode() + b">",
                    b"/Filter/ASCIIHexDecode",
                ),
            }
        ),
        ("packed\fhex", 2, 2, PLAIN),
    ),
    "wide codes": (
        make_pdf_with_font(
            b"Type0",
            TO_UNICODE_CMAP,
            b"/F1 9 Tf (x ) Tj /F2 9 Tf <000100020005> Tj (\\0\\(\\0\\)) '",
        ),
        ("x fi😀c\né申", 1, 1, PLAIN),
    ),
    "narrow codes and a restored font": (
        make_pdf_with_font(
            b"Type3",
            TO_UNICODE_CMAP,
            b"/F2 9 Tf q /F1 9 Tf (()) Tj Q <0304> Tj (()) Tj",
        ),
        ("()abé申", 1, 1, PLAIN),
    ),
    "drawings with fonts of their own": (
        make_pdf_with_font(
            b"Type3",
            TO_UNICODE_CMAP,
            b"/F2 9 Tf <03> Tj ET /X Do <05> Tj",
            {
                23: stream(
                    b"/F2 9 Tf (()) Tj ET /X Do", b"/Subtype/Form/Resources 24 0 R"
                ),
                24: b"<</Font<</F2 3 0 R>>/XObject<</X 25 0 R>>>>",
                25: stream(b"/F2 9 Tf <04> Tj ET /X Do", b"/Subtype/Form"),
            },
        ),
        ("a\n()\nb\nc", 1, 1, PLAIN),
    ),
    "a glyph without a letter": (
        make_pdf_with_font(
            b"Type0", TO_UNICODE_CMAP, b"/F1 9 Tf (plain) Tj /F2 9 Tf <0099> Tj"
        ),
        ("plain", 1, 0, PLAIN),
    ),
    "nested field": (
        make_pdf_with_form(b"[31 0 R]", TEXT_FIELD),
        ("one\ftwo", 2, 2, FILLABLE),
    ),
    "empty form": (make_pdf_with_form(b"[]", TEXT_FIELD), ("one\ftwo", 2, 2, PLAIN)),
    "form removed by an edit": (
        make_pdf_with_form(b"[31 0 R]", TEXT_FIELD) + assemble_pdf({1: TWO_PAGES[1]}),
        ("one\ftwo", 2, 2, PLAIN),
    ),
    "form without readable pages": (
        make_pdf_with_form(b"[31 0 R]", {**TEXT_FIELD, 11: b"null", 13: b"null"}),
        (None, 2, 0, FILLABLE),
    ),
    "scan": (build_pdf([[], [], []]), ("\f\f", 3, 3, PLAIN)),
    "text field": (build_pdf([["Name"]], "Tx"), ("Name", 1, 1, FILLABLE)),
    "check box": (build_pdf([["Tick"]], "Btn"), ("Tick", 1, 1, PLAIN)),
    "signature only": (build_pdf([["Signed"]], "Sig"), ("Signed", 1, 1, PLAIN)),
    "keywords as text": (
        build_pdf([["/FT/Tx endobj 1 0 obj"]]),
        ("/FT/Tx endobj 1 0 obj", 1, 1, PLAIN),
    ),
    "bytes before the header": (
        b"\xef\xbb\xbf\r\n" + make_pdf_with_overrides({}),
        ("one\ftwo", 2, 2, PLAIN),
    ),
    "escapes": (
        make_pdf_with_content(b"(a(b)\\051\\\\\\223\\t\\\nc) Tj"),
        ("a(b))\\“\tc", 1, 1, PLAIN),
    ),
    "hex strings": (
        make_pdf_with_content(b"<48 69> Tj <217> Tj"),
        ("Hi!p", 1, 1, PLAIN),
    ),
    "kerning": (
        make_pdf_with_content(b"[(Si) -20 (gn) -250.5 (here)] TJ"),
        ("Sign here", 1, 1, PLAIN),
    ),
    "moves": (
        make_pdf_with_content(b"(a)Tj 9 0 Td(b)Tj 0 -10 TD(c)Tj (d)'"),
        ("a b\nc\nd", 1, 1, PLAIN),
    ),
    "not shown": (
        make_pdf_with_content(
            b"% (note)\n/P <</Lang (en)>> BDC BI /W 1 ID (x EI (yes) Tj"
        ),
        ("yes", 1, 1, PLAIN),
    ),
    "glyph numbers": (
        make_pdf_with_overrides({11: stream(b"<00240025> Tj")}),
        ("\ftwo", 2, 1, PLAIN),
    ),
    "nested tree": (
        make_pdf_with_overrides(
            {
                2: b"<</Type/Pages/Kids[7 0 R 10 0 R]>>",
                7: b"<</Type/Pages/Kids[12 0 R]>>",
            }
        ),
        ("two\fone", 2, 2, PLAIN),
    ),
    "tree with a cycle": (
        make_pdf_with_overrides({2: b"<</Type/Pages/Kids[2 0 R 10 0 R]>>"}),
        ("one", 1, 1, PLAIN),
    ),
    "no pages": (
        make_pdf_with_overrides({2: b"<</Type/Pages/Kids[]>>"}),
        (None, None, None, UNREADABLE),
    ),
    "page without content": (
        make_pdf_with_overrides({10: b"<</Type/Page>>"}),
        ("\ftwo", 2, 2, PLAIN),
    ),
    "several streams": (
        make_pdf_with_overrides({10: b"<</Type /Page /Contents [13 0 R 11 0 R]>>"}),
        ("two\none\ftwo", 2, 2, PLAIN),
    ),
    "stamp and image": (
        make_pdf_with_overrides(
            {
                10: b"<</Type/Page/Resources<</XObject<</A 7 0 R/B 8 0 R>>>>/Contents 11 0 R>>",
                11: stream(build_content_stream(["one"]) + b" /A Do /B Do"),
                7: stream(build_content_stream(["stamp"]), b"/Subtype/Form"),
                8: stream(b"(\xff\xd8)", b"/Subtype/Image/Filter/DCTDecode"),
            }
        ),
        ("one\nstamp\ftwo", 2, 2, PLAIN),
    ),
    "appended edit": (
        make_pdf_with_overrides({}) + assemble_pdf({11: stream(b"(new)Tj")}),
        ("new\ftwo", 2, 2, PLAIN),
    ),
    "object stream": (make_pdf_with_object_stream(), ("one\ftwo", 2, 2, PLAIN)),
    "damaged page": (
        make_pdf_with_overrides({13: stream(b"junk", b"/Filter/FlateDecode")}),
        ("one\f", 2, 1, PLAIN),
    ),
    "all pages damaged": (
        make_pdf_with_overrides({11: b"null", 13: b"null"}),
        (None, 2, 0, UNREADABLE),
    ),
    "encrypted": (
        assemble_pdf(TWO_PAGES, b"/Encrypt 9 0 R"),
        (None, None, None, UNREADABLE),
    ),
    "cut off": (make_pdf_with_overrides({})[:150], (None, None, None, UNREADABLE)),
    "error page": (b"<html>Not found</html>", (None, None, None, UNREADABLE)),
    "nothing": (None, (None, None, None, None)),
}


def extracted(spark, bodies):
    files = [
        {"download_id": n, "http_status": 200, "body": body}
        for n, body in enumerate(bodies)
    ]
    result = downloads.extract_text(rows.frame(spark, "pdf_downloads", files * 2))
    columns = ["text", "num_pages", "num_pages_scraped", "is_fillable"]
    return rows.to_tuples(result.orderBy("pdf_id").select(*columns))


@pytest.fixture(scope="module")
def outcomes(spark):
    return dict(
        zip(CASES, extracted(spark, [body for body, _ in CASES.values()]), strict=True)
    )


@pytest.mark.parametrize("case", CASES)
def test_extraction_handles_pdf_variants(outcomes, case):
    assert outcomes[case] == CASES[case][1]


def test_round_trip_of_random_pages(spark):
    rng = random.Random(3)

    def make_line():
        return (
            "".join(rng.choices("abT* ()[]<>%\\/'\"é€-1", k=rng.randint(1, 30))).strip()
            or "x"
        )

    docs = [
        [[make_line(), make_line()] for _ in range(count)]
        for count in [1, 2, 3] * 20 + [400]
    ]
    actual = extracted(
        spark, [build_pdf(pages, compress=len(pages) != 2) for pages in docs]
    )
    texts = ["\f".join(map("\n".join, pages)) for pages in docs]
    assert actual == [
        (text, len(pages), len(pages), PLAIN) for text, pages in zip(texts, docs)
    ]


def test_corrupt_pdfs_do_not_fail_extraction(spark):
    rng = random.Random(4)
    originals = [body for body, _ in CASES.values() if body]

    def corrupt(body):
        for _ in range(rng.randint(1, 6)):
            offset = rng.randrange(len(body))
            noise = rng.choice(
                [b"", b"9" * 25, b"(", b"<<", b" 2 0 R", b"\\", rng.randbytes(3)]
            )
            body = body[:offset] + noise + body[offset + rng.randint(0, 2) :]
        return body

    assert (
        len(extracted(spark, [corrupt(body) for body in originals * 60]))
        == len(originals) * 60
    )


def test_large_content_stream_is_fully_read_in_bounded_batches(spark):
    compressor = zlib.compressobj(1)
    padding = b" " * 2**20
    parts = [
        build_content_stream(["first"]),
        *[padding] * 257,
        build_content_stream(["last"]),
    ]
    compressed = b"".join(map(compressor.compress, parts)) + compressor.flush()
    body = make_pdf_with_overrides({11: stream(compressed, b"/Filter/FlateDecode")})
    assert extracted(spark, [body]) == [("first\nlast\ftwo", 2, 2, PLAIN)]

    long_text_pdf = build_pdf([["word " * 200] * 20_000], compress=True)
    batches = pdf_pages.chunk_rows(
        [pa.record_batch({"file": [1], "body": [long_text_pdf]})]
    )
    sizes = [batch.nbytes for batch in batches]
    assert sum(sizes) > 20_000_000 and max(sizes) < 6 * 2**20


def test_every_download_becomes_a_corpus_row(spark, folder, output):
    actual = rows.to_dicts(ingest.extract_pdf_text(spark, folder, output))
    bodies = {
        row["download_id"]: row["body"] for row in rows.read(folder, "pdf_downloads")
    }
    assert sorted(row["pdf_id"] for row in actual) == sorted(bodies)
    assert read_corpus(spark, f"{output}/extracted").count() == len(bodies)
    for row in actual:
        body = bodies[row["pdf_id"]]
        num_pages = body.count(b"/Type/Page/") if row["verdict"] == "ok" else 0
        assert row["num_pages"] == row["num_pages_scraped"] == (num_pages or None)
        assert (row["text"] is not None) == (num_pages > 0)
        assert (row["is_fillable"] == FILLABLE) == (
            num_pages > 0 and b"/AcroForm" in body
        )
