"""Builders for small synthetic PDF files used in tests."""

import zlib


def stream(data, entries=b"", compress=False):
    if compress:
        data = zlib.compress(data)
        entries = entries + b"/Filter/FlateDecode"
    return b"<<%s/Length %d>>\nstream\n%s\nendstream" % (entries, len(data), data)


def assemble_pdf(pdf_objects, trailer=b"/Root 1 0 R"):
    """Assemble a PDF from a mapping of object numbers to object bodies."""
    body = b"".join(b"%d 0 obj\n%s\nendobj\n" % item for item in pdf_objects.items())
    return b"%%PDF-1.5\n%s\ntrailer\n<<%s>>\nstartxref\n0\n%%%%EOF\n" % (body, trailer)


def build_content_stream(lines):
    """Build a content stream that renders the lines of text from top to bottom."""
    escaped = (
        line.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")
        for line in lines
    )
    text_operators = "".join(f"({line}) Tj T*\n" for line in escaped)
    return f"BT /F1 12 Tf 14 TL 50 740 Td\n{text_operators}ET".encode("cp1252")


def objects(contents, field_type=None, compress=False):
    """Build the catalog (1), page tree (2), font (3), optional field (4) and pages/content (10+)."""
    page_ids = range(10, 10 + 2 * len(contents), 2)
    kids = b" ".join(b"%d 0 R" % page_id for page_id in page_ids)
    acro_form = b"/AcroForm<</Fields[4 0 R]>>" if field_type else b""
    pdf_objects = {
        1: b"<</Type/Catalog/Pages 2 0 R%s>>" % acro_form,
        2: b"<</Type/Pages/Kids[%s]/Count %d/Resources<</Font<</F1 3 0 R>>>>>>"
        % (kids, len(contents)),
        3: b"<</Type/Font/Subtype/Type1/BaseFont/Helvetica/Encoding/WinAnsiEncoding>>",
    }
    if field_type:
        pdf_objects[4] = (
            b"<</Type/Annot/Subtype/Widget/FT/%s/T(entry)>>" % field_type.encode()
        )
    for page_id, data in zip(page_ids, contents):
        pdf_objects[page_id] = b"<</Type/Page/Parent 2 0 R/Contents %d 0 R>>" % (
            page_id + 1
        )
        pdf_objects[page_id + 1] = stream(data, compress=compress)
    return pdf_objects


def build_pdf(pages, field_type=None, compress=False):
    """Build a PDF from one list of text lines per page."""
    return assemble_pdf(
        objects([build_content_stream(lines) for lines in pages], field_type, compress)
    )
