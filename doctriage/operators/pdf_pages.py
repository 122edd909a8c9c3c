"""Extract text from PDF files by parsing them into a table of objects.

A PDF is an object graph: the catalog references a page tree, and each page references its content
streams, fonts and form XObjects. Files are exploded into object chunks, which are reduced to their
text before the first shuffle, so images, font programs and graphics are never shuffled. The first
aggregation reassembles each object and also deduplicates files. The second collects each file's
dictionaries and text, which are only slightly larger than its output row, and resolves the
references between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doctriage.functions import pdf, pdf_bytes
from doctriage.functions.binding import let, evaluate_once

PAGE_BREAK = "\f"

_CHUNK_SCHEMA = "position long, number long, part long, entries binary, content binary"
_CHUNK_ARROW_TYPES = [pa.int64()] * 3 + [pa.binary()] * 2
_BATCH_BYTES, _BYTES_PER_ROW = 4 * 1024 * 1024, 64

# Matches image, font, cross-reference and attachment streams, but not form XObjects.
_NON_CONTENT_STREAM_PATTERN = re.compile(
    rb"/Subtype\s*+(?!/Form)|/Length1|/Type\s*/(?:XRef|EmbeddedFile)"
)


def read_pdfs(files: DataFrame) -> DataFrame:
    """Replace ``body`` with ``text``, ``num_pages``, ``num_pages_scraped`` and ``has_text_field``.

    The other columns must identify a file; duplicates produce one row. Pages are separated by form
    feeds, so a scanned PDF yields blank text. A page counts as scraped only if all its streams are
    valid and all its glyphs map to characters, but partially decoded text is kept. The text is null
    if nothing could be extracted, and the counts are null if the page tree could not be read.
    """
    file_key = [name for name in files.columns if name != "body"]
    # Incremental updates append new object versions, so lookups search from the end of the file.
    object_struct = F.struct(
        "position", "number", "entries", "steps", "codes", "letters"
    )
    objects_latest_first = F.sort_array(F.collect_list(object_struct), asc=False).alias(
        "objects"
    )
    documents = (
        _parse_objects(files, file_key).groupBy("file").agg(objects_latest_first)
    )
    for name, column in _document_columns().items():
        documents = documents.withColumn(name, evaluate_once(column))

    num_pages = F.nullif(F.array_size("shown"), F.lit(0))
    num_scraped = F.array_size(
        F.filter("shown", lambda page: ~page.contains(pdf.UNDECODED))
    )
    full_text = F.array_join(F.transform("shown", pdf.lines), PAGE_BREAK, "")
    return documents.select(
        "file.*",
        F.col("has_text_field").eqNullSafe(True).alias("has_text_field"),
        let(
            full_text, lambda text: F.when((num_scraped > 0) | text.rlike(r"\S"), text)
        ).alias("text"),
        num_pages.alias("num_pages"),
        F.when(num_pages > 0, num_scraped).alias("num_pages_scraped"),
    )


def chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each ``file``'s ``body`` into chunks and yield them in batches of bounded byte size."""
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for row_index, body in enumerate(batch["body"]):
            for chunk in _iter_object_chunks(body.as_py() or b""):
                if buffered_bytes > _BATCH_BYTES:
                    yield _build_chunk_batch(batch["file"], buffer)
                    buffer, buffered_bytes = [], 0
                buffer.append((row_index, *chunk))
                buffered_bytes += (
                    _BYTES_PER_ROW + len(chunk[-2] or b"") + len(chunk[-1] or b"")
                )
        if buffer:
            yield _build_chunk_batch(batch["file"], buffer)


def _iter_object_chunks(body: bytes) -> Iterator[tuple]:
    """Yield each object's chunks, with its entries in part 0, or one placeholder if there are none."""
    position = 0
    for position, (object_number, entries, stream) in enumerate(
        pdf_bytes.objects(body), start=1
    ):
        is_content_stream = (
            stream is not None and not _NON_CONTENT_STREAM_PATTERN.search(entries)
        )
        contents = (
            pdf_bytes.instructions(entries, stream) if is_content_stream else [None]
        )
        for part, content in enumerate(contents):
            yield position, object_number, part, None if part else entries, content
    if position == 0:
        yield position, None, 0, None, None


def _build_chunk_batch(files: pa.Array, chunks: list[tuple]) -> pa.RecordBatch:
    row_indices, *columns = zip(*chunks)
    names = ["file", *(column.split()[0] for column in _CHUNK_SCHEMA.split(","))]
    return pa.record_batch(
        [files.take(list(row_indices)), *map(pa.array, columns, _CHUNK_ARROW_TYPES)],
        names,
    )


def _parse_objects(files: DataFrame, file_key: list[str]) -> DataFrame:
    """Parse each object's entries, stream operations (``steps``) and glyph map; null if corrupt."""
    body, content = F.col("body"), F.col("content")
    unencrypted_body = F.when(~pdf.is_encrypted(body), body).alias("body")
    bodies = files.select(F.struct(*file_key).alias("file"), unencrypted_body)
    schema = StructType([bodies.schema["file"], *StructType.fromDDL(_CHUNK_SCHEMA)])
    chunks = bodies.mapInArrow(chunk_rows, schema).withColumn(
        "content", evaluate_once(pdf.decode_latin1(content))
    )
    parsed_chunk = F.struct(
        "part",
        pdf.decode_latin1(F.col("entries")).alias("entries"),
        pdf.steps(content).alias("steps"),
        pdf.parse_to_unicode_cmap(content).alias("glyphs"),
    )
    chunks_by_object = chunks.withColumn("read", parsed_chunk).groupBy(
        "file", "position", "number"
    )
    glyphs = F.flatten("parts.glyphs")
    return chunks_by_object.agg(
        F.sort_array(F.collect_set("read")).alias("parts")
    ).withColumns(
        {
            "entries": F.col("parts")[0].entries,
            "steps": F.flatten("parts.steps"),
            "codes": glyphs.code,
            "letters": glyphs.letters,
        }
    )


@cache
def _document_columns() -> dict[str, Column]:
    """Return the columns that derive page text from a file's ``objects``, in dependency order."""

    def filter_objects(key: str, name: str) -> Column:
        return F.filter("objects", lambda obj: pdf.has_name(obj.entries, key, name))

    catalog = F.col("catalog")
    form_fields = _object_references(
        pdf.value(_resolve_reference(pdf.value(catalog, "AcroForm")), "Fields")
    )
    page_tree = pdf.parse_references(pdf.value(catalog, "Pages"))
    return {
        "numbers": F.col("objects.number"),
        "branches": F.filter(
            "objects", lambda obj: obj.entries.contains("/Kids")
        ).number,
        "catalog": F.get(filter_objects("Type", "Catalog"), 0).entries,
        "drawings": F.transform(filter_objects("Subtype", "Form"), _form_xobject),
        "has_text_field": F.exists(
            _collect_leaf_nodes(form_fields, "FT"),
            lambda field: field.inherited == "/Tx",
        ),
        "pages": F.transform(
            _collect_leaf_nodes(page_tree, "Resources"), _page_operations
        ),
        "shown": F.transform("pages", _decode_page_text),
    }


def _lookup_object(object_number: Column) -> Column:
    return pdf.lookup_first(F.col("numbers"), F.col("objects"), object_number)


def _resolve_reference(value: Column) -> Column:
    """Return the referenced object's entries, falling back to ``value`` itself."""
    return F.coalesce(_lookup_object(pdf.parse_reference(value)).entries, value)


def _object_references(value: Column) -> Column:
    """Return the object numbers in a single reference, an array, or a reference to an array."""
    array = let(
        _resolve_reference(value),
        lambda resolved: F.when(resolved.rlike(r"^\s*\["), resolved),
    )
    return pdf.parse_references(F.coalesce(array, value))


def _collect_leaf_nodes(roots: Column, key: str) -> Column:
    """Return the leaves under ``roots`` from left to right, each with its inherited ``key`` value.

    Depth is bounded by the number of internal nodes, so traversal terminates even if a corrupt
    tree contains a cycle.
    """

    def build_node(object_number: Column, parent_value: Column) -> Column:
        entries = _lookup_object(object_number).entries
        inherited = F.coalesce(pdf.value(entries, key), parent_value).alias("inherited")
        kids = _object_references(pdf.value(entries, "Kids")).alias("kids")
        return F.struct(object_number.alias("number"), inherited, kids)

    def expand_node(node: Column) -> Column:
        return F.coalesce(
            F.transform(node.kids, lambda kid: build_node(kid, node.inherited)),
            F.array(node),
        )

    def expand_level(nodes: Column, _: Column) -> Column:
        next_level = F.array_distinct(F.flatten(F.transform(nodes, expand_node)))
        return F.when(F.exists(nodes.kids, F.isnotnull), next_level).otherwise(nodes)

    virtual_root = F.struct(F.lit(None), F.lit(None), roots)
    virtual_root = virtual_root.cast(
        "struct<number: long, inherited: string, kids: array<long>>"
    )
    frontier = F.aggregate(
        F.array_append("branches", F.lit(0).cast("long")),
        F.array(virtual_root),
        expand_level,
    )
    return F.filter(
        frontier, lambda node: F.isnull(node.kids) & F.isnotnull(node.number)
    )


def _bind_resources(steps: Column, resources: Column) -> Column:
    """Fill in missing operation targets by resolving font and XObject names in ``resources``."""

    def bind(tables: Column) -> Column:
        def with_target(step: Column) -> Column:
            table = pdf.lookup_first(
                F.lit([pdf.SET_FONT, pdf.DRAW]), tables, step.operator
            )
            target = F.coalesce(
                step.target, pdf.lookup_first(table.names, table.numbers, step.operand)
            )
            return pdf.step(step.operator, step.operand, target)

        return F.transform(steps, with_target)

    resource_dicts = let(
        _resolve_reference(resources),
        lambda entries: F.array(
            pdf.value(entries, "Font"), pdf.value(entries, "XObject")
        ),
    )
    return let(
        F.transform(
            resource_dicts,
            lambda value: let(_resolve_reference(value), pdf.named_pointers),
        ),
        bind,
    )


def _form_xobject(form: Column) -> Column:
    """Bind a form XObject's operations and wrap them in save/restore to keep font changes local."""
    save, restore = (
        F.array(pdf.step(F.lit(name), F.lit(""))) for name in (pdf.SAVE, pdf.RESTORE)
    )
    steps = F.concat(
        save, _bind_resources(form.steps, pdf.value(form.entries, "Resources")), restore
    )
    return F.struct(form.number.alias("number"), steps.alias("steps"))


def _page_operations(page: Column) -> Column:
    """Return a page's operations with form XObjects inlined recursively; null if a stream is corrupt."""

    def bind_with_callers(steps: Column, callers: Column) -> Column:
        bound_steps = _bind_resources(steps, page.inherited)
        return F.transform(
            bound_steps,
            lambda step: F.struct(step.alias("step"), callers.alias("callers")),
        )

    def should_inline(op: Column) -> Column:
        target = op.step.target
        is_form_call = (op.step.operator == pdf.DRAW) & F.array_contains(
            "drawings.number", target
        )
        return is_form_call & ~F.array_contains(op.callers, target)

    def inline_form(op: Column) -> Column:
        form = pdf.lookup_first(
            F.col("drawings.number"), F.col("drawings"), op.step.target
        )
        form_steps = bind_with_callers(
            form.steps, F.array_append(op.callers, op.step.target)
        )
        return F.when(should_inline(op), form_steps).otherwise(F.array(op))

    def inline_level(steps: Column, _: Column) -> Column:
        inlined_steps = F.flatten(F.transform(steps, inline_form))
        return F.when(F.exists(steps, should_inline), inlined_steps).otherwise(steps)

    entries = _lookup_object(page.number).entries
    empty_array = F.array().cast("array<long>")
    contents = _object_references(pdf.value(entries, "Contents"))
    streams = F.coalesce(contents, F.when(F.isnotnull(entries), empty_array))
    page_steps = F.flatten(
        F.transform(streams, lambda stream: _lookup_object(stream).steps)
    )
    return F.aggregate(
        "drawings", bind_with_callers(page_steps, empty_array), inline_level
    ).step


def _decode_page_text(steps: Column) -> Column:
    """Decode a page's text, using the font that is active at each text-showing operation."""

    def lookup_font(object_number: Column) -> Column:
        entries = _lookup_object(object_number).entries
        is_composite = pdf.has_name(entries, "Subtype", "Type0").alias("is_wide")
        return F.struct(
            is_composite,
            _lookup_object(pdf.parse_reference(pdf.value(entries, "ToUnicode"))).alias(
                "map"
            ),
        )

    def apply_step(state: Column, step: Column) -> Column:
        current_font = F.get(state.fonts, 0)
        saved_fonts = F.slice(state.fonts, 2, F.array_size(state.fonts))
        font_stack = (
            F.when(
                step.operator == pdf.SET_FONT,
                F.concat(F.array(step.target), saved_fonts),
            )
            .when(
                step.operator == pdf.SAVE, F.concat(F.array(current_font), state.fonts)
            )
            .when(step.operator == pdf.RESTORE, saved_fonts)
            .otherwise(state.fonts)
        )
        decoded_text = let(
            lookup_font(current_font), lambda font: pdf.decode_text(step.operand, font)
        )
        text = F.when(
            step.operator == pdf.SHOW, F.concat(state.text, decoded_text)
        ).otherwise(state.text)
        return F.struct(font_stack.alias("fonts"), text.alias("text"))

    initial_state = F.struct(F.array(), F.lit("")).cast(
        "struct<fonts: array<long>, text: string>"
    )
    return F.aggregate(steps, initial_state, apply_step).text
