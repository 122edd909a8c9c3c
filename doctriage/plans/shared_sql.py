"""Shared CTEs and expressions for the DuckDB reference SQL of the named queries.

Every rule is deliberately reimplemented rather than imported, so that a bug in the Spark code shows
up as a mismatch in the results.
"""

LABEL_EXPR = "(is_fillable IS NOT DISTINCT FROM 'Fillable PDF.')::INT"

PDF_SITE_EXPR = r"""
coalesce(regexp_replace(lower(regexp_extract(pdf_url, '://([^/:?#]*)', 1)), '^www\.', ''), '')"""

LINKS_CTE = r"""
runs AS (SELECT *, regexp_replace(lower(site_domain), '^www\.', '') AS site FROM crawl_runs),
skip_words AS (
    SELECT unnest(
        ['department', 'spec', 'council', 'please', '311', 'phone', 'press', 'release', 'news']
    ) AS word
),
links AS (
    SELECT link_log.*,
        regexp_matches(lower(url), '^https?://') AS is_web,
        regexp_replace(regexp_extract(lower(url), '://([^/:?#]*)', 1), '^www\.', '') = site
            AS on_site,
        EXISTS (SELECT 1 FROM skip_words WHERE contains(lower(url), word)) AS skipped,
        ends_with(regexp_extract(lower(url), '://[^/?#]*([^?#]*)', 1), '.pdf') AS is_pdf
    FROM link_log JOIN runs USING (run_id)
    WHERE url IS NOT NULL
),
kept_links AS (SELECT * FROM links WHERE is_web AND on_site AND NOT skipped),
page_links AS (SELECT * FROM kept_links WHERE NOT is_pdf),
pdf_links AS (SELECT *, url AS pdf_url FROM kept_links WHERE is_pdf)"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^"`][^`]*|)'

RECORDS_CTE = f"""
split_records AS (
    SELECT *,
        regexp_full_match(raw_record, '{_FIELD_PATTERN}(`{_FIELD_PATTERN})*') AS well_quoted,
        list_transform(
            regexp_extract_all(raw_record || '`', '{_FIELD_PATTERN}`', 1),
            lambda f: nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        ) AS fields
    FROM (SELECT DISTINCT * FROM shard_records)
),
typed_records AS (
    SELECT *,
        try_cast(regexp_extract(fields[1], '^-?[0-9]+$') AS BIGINT) AS pdf_id,
        fields[2] AS text,
        fields[3] AS from_page,
        fields[4] AS pdf_url,
        try_cast(regexp_extract(fields[5], '^-?[0-9]+$') AS INT) AS num_pages,
        try_cast(regexp_extract(fields[6], '^-?[0-9]+$') AS INT) AS num_pages_scraped,
        fields[7] AS is_fillable
    FROM split_records
),
records AS (
    SELECT *,
        CASE WHEN record_no = 0 THEN 'header'
             WHEN NOT well_quoted THEN 'quoting'
             WHEN len(fields) <> 7 THEN 'field_count'
             WHEN pdf_id IS NULL THEN 'pdf_id'
             WHEN fields[5] IS NOT NULL AND num_pages IS NULL THEN 'page_count'
             WHEN fields[6] IS NOT NULL AND num_pages_scraped IS NULL THEN 'page_count'
             ELSE 'good' END AS verdict
    FROM typed_records
)"""

CORPUS_COLUMNS = (
    "pdf_id, text, from_page, pdf_url, num_pages, num_pages_scraped, is_fillable"
)


def _multiply_uint32(value: str, factor: int) -> str:
    return f"((({value})::UBIGINT * {factor}::UBIGINT) % 4294967296)::BIGINT"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"(((({value}) << {bits}) | (({value}) >> {32 - bits})) % 4294967296)"


def _murmur3_mix_block(block: str) -> str:
    return _multiply_uint32(
        _rotate_left_uint32(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
    )


def terms_cte(source: str, length_threshold: int, prefix: str = "") -> str:
    """Build prefixed CTEs for ``documents`` and their ``terms``, bucketed by 32-bit MurmurHash3."""
    return f"""
{prefix}documents AS MATERIALIZED (
    SELECT *, {LABEL_EXPR} AS label, {PDF_SITE_EXPR} AS site, row_number() OVER () AS document
    FROM {source} WHERE length(text) > {length_threshold}
),
{prefix}words AS (
    SELECT document, unnest(found) AS term, generate_subscripts(found, 1) AS word_no
    FROM (
        -- A dotted capital I lower-cases to two code points, of which DuckDB keeps only the first.
        SELECT document, regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9_]+') AS found
        FROM {prefix}documents
    )
),
{prefix}tokens AS (
    SELECT * FROM {prefix}words WHERE term NOT IN (SELECT lower(word) FROM stop_words)
),
{prefix}hashes AS (
    SELECT term,
        list_transform(
            range(length(term) // 4 + 1),
            lambda i: list_sum(list_transform(
                range(4), lambda j: greatest(ord(term[4 * i + j + 1]), 0)::BIGINT << (8 * j)
            ))::BIGINT
        ) AS blocks,
        list_reduce(
            blocks[:-2],
            lambda h, k: ({_rotate_left_uint32(f"xor(h, {_murmur3_mix_block('k')})", 13)} * 5 + {0xE6546B64})
                % 4294967296,
            42::BIGINT
        ) AS body,
        xor(xor(body, {_murmur3_mix_block("blocks[-1]")}), length(term)) AS h0,
        {_multiply_uint32("xor(h0, h0 >> 16)", 0x85EBCA6B)} AS h1,
        {_multiply_uint32("xor(h1, h1 >> 13)", 0xC2B2AE35)} AS h2,
        xor(h2, h2 >> 16) AS h3,
        (((h3 - (h3 >> 31) * 4294967296) % 10000 + 10000) % 10000)::INT AS bucket
    FROM (SELECT DISTINCT term FROM {prefix}tokens)
),
{prefix}terms AS MATERIALIZED (
    SELECT document, term, bucket, count(*) AS uses
    FROM {prefix}tokens JOIN {prefix}hashes USING (term) GROUP BY ALL
),
{prefix}counts AS (SELECT document, bucket, sum(uses) AS uses FROM {prefix}terms GROUP BY ALL)"""


IDF_EXPR = """
CASE WHEN count(*) < 5 THEN 0
     ELSE ln(((SELECT count(*) FROM documents) + 1) / (count(*) + 1)) END"""

FREQUENCIES_CTE = f"""
frequencies AS (
    SELECT bucket, sum(uses)::BIGINT AS term_count, count(*) AS doc_freq, {IDF_EXPR} AS idf
    FROM counts GROUP BY bucket
)"""

COEFFICIENTS_CTE = """
weights AS (
    SELECT model_name, unnest(coefficients) AS coefficient,
        (generate_subscripts(coefficients, 1) - 1)::INT AS bucket
    FROM saved_models
)"""


def scores_cte(cte_name: str, model_name: str = "current", prefix: str = "") -> str:
    """Build a CTE that adds a saved model's ``prob`` to the prefixed ``documents`` CTE."""
    return f"""
{cte_name} AS MATERIALIZED (
    SELECT {prefix}documents.*,
        round(1 / (1 + exp(least(
            -coalesce(total, 0) - (SELECT intercept FROM saved_models WHERE model_name = '{model_name}'),
            700
        ))), 6) AS prob
    FROM {prefix}documents LEFT JOIN (
        SELECT document, sum(uses * idf * coefficient) AS total
        FROM {prefix}counts JOIN frequencies USING (bucket) JOIN weights USING (bucket)
        WHERE model_name = '{model_name}' GROUP BY document
    ) USING (document)
)"""


SCORED_CORPUS_CTE = f"{terms_cte('pdf_corpus', 20)}, {FREQUENCIES_CTE}, {COEFFICIENTS_CTE}, {scores_cte('scored')}"
