"""Reference DuckDB queries for the corpus operators that can be expressed in SQL."""

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY squeezed) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(squeezed) AS text_sha256
FROM texts
WINDOW best_first AS (PARTITION BY squeezed ORDER BY characters DESC, doc_id NULLS LAST)
"""

PAGES_WITHOUT_BOILERPLATE_SQL = r"""
WITH shown AS (
    SELECT page_id,
           nullif(lower(regexp_extract(url, '^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]*)', 1)), '') AS host,
           html.regexp_replace(
                   '(?is)<script\b.*?(</script\s*>|\z)|<style\b.*?(</style\s*>|\z)|<!--.*?(-->|\z)', '', 'g')
               .regexp_replace(
                   '(?i)</?(address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr'
                   || '|li|main|nav|ol|p|pre|section|table|title|tr|ul)\b[^<>]*>', chr(10), 'g')
               .regexp_replace('<[/!?]?[A-Za-z][^<>]*>', '', 'g')
               .regexp_replace('\n[\x20\x09-\x0D]+', chr(10), 'g')
               .trim(chr(10)) AS text
    FROM pages
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT page_id, host, unnest(parts) AS line, generate_subscripts(parts, 1) AS place, host_pages
        FROM (SELECT *, string_split(text, chr(10)) AS parts, count(*) OVER (PARTITION BY host) AS host_pages
              FROM shown)
    )
), judged AS (
    SELECT *, count(DISTINCT page_id) OVER (PARTITION BY host, content) AS line_pages,
           content <> '' AND line_pages >= 3 AND line_pages / host_pages > 0.1::DOUBLE AS is_boilerplate
    FROM lines
)
SELECT page_id, shown.host,
       CASE WHEN shown.text IS NOT NULL
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '')
       END AS text,
       count(*) FILTER (is_boilerplate) AS dropped_lines
FROM shown
LEFT JOIN judged USING (page_id)
GROUP BY page_id, shown.host, shown.text
"""
