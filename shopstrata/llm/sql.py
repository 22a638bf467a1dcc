"""Independent reference implementations of the exact corpus queries, in DuckDB SQL over the ``documents`` table."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
    FROM documents
)
SELECT doc_id,
    first(doc_id) OVER (PARTITION BY text ORDER BY n_chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text) AS group_size,
    doc_id IS NOT DISTINCT FROM keep_id AS kept,
    sha256(text) AS text_sha256
FROM normalised
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, CASE WHEN len(words) = 0 THEN [] ELSE
        list_distinct([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))])
    END AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
"""

WITHOUT_BOILERPLATE_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS document, doc_id, source, string_split(text, chr(10)) AS lines FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT document, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split)
), judged AS (
    SELECT *, bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 5 AS removed FROM lines
), cleaned AS (
    SELECT document, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') AS text,
        count(*) AS n_lines, count(*) FILTER (removed) AS n_removed
    FROM judged
    GROUP BY document
)
SELECT doc_id, source, text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM split LEFT JOIN cleaned USING (document)
"""
