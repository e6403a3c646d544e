"""What the exact text queries return, stated plainly in DuckDB's SQL. The tests compare the two.

These statements compare the words themselves, without hashes or sketches, so they suit only small tables.
They take document ids to be unique and not null.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[\pL\pM\pN]+"
_ASCII_LOWER = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"


def _runs(table: str, key: str, text: str, pattern: str, width: int) -> str:
    """Each `word` with its `place`, its text's `n_words`, and the `run` of up to `width` words that it begins."""
    return f"""
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    ) AS run
    FROM (
        SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
        FROM (SELECT {key}, regexp_extract_all({text}, '{pattern}') AS words FROM {table})
    )
    """


def _shingles_sql(table: str, key: str, text: str, pattern: str, width: int) -> str:
    """Each text's distinct shingles, with the `size` of that set. A text of fewer words than `width` has one."""
    return f"""
    SELECT {key}, run AS shingle, count(*) OVER (PARTITION BY {key}) AS size
    FROM ({_runs(table, key, text, pattern, width)})
    WHERE place = 1 OR place + {width - 1} <= n_words
    GROUP BY {key}, run
    """


REPEATED_SPANS_SQL = f"""
WITH windows AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY run) > 1 AS repeats
    FROM ({_runs("documents", "doc_id", "text", _NON_WHITESPACE_PATTERN, 35)})
), words AS (
    SELECT doc_id, place, word, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM windows
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id)
GROUP BY doc_id
"""

# All columns but `removed_spans`.
REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (
        SELECT doc_id, unnest(own) AS line, generate_subscripts(own, 1) AS place
        FROM (SELECT doc_id, string_split(text, chr(10)) AS own FROM documents WHERE text <> '')
    )
), windows AS (
    SELECT doc_id, place AS first_place, max(place) OVER three AS last_place, list(trimmed) OVER three AS run
    FROM lines
    WHERE trimmed <> ''
    WINDOW three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT * FROM windows
    WHERE len(run) = 3
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_place) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_place, last_place)) AS place, true AS removed FROM later
), results AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') AS kept,
        count(*) AS n_lines,
        count(removed) AS n_removed
    FROM lines LEFT JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(kept, text) AS text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN results USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), records AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type,
    refers_to
FROM records
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    {_shingles_sql("documents", "doc_id", _ASCII_LOWER, _NON_WHITESPACE_PATTERN, 4)}
), links AS MATERIALIZED (
    SELECT own.doc_id, other.doc_id AS peer
    FROM shingles AS own JOIN shingles AS other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 80 * (own.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS peer FROM documents
    UNION
    SELECT reachable.doc_id, links.peer FROM reachable JOIN links ON links.doc_id = reachable.peer
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(peer) AS component_id, doc_id = min(peer) AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY doc_id, size
"""

CONTAMINATION_SQL = f"""
WITH item_shingles AS (
    {_shingles_sql("(SELECT DISTINCT text FROM benchmark)", "text", "lower(text)", _ALPHANUMERIC_PATTERN, 5)}
), document_shingles AS (
    {_shingles_sql("documents", "doc_id", "lower(text)", _ALPHANUMERIC_PATTERN, 5)}
), overlap AS (
    SELECT doc_id, text, count(*) / item_shingles.size AS contained
    FROM document_shingles JOIN item_shingles USING (shingle)
    GROUP BY doc_id, text, item_shingles.size
), found AS (
    SELECT doc_id, item_id, contained
    FROM overlap JOIN (SELECT DISTINCT item_id, text FROM benchmark) USING (text)
    WHERE contained >= 0.8
)
SELECT
    doc_id,
    count(contained) > 0 AS contaminated,
    count(contained) AS n_items,
    first(item_id ORDER BY contained DESC, item_id NULLS FIRST) AS item_id,
    max(contained) AS containment
FROM documents LEFT JOIN found USING (doc_id)
GROUP BY doc_id
"""
