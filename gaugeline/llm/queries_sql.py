"""Reference DuckDB SQL for the expected output of the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha1(coalesce(html, '')) AS payload_digest,
            max(page_id) OVER (PARTITION BY html) AS response
        FROM pages)
    SELECT page_id, payload_bytes, payload_digest,
        IF(payload_bytes >= 1000 AND page_id IS DISTINCT FROM response, 'revisit', 'response') AS record_type,
        IF(record_type = 'revisit', response, NULL) AS refers_to, true AS is_intact
    FROM payloads"""

PHRASE_COLLOCATIONS = rf"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    ), starts AS (
        SELECT lang, words, unnest(generate_series(1, len(words))) AS start
        FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
    ), counts AS MATERIALIZED (
        SELECT lang, words[start : start + width - 1] AS words, count(*) AS f
        FROM starts, generate_series(1, 4) AS widths(width)
        WHERE start + width - 1 <= len(words) GROUP BY ALL HAVING f >= 30
    ), cuts AS (
        SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, rest.f AS r,
            (2000000::HUGEINT * a // (l + r))::BIGINT AS score, array_to_string(whole.words, ' ') AS phrase
        FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) AS whole
        JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[: k]
        JOIN counts AS rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1 :]
        QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
    ), nested AS (
        SELECT lang, words[start : start + width - 1] AS words, max(f) AS longer
        FROM counts, generate_series(1, 3) AS starts(start), generate_series(2, 3) AS widths(width)
        WHERE width < len(words) AND start + width - 1 <= len(words) GROUP BY ALL)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
        phrase, a, l, r, n, score
    FROM cuts LEFT JOIN nested USING (lang, words)
    JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
    WHERE 100 * coalesce(longer, 0) < 80 * a QUALIFY rank <= 2000"""
