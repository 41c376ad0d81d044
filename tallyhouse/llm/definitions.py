"""Brute-force DuckDB reference queries for tests on small tables. Not used by any job."""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_ORDER_WINDOW = "WINDOW in_order AS (PARTITION BY doc_id ORDER BY first)"


def _build_lead_words_sql(num_words: int) -> str:
    return ", ".join(
        f"lead(word, {offset}) OVER in_order" for offset in range(num_words)
    )


BENCHMARK_OVERLAPS = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS size
    FROM benchmark
), windows AS (
    SELECT CAST(item_id AS VARCHAR) AS item, size, words[first:first + size - 1] AS passage
    FROM items, unnest(range(1, len(words) - size + 2)) AS places(first)
    WHERE size > 0
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS first FROM docs
), ahead AS (
    SELECT doc_id, first, [{_build_lead_words_sql(10)}] AS words FROM places {_WORD_ORDER_WINDOW}
), passages AS (
    SELECT doc_id, first, words[1:size] AS passage FROM ahead, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM passages JOIN windows USING (passage), unnest(range(first, first + size)) AS covered(word)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

DUPLICATE_GROUPS = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS first,
        len(words) AS total
    FROM docs
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', {_build_lead_words_sql(3)}) AS shingle
    FROM places {_WORD_ORDER_WINDOW}
    QUALIFY first = 1 OR first + 2 <= total
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM docs LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT one.doc_id AS node, other.doc_id AS neighbour
    FROM (shingles JOIN sizes USING (doc_id)) AS one
    JOIN (shingles JOIN sizes USING (doc_id)) AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS node FROM docs
    UNION
    SELECT doc_id, neighbour FROM reached JOIN links USING (node)
)
SELECT doc_id, size AS n_shingles, min(node) AS component_id, min(node) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, size
"""

DOCUMENT_QUALITY = rf"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS first FROM docs
), twins AS (
    SELECT doc_id, first
    FROM (SELECT *, concat_ws(' ', {_build_lead_words_sql(5)}) AS passage FROM places {_WORD_ORDER_WINDOW})
    QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), repeated AS (
    SELECT doc_id, count(DISTINCT word) AS covered
    FROM twins, unnest(range(first, first + 5)) AS inside(word)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, source, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        len([word FOR word IN words IF NOT regexp_matches(word, '[\pL\pN]')]) AS n_bare_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        base_failed OR 100 * n_symbols > 25 * word_chars
            OR 100 * n_bare_words > 20 * n_words AS failed
    FROM docs LEFT JOIN repeated USING (doc_id)
), hosts AS (
    SELECT source, count(*) AS total, count(*) FILTER (failed) AS failures
    FROM measured WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT avg(failures / total) AS mean, avg(1 / total) AS chance,
        var_pop(failures / total) - mean * (1 - mean) * chance AS excess,
        CASE WHEN excess > 0
            THEN least(greatest(mean * (1 - mean) * (1 - chance) / excess - 1, 2), 1000)
            ELSE 1000
        END AS weight
    FROM hosts
), verdicts AS (
    SELECT source, (failures + mean * weight) / (total + weight) AS rate,
        rate - 2 * sqrt(rate * (1 - rate) / (total + weight + 1)) > 0.5 AS rejected
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT failed AND rejected IS NOT TRUE AS kept, rate AS host_failure_rate,
    rejected IS TRUE AS host_rejected, n_bare_words
FROM measured LEFT JOIN verdicts USING (source)
"""
