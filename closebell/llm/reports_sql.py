"""DuckDB reference queries for the report columns that can be expressed in SQL. Not designed to scale."""

REPEATED_BYTES = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, length(digits) // 2 AS n_bytes FROM documents),
stretches AS (
    SELECT doc_id, n_bytes, unnest(range(0, n_bytes, 128)) AS base,
        unnest([digits[2 * i + 1 : 2 * i + 356] FOR i IN range(0, n_bytes, 128)]) AS digits
    FROM texts),
bytes AS (
    SELECT doc_id, base + step AS place, digits[2 * step + 1 : 2 * step + 100] AS ahead
    FROM stretches, range(128) steps(step) WHERE place < n_bytes),
repeats AS (SELECT *, length(ahead) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeated FROM bytes),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS cut FROM repeats),
runs AS (SELECT *, cut AND lag(cut) OVER (PARTITION BY doc_id ORDER BY place) IS NOT TRUE AS begins FROM covered)
SELECT doc_id, n_bytes, count(*) FILTER (cut) AS n_removed, count(*) FILTER (begins) AS n_spans,
    sha256(unhex(coalesce(string_agg(ahead[:2], '' ORDER BY place) FILTER (NOT cut), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id) GROUP BY doc_id, n_bytes"""

PAGE_RULE_MATCHES = """
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages),
rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/'))
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix) GROUP BY ALL"""

BASE_TEXT_STATISTICS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM texts),
repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)"""

JACCARD_CLASSES = r"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
grams AS (
    SELECT DISTINCT doc_id, unnest([words[i : i + 4] FOR i IN range(1, greatest(2, len(words) - 3))]) AS gram
    FROM texts WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM grams),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized one JOIN sized other ON one.gram = other.gram AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))),
reached(doc_id, class_id) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT other_id, class_id FROM reached JOIN links USING (doc_id))
SELECT doc_id, min(class_id) AS class_id, count(DISTINCT other_id) AS n_links
FROM reached LEFT JOIN links USING (doc_id) GROUP BY doc_id"""
