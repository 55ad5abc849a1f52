"""DuckDB reference queries for the corpus job columns that do not depend on a fitted model."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_NORMALIZED_WORDS_SQL = rf"regexp_extract_all(coalesce({_LOWER_TEXT_SQL}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

# Bitwise CRC-32 of doc_id cast to a string.
_ID_CHECKSUM_SQL = """xor(4294967295, list_reduce(
    [4294967295] || flatten([[(ascii(digit) >> b) & 1 FOR b IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
    lambda crc, b: xor(crc >> 1, 3988292384 * (xor(crc, b) & 1))
))"""

ADD_ONE_TOKEN_SCORES = f"""
WITH texts AS (
    SELECT doc_id, {_ID_CHECKSUM_SQL} % 7 = 2 AS held_out, {_WORDS_SQL.format(_LOWER_TEXT_SQL)} || [' '] AS tokens FROM documents
),
tokens AS (SELECT doc_id, held_out, unnest(tokens) AS token FROM texts),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, any_value(n) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out
"""

PAYLOAD_REVISITS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
),
hashed AS (SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[i:i + 4])::INT] FOR i IN range(1, 160, 5)], ''
    ) AS payload_digest,
    IF(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to,
    1 AS n_requests
FROM hashed
"""

BASE_QUALITY_RULES = rf"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS run
    FROM texts
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines FROM texts
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT DISTINCT item, size,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM texts, (SELECT DISTINCT size FROM windows)
),
hits AS (SELECT doc_id, item, unnest(range(place, place + size)) AS word FROM runs JOIN windows USING (run)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""
