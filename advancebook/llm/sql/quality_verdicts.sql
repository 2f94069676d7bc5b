WITH texts AS (
    SELECT doc_id, source, text AS original, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
lines AS (
    SELECT doc_id, source, md5(body) AS content, line, number, len(words) AS text_words,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
           trim(regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'),
                               '[0-9]+', '0', 'g'), ' ') AS normal
    FROM (SELECT *, unnest(string_split(body, chr(10))) AS line,
                 generate_subscripts(string_split(body, chr(10)), 1) AS number FROM texts)
    WHERE line_words > 0
),
hosts AS (SELECT source, count(DISTINCT [original]) AS host_documents FROM texts GROUP BY source),
counted_lines AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normal) AS line_documents
    FROM lines
),
originals AS (
    SELECT source, content,
           CASE WHEN 100 * sum(line_words) >= 75 * text_words OR text_words - sum(line_words) < 20
                THEN first(normal ORDER BY line_words DESC, number DESC) ELSE content END AS origin
    FROM (SELECT DISTINCT * EXCLUDE (doc_id) FROM counted_lines WHERE line_documents > 5)
    GROUP BY source, content, text_words
),
marked_lines AS (
    SELECT doc_id, line, line_words,
           line_documents > greatest(5, host_documents / 100)
               OR count(DISTINCT origin) OVER (PARTITION BY l.source, normal) > 10 AS is_frequent
    FROM counted_lines l
    JOIN hosts ON l.source IS NOT DISTINCT FROM hosts.source
    LEFT JOIN originals o ON l.source IS NOT DISTINCT FROM o.source AND l.content = o.content
),
line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates,
           count(*) FILTER (is_frequent) AS lines_gone,
           sum(line_words) FILTER (is_frequent) AS words_gone
    FROM marked_lines
    GROUP BY doc_id
),
repeated_windows AS (
    SELECT doc_id, place
    FROM (SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
                 unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (SELECT *, unnest([0, 1, 2]) AS step FROM repeated_windows)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(duplicates, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       coalesce(lines_gone, 0) AS n_removed_lines,
       coalesce(words_gone, 0)::BIGINT AS n_removed_words,
       NOT base_failed AND n_words - n_removed_words >= greatest(20, n_words / 5) AS kept
FROM texts LEFT JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
