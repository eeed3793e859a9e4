-- uses: document_words
WITH windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, five) AS n_copies
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
               unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS five
        FROM document_words
    )
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_covered
    FROM windows, range(5) steps(step)
    WHERE n_copies > 1
    GROUP BY doc_id
), measured AS (
    SELECT *, [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(regexp_extract_all(content, '\p{Lu}')) AS n_capitals,
           len([word FOR word IN words IF NOT regexp_matches(word, '\p{L}')]) AS n_letterless,
           length(array_to_string(words, '')) AS n_characters
    FROM document_words LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, len(words) AS n_words, coalesce(n_characters, 0) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 4 * n_symbols <= n_words
           AND (n_dup_lines < 2 OR 10 * n_dup_lines <= 3 * len(lines))
           AND 5 * n_capitals <= 2 * length(content)
           AND 5 * n_letterless <= 2 * n_words AS kept
FROM measured
