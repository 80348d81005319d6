-- Each document's measurements, failure bits and verdict under the prose policy.
WITH
    split AS (
        SELECT
            doc_id,
            coalesce(text, '') AS whole,
            regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
            [
                line FOR line IN string_split(whole, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')
            ] AS lines
        FROM documents
    ),
    windows AS (
        SELECT doc_id, unnest([{place: n, three: words[n:n + 2]} FOR n IN range(1, len(words) - 1)],
            max_depth := 2)
        FROM split
    ),
    repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS covered
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
            range(3) AS steps (step)
        GROUP BY doc_id
    ),
    measured AS (
        SELECT
            doc_id,
            len(words) AS n_words,
            length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
            len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines,
            coalesce(covered, 0) AS n_repeat_words,
            len(lines) AS n_lines,
            len(regexp_extract_all(whole, '[\p{L}\p{M}]')) AS n_letters,
            len(regexp_extract_all(whole, '\p{Lu}')) AS n_capitals,
            len([1 FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦▪]\s')]) AS n_bullet_lines,
            len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')])
                AS n_ellipsis_lines,
            len([1 FOR line IN lines IF regexp_matches(line, '[.!?"”»。！？][ \t\r]*$')])
                AS n_sentence_lines,
            (
                if(n_words < 50, 1, 0)
                + if(100 * n_repeat_words > 50 * n_words, 2, 0)
                + if(100 * n_symbols > 10 * n_words, 4, 0)
                + if(100 * n_dup_lines > 30 * n_lines, 8, 0)
                + if(word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 16, 0)
                + if(100 * n_capitals > 50 * n_letters, 32, 0)
                + if(100 * n_letters < 60 * word_chars, 64, 0)
                + if(100 * n_bullet_lines > 90 * n_lines, 128, 0)
                + if(100 * n_ellipsis_lines > 30 * n_lines, 256, 0)
                + if(100 * n_sentence_lines < 10 * n_lines, 512, 0)
            )::BIGINT AS failure_bits
        FROM split
        LEFT JOIN repeats USING (doc_id)
    )
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failure_bits & (1 + 2) <> 0 AS base_failed,
    failure_bits & (1 + 2 + 4 + 32 + 64) = 0 AND bit_count(failure_bits) <= 1 AS kept,
    n_lines, n_letters, n_capitals, n_bullet_lines, n_ellipsis_lines, n_sentence_lines,
    failure_bits,
    2 AS policy_version
FROM measured
