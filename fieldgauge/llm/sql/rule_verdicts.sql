WITH texts AS (
    SELECT DISTINCT source, coalesce(text, '') AS text FROM documents
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, source, text,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(text, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
), words AS (
    SELECT text_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), windows AS (
    SELECT text_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM words WINDOW w AS (PARTITION BY text_no ORDER BY place)
), repeated AS (
    SELECT text_no, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY text_no, three) > 1
), repeats AS (
    SELECT text_no, count(DISTINCT covered) AS n
    FROM (SELECT text_no, unnest([place, place + 1, place + 2]) AS covered FROM repeated)
    GROUP BY text_no
), lines AS (
    SELECT text_no, source, host_texts,
           regexp_extract_all(regexp_replace(lower(line), '[0-9]', '0', 'g'), '[^\x20\x09-\x0D]+')
               AS line
    FROM (SELECT text_no, source, host_texts, unnest(lines) AS line
          FROM (SELECT *, count(*) OVER (PARTITION BY source) AS host_texts FROM split))
), frequent AS (
    SELECT * FROM lines
    QUALIFY count(DISTINCT text_no) OVER (PARTITION BY source, line)
        > greatest(5, 0.002::DOUBLE * host_texts)
), removals AS (
    SELECT text_no, count(*) AS n_lines, sum(len(line))::BIGINT AS n FROM frequent GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(split.text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(split.text, '[#*$%&|<>]')) AS n_symbols,
       len(split.lines) - len(list_distinct(split.lines)) AS n_dup_lines,
       coalesce(repeats.n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND n_words - coalesce(removals.n, 0) >= greatest(50, n_words / 2) AS kept,
       coalesce(removals.n_lines, 0) AS n_removed_lines,
       coalesce(removals.n, 0) AS n_removed_words
FROM documents
JOIN split ON split.source IS NOT DISTINCT FROM documents.source
    AND split.text = coalesce(documents.text, '')
LEFT JOIN repeats USING (text_no)
LEFT JOIN removals USING (text_no)
