WITH docs AS (
  SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
placed AS (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
grams AS (
  SELECT row_id, n, array_to_string(ahead[:n], ' ') AS gram, place AS start
  FROM (SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM placed), (VALUES (3), (4), (6), (8), (10)) lengths(n)
  WHERE len(ahead) >= n),
covered AS (
  SELECT DISTINCT row_id, n, unnest(range(start, start + n)) AS place
  FROM (SELECT * FROM grams WINDOW same AS (PARTITION BY row_id, gram)
        QUALIFY if(n = 3, count(*) OVER same > 1, start > min(start) OVER same))),
repeats AS (
  SELECT row_id, count_if(n = 3) AS n_repeat_words,
    sum(if(n = 4, length(word), 0)) AS in_4, sum(if(n = 6, length(word), 0)) AS in_6,
    sum(if(n = 8, length(word), 0)) AS in_8, sum(if(n = 10, length(word), 0)) AS in_10
  FROM covered JOIN placed USING (row_id, place) GROUP BY row_id),
lines AS (
  SELECT row_id, sum(copies - 1) AS n_dup_lines, sum((copies - 1) * length(line)) / sum(copies * length(line)) AS share
  FROM (SELECT row_id, line, count(*) AS copies
        FROM (SELECT row_id, unnest(string_split(text, chr(10))) AS line FROM docs)
        WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY ALL)
  GROUP BY row_id),
measured AS (
  SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0)::BIGINT AS n_dup_lines,
    coalesce(n_repeat_words, 0)::BIGINT AS n_repeat_words, coalesce(share, 0) AS line_coverage,
    coalesce(in_4 / word_chars, 0) AS coverage_4gram, coalesce(in_6 / word_chars, 0) AS coverage_6gram,
    coalesce(in_8 / word_chars, 0) AS coverage_8gram, coalesce(in_10 / word_chars, 0) AS coverage_10gram
  FROM docs LEFT JOIN repeats USING (row_id) LEFT JOIN lines USING (row_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
  n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
  NOT base_failed AND 10 * n_symbols <= n_words AND line_coverage <= 0.3 AND coverage_4gram <= 0.35
    AND coverage_6gram <= 0.3 AND coverage_8gram <= 0.275 AND coverage_10gram <= 0.25 AS kept,
  line_coverage, coverage_4gram, coverage_6gram, coverage_8gram, coverage_10gram
FROM measured
