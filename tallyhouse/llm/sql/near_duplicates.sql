WITH RECURSIVE docs AS MATERIALIZED (
  SELECT row_number() OVER () AS row_id, doc_id,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x20\x09-\x0D]+') AS words
  FROM documents),
placed AS (SELECT row_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
held AS MATERIALIZED (
  SELECT DISTINCT row_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
  FROM placed WINDOW text AS (PARTITION BY row_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)),
sizes AS (SELECT row_id, doc_id, count(shingle) AS size FROM docs LEFT JOIN held USING (row_id) GROUP BY ALL),
links AS MATERIALIZED (
  SELECT a, b
  FROM (SELECT x.row_id AS a, y.row_id AS b, count(*) AS common FROM held x JOIN held y USING (shingle) GROUP BY ALL)
  JOIN sizes x ON x.row_id = a JOIN sizes y ON y.row_id = b
  WHERE 100 * common >= 90 * (x.size + y.size - common)),
reached(row_id, other) AS (
  SELECT row_id, row_id FROM docs UNION SELECT row_id, b FROM reached JOIN links ON other = a)
SELECT own.doc_id, own.size AS n_shingles, min(found.doc_id) AS component_id, count(*) AS component_size
FROM sizes own JOIN reached USING (row_id) JOIN sizes found ON found.row_id = other
GROUP BY own.row_id, own.doc_id, own.size
