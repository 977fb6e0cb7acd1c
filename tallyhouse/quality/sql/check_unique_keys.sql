-- uses: source_rows, source_columns
WITH per_key AS (
    SELECT table_name, key_kind, if(key_kind = 'natural', business_key, [content ->> json_keys(content)[1]]) AS k,
           count(content) AS n, count(DISTINCT content) AS variants
    FROM (SELECT DISTINCT table_name, unnest(['primary', 'natural']) AS key_kind FROM source_columns)
    LEFT JOIN source_rows USING (table_name) GROUP BY ALL
)
SELECT table_name, key_kind, sum(n)::BIGINT AS row_count, sum(greatest(n - 1, 0))::BIGINT AS duplicate_rows,
       count() FILTER (variants > 1) AS conflicting_keys, sum(if(list_count(k) < len(k), n, 0))::BIGINT AS null_rows,
       duplicate_rows + null_rows = 0 AS passed
FROM per_key GROUP BY table_name, key_kind
