-- uses: loaded_records
WITH per_key AS (
    SELECT entity, f[2:if(entity LIKE '%_line', 3, 2)] AS k, count(record_key) AS n
    FROM unnest(['supplier', 'purchase_receipt_header', 'purchase_receipt_line', 'warehouse_transfer_header',
                 'warehouse_transfer_line']) entities(entity)
    LEFT JOIN loaded_records USING (entity) GROUP BY ALL
)
SELECT entity AS table_name, 'natural' AS key_kind, sum(n)::BIGINT AS row_count,
       sum(greatest(n - 1, 0))::BIGINT AS duplicate_rows,
       count() FILTER (n > 1) AS conflicting_keys, 0 AS null_rows, duplicate_rows = 0 AS passed
FROM per_key GROUP BY entity
