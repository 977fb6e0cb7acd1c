-- uses: source_rows, source_columns
SELECT table_name, count(content) AS row_count
FROM (SELECT DISTINCT table_name FROM source_columns) LEFT JOIN source_rows USING (table_name) GROUP BY ALL
UNION ALL SELECT 'export_record', count() FROM export_record
