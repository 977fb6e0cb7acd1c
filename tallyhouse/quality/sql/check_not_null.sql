-- uses: source_rows, source_columns
SELECT table_name, column_name, count(content) AS row_count,
       count(content) FILTER (coalesce(content ->> column_name, '') = '') AS missing_rows,
       column_name NOT IN ('transfer_pair_id', 'region_code', 'parent_id', 'active_flag') AS required,
       missing_rows = 0 OR NOT required AS passed
FROM source_columns LEFT JOIN source_rows USING (table_name) GROUP BY table_name, column_name
