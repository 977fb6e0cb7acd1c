-- uses: loaded_records
WITH merged AS (
    FROM sales_order_line ANTI JOIN loaded_records ON entity = 'sales_order_line' AND record_key = sales_order_line_id
    UNION ALL
    SELECT f[1], f[2], f[3]::INTEGER, f[4], f[5], n[1], n[2], n[3], n[4], n[5], n[6], n[7], n[8], f[14]::DATE, f[15]
    FROM (SELECT f, f[6:13]::DECIMAL(18, 4)[] AS n FROM loaded_records WHERE entity = 'sales_order_line')
)
SELECT *, 'unchanged' AS change_type FROM (FROM merged INTERSECT FROM sales_order_line)
UNION ALL
SELECT *, if(sales_order_line_id IN (SELECT sales_order_line_id FROM sales_order_line), 'updated', 'inserted')
FROM (FROM merged EXCEPT FROM sales_order_line)
