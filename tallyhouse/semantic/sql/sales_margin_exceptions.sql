-- uses: margin_totals
FROM (
    SELECT e.* EXCLUDE (month_start, units_sold),
           (round(o.gross_margin_pct - e.gross_margin_pct, 11) > 5) IS TRUE AS low_margin_flag,
           (round(e.discount_rate_pct - o.discount_rate_pct, 11) > 2) IS TRUE AS high_discount_flag,
           (round(e.return_rate_pct - o.return_rate_pct, 11) > 2) IS TRUE AS high_return_flag,
           200 * e.net_sales >= abs(o.net_sales) AS material_sales_flag,
           list_sum([low_margin_flag, high_discount_flag, high_return_flag]::INTEGER[])::INTEGER AS exception_count
    FROM margin_totals e JOIN margin_totals o ON o.entity_type = 'all' AND e.entity_type IN ('customer', 'product')
)
WHERE material_sales_flag AND exception_count > 0
