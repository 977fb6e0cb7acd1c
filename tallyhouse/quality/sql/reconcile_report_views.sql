-- uses: kpi_reference, sales_margin_monthly, sales_margin_drivers, executive_category, inventory_by_warehouse
WITH view_rows AS (
    SELECT 'sales_margin_monthly' AS view_name, * FROM sales_margin_monthly
    UNION ALL BY NAME
    SELECT 'sales_margin_drivers' AS view_name, * FROM sales_margin_drivers WHERE entity_type = 'category'
    UNION ALL BY NAME SELECT 'executive_category' AS view_name, * FROM executive_category
    UNION ALL BY NAME SELECT 'inventory_by_category' AS view_name, * FROM inventory_by_category
    UNION ALL BY NAME SELECT 'inventory_by_warehouse' AS view_name, * FROM inventory_by_warehouse
), sums AS (
    SELECT view_name, sum(COLUMNS('^(net_sales|gross_profit|.*_value|.*sku_count)$'))::DOUBLE AS '\0',
           sum(trailing_365d_cogs) / nullif(sum(view_rows.inventory_value), 0) AS inventory_turnover,
           sum(on_hand_quantity) / nullif(sum(average_daily_units_90d), 0) AS stock_coverage_days
    FROM view_rows GROUP BY view_name
), duties(view_name, kpi_pattern) AS (
    VALUES ('sales_margin_monthly', 'net_sales|gross_profit|(discount|return)_value'),
           ('sales_margin_drivers', 'net_sales|gross_profit|(discount|return)_value'),
           ('executive_category', 'net_sales|gross_profit|inventory_value|stockout'),
           ('inventory_by_category', 'inventory|stock'), ('inventory_by_warehouse', 'inventory|coverage')
)
SELECT view_name, kpi_id, coalesce(figure, 0) AS actual, coalesce(numeric_value, 0) AS expected,
       view_name IN (SELECT view_name FROM sums) AND abs(actual - expected) <= 0.02 AS passed
FROM duties JOIN kpi_reference ON regexp_matches(kpi_id, kpi_pattern)
LEFT JOIN (FROM sums UNPIVOT (figure FOR kpi_id IN (COLUMNS(* EXCLUDE (view_name))))) USING (view_name, kpi_id)
