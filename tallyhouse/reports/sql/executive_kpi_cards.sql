-- uses: period_totals, kpi_reference_inventory
SELECT unnest(['net_sales', 'sales_growth_pct', 'gross_profit', 'gross_margin_pct']) AS kpi_id,
       unnest([net_sales::DOUBLE, sales_growth, gross_profit::DOUBLE, gross_margin]) AS numeric_value
FROM period_totals WHERE level = 0
UNION ALL
SELECT kpi_id, numeric_value FROM kpi_reference_inventory WHERE kpi_id IN ('inventory_value', 'stockout_risk_sku_count')
