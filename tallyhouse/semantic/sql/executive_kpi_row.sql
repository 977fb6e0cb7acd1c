-- uses: kpi_reference
SELECT k['net_sales'] AS net_sales, k['sales_growth_pct'] AS sales_growth_pct, k['gross_profit'] AS gross_profit,
       k['gross_margin_pct'] AS gross_margin_pct, k['inventory_value'] AS inventory_value,
       k['stockout_risk_sku_count'] AS stockout_risk_sku_count, k['active_customers'] AS active_customers,
       k['excess_inventory_value'] AS excess_inventory_value,
       k['slow_moving_inventory_value'] AS slow_moving_inventory_value, k['return_rate_pct'] AS return_rate_pct,
       k['discount_rate_pct'] AS discount_rate_pct
FROM (SELECT map_from_entries(list((kpi_id, numeric_value))) AS k FROM kpi_reference)
