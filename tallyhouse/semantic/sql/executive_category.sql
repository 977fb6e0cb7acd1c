-- uses: margin_totals, inventory_by_category
SELECT category_code, least(entity_label, category_name) AS category_name,
       coalesce(net_sales, 0) AS net_sales, coalesce(gross_profit, 0) AS gross_profit,
       gross_margin_pct, discount_rate_pct, return_rate_pct, coalesce(inventory_value, 0) AS inventory_value,
       coalesce(slow_moving_inventory_value, 0) AS slow_moving_inventory_value,
       coalesce(excess_inventory_value, 0) AS excess_inventory_value,
       coalesce(stockout_risk_sku_count, 0) AS stockout_risk_sku_count,
       excess_inventory_value / nullif(inventory_value, 0) AS excess_inventory_share
FROM (SELECT *, entity_key AS category_code FROM margin_totals WHERE entity_type = 'category')
FULL JOIN inventory_by_category USING (category_code)
