-- uses: period_sales, inventory_by_category
WITH categories AS (
    SELECT category_code, min(category_name) AS category_name, coalesce(sum(net), 0) AS net_sales,
           coalesce(sum(net - cost), 0) AS gross_profit, 100 * sum(net - cost) / nullif(sum(net), 0) AS gross_margin_pct,
           coalesce(max(inventory_value), 0) AS inventory_value,
           coalesce(max(slow_moving_inventory_value), 0) AS slow_moving_inventory_value,
           coalesce(max(excess_inventory_value), 0) AS excess_inventory_value,
           coalesce(max(stockout_risk_sku_count), 0) AS stockout_risk_sku_count
    FROM (FROM period_sales UNION ALL BY NAME FROM inventory_by_category) GROUP BY category_code
), flagged AS (
    SELECT *,
           (round(100 * sum(gross_profit) OVER () / nullif(sum(net_sales) OVER (), 0) - gross_margin_pct, 11) > 5)
               IS TRUE AS low_margin_flag,
           inventory_value > 0 AND 4 * excess_inventory_value >= inventory_value AS excess_inventory_flag,
           stockout_risk_sku_count > 0 AS availability_risk_flag,
           50 * net_sales >= abs(sum(net_sales) OVER ()) OR 50 * inventory_value >= abs(sum(inventory_value) OVER ())
               AS material_flag
    FROM categories
)
SELECT *, low_margin_flag::INTEGER + excess_inventory_flag::INTEGER + availability_risk_flag::INTEGER
           AS attention_signal_count
FROM flagged WHERE material_flag AND attention_signal_count > 0
