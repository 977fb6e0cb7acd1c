-- uses: inventory_risk_detail
WITH chosen AS (
    FROM (
        SELECT 'sales' AS part, posting_date AS day, * FROM labelled_sales
        UNION ALL BY NAME SELECT 'orders' AS part, order_date AS day, * FROM labelled_orders
        UNION ALL BY NAME SELECT 'stock' AS part, * FROM inventory_risk_detail
    )
    WHERE warehouse_name IN ('Harbour Depot', 'Uplands Depot') AND category_name != 'Accessories'
      AND (part = 'stock' OR customer_group IN ('Strategic', 'Trade'))
), elsewhen AS (
    SELECT sum(net) FILTER (day BETWEEN '2024-01-01' AND '2024-06-30') AS year_ago,
           coalesce(sum(cost) FILTER ((SELECT day FROM snapshot_day) - day BETWEEN 0 AND 364), 0) AS year_cost
    FROM chosen
), figures AS (
    SELECT coalesce(sum(net), 0) AS net_sales, coalesce(sum(net - cost), 0) AS gross_profit,
           (coalesce(sum(net), 0) - (SELECT year_ago FROM elsewhen)) / (SELECT nullif(abs(year_ago), 0) FROM elsewhen)
               AS sales_growth_pct,
           sum(net - cost) / nullif(sum(net), 0) AS gross_margin_pct, count(DISTINCT sales_order_id) AS order_count,
           sum(net_line_amount) / count(DISTINCT sales_order_id) AS average_order_value,
           count(DISTINCT customer_id) FILTER (net != 0) AS active_customers, coalesce(sum(units), 0) AS units_sold,
           coalesce(sum(discount), 0) AS discount_value, sum(discount) / nullif(sum(gross), 0) AS discount_rate_pct,
           coalesce(sum(credited), 0) AS return_value, sum(credited) / nullif(sum(billed), 0) AS return_rate_pct,
           coalesce(sum(inventory_value), 0) AS inventory_value,
           (SELECT year_cost FROM elsewhen) / nullif(sum(inventory_value), 0) AS inventory_turnover,
           sum(on_hand_quantity) / nullif(sum(average_daily_units_90d), 0) AS stock_coverage_days,
           coalesce(sum(inventory_value) FILTER (slow_moving_flag), 0) AS slow_moving_inventory_value,
           coalesce(sum(excess_inventory_value), 0) AS excess_inventory_value,
           count(DISTINCT product_id) FILTER (stockout_risk_flag) AS stockout_risk_sku_count
    FROM chosen WHERE part = 'stock' OR day BETWEEN '2025-01-01' AND '2025-06-30'
)
FROM (SELECT COLUMNS(*)::DOUBLE FROM figures) UNPIVOT INCLUDE NULLS (numeric_value FOR kpi_id IN (COLUMNS(*)))
