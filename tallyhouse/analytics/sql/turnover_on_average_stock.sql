-- uses: trailing_year_sales
WITH moved AS (
    SELECT product_id, warehouse_id, standard_unit_cost, (SELECT day FROM snapshot_day) - posting_date AS age, quantity
    FROM (SELECT DISTINCT * FROM inventory_ledger_entry)
    JOIN dim_product USING (product_id) JOIN dim_warehouse USING (warehouse_id) WHERE age >= 0
), closings AS (
    SELECT product_id, warehouse_id, standard_unit_cost, days_ago, greatest(sum(quantity), 0) AS stock
    FROM (SELECT *, unnest(range(least(age + 1, 365))) AS days_ago FROM moved) GROUP BY ALL
)
SELECT product_id, warehouse_id, average_quantity, average_quantity * standard_unit_cost AS average_inventory_value,
       coalesce(cost, 0) AS trailing_365d_cogs,
       trailing_365d_cogs / nullif(average_inventory_value, 0) AS average_stock_turnover
FROM (SELECT product_id, warehouse_id, standard_unit_cost, sum(stock) / 365 AS average_quantity FROM closings GROUP BY ALL)
LEFT JOIN (SELECT product_id, warehouse_id, sum(cost) AS cost FROM trailing_year_sales GROUP BY ALL)
    USING (product_id, warehouse_id)
