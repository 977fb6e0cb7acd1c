-- uses: period_sales, labelled_orders
-- Every measure of the default period at every grain that a visual shows; grain lists the grouped attributes.
WITH events AS (
    SELECT *, true AS in_period FROM period_sales
    UNION ALL BY NAME
    SELECT *, true AS in_period FROM labelled_orders
    WHERE datediff('month', order_date, (FROM default_period)) BETWEEN 1 AND 12
    UNION ALL BY NAME
    SELECT COLUMNS('_name$'), customer_group, net AS year_ago FROM labelled_sales
    WHERE datediff('month', posting_date, (FROM default_period)) BETWEEN 13 AND 24
)
SELECT concat_ws(' ', ['salesperson'][grouping(salesperson_name) + 1], ['customer_group'][grouping(customer_group) + 1],
                 ['category'][grouping(category_name) + 1], ['customer'][grouping(customer_name) + 1],
                 ['product'][grouping(product_name) + 1], ['warehouse'][grouping(warehouse_name) + 1]) AS grain,
       6 - bit_count(
           grouping(salesperson_name, customer_group, category_name, customer_name, product_name, warehouse_name)
       ) AS level,
       salesperson_name, customer_group, category_name, customer_name, product_name, warehouse_name,
       count(net) > 0 AS has_sales, count(in_period) > 0 AS has_rows,
       coalesce(sum(net), 0) AS net_sales, coalesce(sum(units), 0) AS units_sold,
       (coalesce(sum(net), 0) - sum(year_ago)) / nullif(abs(sum(year_ago)), 0) AS sales_growth,
       coalesce(sum(net - cost), 0) AS gross_profit, sum(net - cost) / nullif(sum(net), 0) AS gross_margin,
       coalesce(sum(discount), 0) AS discount_value, sum(discount) / nullif(sum(gross), 0) AS discount_rate,
       coalesce(sum(credited), 0) AS return_value, sum(credited) / nullif(sum(billed), 0) AS return_rate,
       count(DISTINCT sales_order_id) AS order_count,
       sum(net_line_amount) / count(DISTINCT sales_order_id) AS average_order_value,
       count(DISTINCT customer_id) FILTER (net != 0) AS active_customers
FROM events
GROUP BY GROUPING SETS (
    ROLLUP (salesperson_name, customer_group, customer_name), (customer_group), (customer_group, customer_name),
    (category_name), (category_name, product_name), (category_name, customer_name), (warehouse_name),
    (customer_name), (product_name), (customer_name, product_name)
)
