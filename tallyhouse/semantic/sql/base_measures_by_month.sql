-- uses: trailing_year_sales, labelled_orders
WITH events AS (
    SELECT date_trunc('month', posting_date) AS m, warehouse_id, gross, net, cost, billed, credited FROM labelled_sales
    UNION ALL BY NAME
    SELECT date_trunc('month', order_date) AS m, warehouse_id, net_line_amount AS ordered FROM labelled_orders
), months AS (
    SELECT m, warehouse_id, sum(COLUMNS(* EXCLUDE (m, warehouse_id))) FROM events GROUP BY m, warehouse_id
)
SELECT strftime(m, '%Y-%m') AS year_month, warehouse_id, coalesce(gross, 0) AS gross_sales,
       coalesce(net, 0) AS net_sales, coalesce(cost, 0) AS cogs, coalesce(ordered, 0) AS ordered_net_value,
       coalesce(billed, 0) AS invoice_sales, coalesce(-credited, 0) AS credit_memo_sales,
       (SELECT net FROM months p WHERE p.warehouse_id = t.warehouse_id AND p.m + INTERVAL 1 YEAR = t.m) AS net_sales_py,
       (SELECT coalesce(sum(y.cost), 0) FROM trailing_year_sales y WHERE y.warehouse_id = t.warehouse_id) AS cogs_ttm
FROM months t
