-- uses: labelled_orders
SELECT date_role, strftime(day, '%Y-%m') AS year_month, count(DISTINCT sales_order_id) AS order_count,
       sum(net_line_amount) AS ordered_net_value, ordered_net_value / order_count AS average_order_value,
       sum(outstanding_quantity) AS outstanding_quantity
FROM (
    SELECT *, unnest(['order', 'promised']) AS date_role, unnest([order_date, promised_delivery_date]) AS day
    FROM labelled_orders
)
GROUP BY date_role, year_month
