SELECT window_start, salesperson_id, count(DISTINCT sales_order_id) AS order_count,
       sum(net_line_amount) AS ordered_net_value,
       ordered_net_value / order_count AS average_order_value
FROM (SELECT *, created_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM sales_order_header)
JOIN sales_order_line USING (sales_order_id) GROUP BY window_start, salesperson_id
