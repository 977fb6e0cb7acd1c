-- uses: margin_totals, labelled_orders
SELECT month_start, strftime(month_start, '%Y-%m') AS year_month,
       * EXCLUDE (entity_type, entity_key, entity_label, entity_group, month_start),
       (SELECT count(DISTINCT customer_id) FROM labelled_sales
        WHERE net != 0 AND last_day(posting_date) = last_day(month_start)) AS active_customers,
       (SELECT count(DISTINCT sales_order_id) FROM labelled_orders
        WHERE last_day(order_date) = last_day(month_start)) AS order_count,
       (SELECT sum(net_line_amount) / count(DISTINCT sales_order_id) FROM labelled_orders
        WHERE last_day(order_date) = last_day(month_start)) AS average_order_value
FROM margin_totals WHERE entity_type = 'month'
