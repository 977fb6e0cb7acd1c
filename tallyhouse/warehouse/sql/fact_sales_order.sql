-- uses: labelled_orders
SELECT row_number() OVER (ORDER BY order_date, order_no, line_no, sales_order_line_id) AS sales_order_fact_key,
       strftime(order_date, '%Y%m%d')::INTEGER AS order_date_key,
       strftime(promised_delivery_date, '%Y%m%d')::INTEGER AS promised_delivery_date_key,
       COLUMNS('_key$'), sales_order_id, order_no, sales_order_line_id, line_no, order_status, line_status,
       COLUMNS('_quantity$'), net_line_amount AS net_order_amount
FROM labelled_orders
