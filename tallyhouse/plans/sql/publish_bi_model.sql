-- uses: build_star_schema, inventory_position
SELECT table_name, 'all' AS year_month, row_count, amount_total FROM build_star_schema WHERE table_name LIKE 'dim%'
UNION ALL SELECT 'inventory_position', 'all', count(), coalesce(sum(positive_inventory_value), 0)
    FROM inventory_position
UNION ALL SELECT 'fact_sales', strftime(posting_date, '%Y-%m'), count(), sum(net) FROM labelled_sales GROUP BY ALL
UNION ALL SELECT 'fact_sales_order', strftime(order_date, '%Y-%m'), count(), sum(net_line_amount) FROM labelled_orders
    GROUP BY ALL
