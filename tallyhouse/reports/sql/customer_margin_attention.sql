-- uses: sales_margin_exceptions
SELECT row_number() OVER (ORDER BY -net_sales, entity_label, entity_key) AS rank, entity_key AS customer_id,
       entity_label AS customer_name, net_sales, gross_profit, COLUMNS('_pct$')
FROM sales_margin_exceptions WHERE entity_type = 'customer' QUALIFY rank <= 12
