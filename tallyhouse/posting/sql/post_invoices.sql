WITH priced AS (
    SELECT *, (shipped_quantity - invoiced_quantity)::DECIMAL(38, 4) AS quantity,
           round(quantity * unit_price, 2) AS gross, round(gross * line_discount_pct * 0.01, 2) AS discount
    FROM sales_order_line JOIN sales_order_header USING (sales_order_id) WHERE shipped_quantity > invoiced_quantity
)
SELECT dense_rank() OVER (ORDER BY order_date, order_no, sales_order_id) AS invoice_seq, order_no AS source_order_no,
       line_no, customer_id, product_id, quantity, unit_price, gross AS gross_line_amount, discount AS discount_amount,
       gross - discount AS net_line_amount,
       sum(gross - discount) OVER (PARTITION BY sales_order_id) AS total_net_amount,
       round(0.19 * total_net_amount, 2) AS total_tax_amount
FROM priced
