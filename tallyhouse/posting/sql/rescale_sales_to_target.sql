-- The factor is kept as the fraction p / q of whole numbers, so that rounding is exact.
WITH lines AS (
    SELECT 'invoice' AS document_type, sales_invoice_id AS document_id, net_line_amount AS net,
           discount_amount AS discount
    FROM (SELECT DISTINCT * FROM sales_invoice_line)
    UNION ALL
    SELECT 'credit_memo', sales_credit_memo_id, net_credit_amount, discount_amount
    FROM (SELECT DISTINCT * FROM sales_credit_memo_line)
), fraction AS (
    SELECT 5000000::HUGEINT * greatest(48 * (max(order_date) - min(order_date)), 1461) * count(*) AS p,
           12 * 1461 * 8 * (SELECT 10000 * sum(if(document_type = 'invoice', net, -net)) FROM lines)::HUGEINT AS q
    FROM sales_order_header
), totals AS (
    SELECT document_type, document_id,
           sum(sign(net) * (((abs(net) * 10000)::HUGEINT * p + 50 * q) // (100 * q)))::DECIMAL(28, 0) * 0.01 AS net,
           sum(sign(discount) * (((abs(discount) * 10000)::HUGEINT * p + 50 * q) // (100 * q)))::DECIMAL(28, 0) * 0.01
               AS discount
    FROM (SELECT *, (SELECT p FROM fraction) AS p, (SELECT q FROM fraction) AS q FROM lines) GROUP BY ALL
)
SELECT document_type, document_id, net AS total_net_amount, discount AS total_discount_amount,
       if(document_type = 'invoice', round(net * 0.19, 2), NULL) AS total_tax_amount,
       (SELECT p / q FROM fraction) AS factor
FROM (
    SELECT 'invoice' AS document_type, sales_invoice_id AS document_id FROM sales_invoice_header
    UNION SELECT 'credit_memo', sales_credit_memo_id FROM sales_credit_memo_line
)
LEFT JOIN totals USING (document_type, document_id)
