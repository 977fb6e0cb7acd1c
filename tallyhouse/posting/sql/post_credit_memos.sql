-- uses: loaded_records
WITH matched AS (
    SELECT f, try_cast(f[5] AS DECIMAL(38, 4)) AS returned, customer_id, sales_invoice_line.*
    FROM sales_invoice_line JOIN sales_invoice_header USING (sales_invoice_id)
    JOIN loaded_records ON entity = 'return_request' AND f[2] = invoice_no AND try_cast(f[3] AS INTEGER) = line_no
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY sales_invoice_line_id) = 1
), priced AS (
    SELECT *, round(returned * unit_price, 2) AS gross,
           (gross * discount_amount * 1000000)::HUGEINT AS part,
           (gross_line_amount::DECIMAL(38, 4) * 10000)::HUGEINT AS whole,
           if(whole > 0, sign(part) * ((2 * abs(part) + whole) // (2 * whole)), 0)::DECIMAL(28, 0) * 0.01 AS discount
    FROM matched WHERE returned > 0 AND returned <= quantity
)
SELECT f[1] AS return_request_id, f[2] AS original_invoice_no, line_no AS original_invoice_line_no, customer_id,
       least(f[4]::DATE, (SELECT max(posting_date) FROM sales_invoice_header)) AS posting_date,
       product_id, warehouse_id, returned AS return_quantity, unit_price, discount AS discount_amount,
       gross - discount AS net_credit_amount, f[6] AS reason_code, f[7] AS disposition
FROM priced
