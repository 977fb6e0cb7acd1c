-- uses: stg_sales_order_line, stg_sales_document_line
WITH billed AS (
    SELECT sales_order_line_id, s.* FROM stg_sales_order_line o
    JOIN stg_sales_document_line s ON document_type = 'invoice' AND source_order_no = order_no
        AND source_order_line_no = o.line_no
), outcomes AS (
    FROM billed
    UNION
    SELECT sales_order_line_id, c.* FROM billed b
    JOIN stg_sales_document_line c
      ON c.document_type = 'credit_memo' AND c.source_order_no = b.document_no AND c.source_order_line_no = b.line_no
)
SELECT sales_order_line_id, order_no, o.line_no,
       sum(if(document_type = 'invoice', quantity_signed, 0)) AS billed_quantity,
       sum(if(document_type = 'invoice', net_sales_signed, 0)) AS billed_net,
       sum(if(document_type = 'credit_memo', -quantity_signed, 0)) AS returned_quantity,
       sum(if(document_type = 'credit_memo', -net_sales_signed, 0)) AS credited_net,
       coalesce(sum(net_sales_signed), 0) AS realized_net,
       min(posting_date) FILTER (document_type = 'invoice') AS first_invoice_date,
       billed_quantity != max(invoiced_quantity) AS billing_mismatch
FROM stg_sales_order_line o LEFT JOIN outcomes USING (sales_order_line_id) GROUP BY 1, 2, 3
