-- uses: stg_purchase_receipt_line, stg_warehouse_transfer_line, stg_sales_document_line
WITH movements(turn, source_entity_id, entry_type, document_type, document_no, document_line_no, posting_date,
               product_id, warehouse_id, quantity, costed, own_cost, sales, discount) AS (
    SELECT 1, purchase_receipt_line_id, 'purchase_receipt', 'purchase_receipt', receipt_no, line_no, posting_date,
           product_id, warehouse_id, quantity, quantity, unit_cost, 0, 0
    FROM stg_purchase_receipt_line
    UNION
    SELECT 2, line_id, 'sale', 'sales_invoice', document_no, line_no, posting_date, product_id,
           warehouse_id, -quantity_signed, quantity_signed, NULL, net_sales_signed, discount_signed
    FROM stg_sales_document_line WHERE document_type = 'invoice'
    UNION
    SELECT 3, sales_credit_memo_line_id, 'sales_return', 'sales_credit_memo', credit_memo_no, line_no, posting_date,
           product_id, warehouse_id, if(disposition = 'restock', return_quantity, 0), -return_quantity, NULL,
           -net_credit_amount, -discount_amount
    FROM sales_credit_memo_line
    UNION
    SELECT 4, transfer_line_id, unnest(['transfer_out', 'transfer_in']), 'warehouse_transfer', transfer_no, line_no,
           posting_date, product_id, unnest([from_warehouse_id, to_warehouse_id]), unnest([-quantity, quantity]),
           unnest([-quantity, quantity]), NULL, 0, 0
    FROM stg_warehouse_transfer_line
)
SELECT movements.*, round(costed::DECIMAL(38, 4) * coalesce(own_cost, standard_unit_cost), 2) AS cost
FROM movements JOIN erp_product USING (product_id) WHERE warehouse_id IS NOT NULL
