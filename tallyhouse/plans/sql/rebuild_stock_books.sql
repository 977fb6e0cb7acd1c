-- uses: document_movements
WITH openings AS (
    SELECT product_id, warehouse_id, standard_unit_cost, sum(quantity) AS opened
    FROM (SELECT DISTINCT * FROM inventory_ledger_entry) JOIN erp_product USING (product_id)
    WHERE document_type = 'opening_balance' GROUP BY ALL HAVING opened > 0
), entries AS (
    SELECT row_number() OVER (ORDER BY product_id, warehouse_id) AS entry_no, product_id, warehouse_id,
           (SELECT min(posting_date) FROM inventory_ledger_entry) AS posting_date, 'positive_adjustment' AS entry_type,
           opened AS quantity, 'opening_balance' AS document_type, 'OPENING' AS document_no, 0 AS document_line_no,
           product_id || ':' || warehouse_id AS source_entity_id, round(opened * standard_unit_cost, 2) AS cost
    FROM openings
    UNION ALL BY NAME
    SELECT (SELECT count() FROM openings) + row_number() OVER (ORDER BY turn, source_entity_id, entry_type DESC)
               AS entry_no, *
    FROM document_movements
)
SELECT entry_no, entry_no AS value_entry_no, product_id, warehouse_id, posting_date, entry_type, quantity,
       greatest(quantity, 0) AS remaining_quantity, document_type, document_no, document_line_no, source_entity_id,
       if(turn = 4, 'PAIR-' || source_entity_id, NULL) AS transfer_pair_id, cost AS cost_amount_actual,
       round(coalesce(sales, 0), 2) AS sales_amount_actual, round(coalesce(discount, 0), 2) AS discount_amount
FROM entries
