-- uses: dim_date, fact_sales, fact_sales_order, fact_inventory_movement, fact_inventory_snapshot
WITH checks(table_name, measure, found, wanted) AS (
    SELECT 'dim_date', 'rows', count(), max(full_date) - min(full_date) + 1 FROM dim_date
    UNION ALL SELECT 'dim_customer', 'rows', count(), (SELECT count() FROM erp_customer) FROM dim_customer
    UNION ALL SELECT 'dim_product', 'rows', count(), (SELECT count() FROM erp_product) FROM dim_product
    UNION ALL SELECT 'dim_warehouse', 'rows', count(), (SELECT count() FROM master_record WHERE entity = 'warehouse')
              FROM dim_warehouse
    UNION ALL SELECT 'dim_salesperson', 'rows', count(),
                     (SELECT count() FROM master_record WHERE entity = 'salesperson') FROM dim_salesperson
    UNION ALL SELECT 'fact_sales', 'rows', count(), (SELECT count() FROM stg_sales_document_line) FROM fact_sales
    UNION ALL SELECT 'fact_sales', 'net_sales', sum(net_sales_signed),
                     (SELECT sum(net_sales_signed) FROM stg_sales_document_line) FROM fact_sales
    UNION ALL SELECT 'fact_sales', 'cogs', sum(cogs_signed),
                     (SELECT sum(cost_amount_actual) FROM (SELECT DISTINCT * FROM value_entry)
                      WHERE document_type IN ('sales_invoice', 'sales_credit_memo')) FROM fact_sales
    UNION ALL SELECT 'fact_sales', 'credit_signs', count(), 0 FROM fact_sales
              WHERE source_document_type = 'credit_memo'
                  AND NOT (quantity_signed < 0 AND net_sales_signed < 0 AND cogs_signed < 0)
    UNION ALL SELECT 'fact_sales', 'unresolved_keys', count(), 0 FROM fact_sales ANTI JOIN dim_date USING (date_key)
    UNION ALL SELECT 'fact_sales_order', 'rows', count(), (SELECT count() FROM stg_sales_order_line)
              FROM fact_sales_order
    UNION ALL SELECT 'fact_sales_order', 'outstanding_quantity', sum(outstanding_quantity),
                     (SELECT sum(outstanding_quantity) FROM stg_sales_order_line) FROM fact_sales_order
    UNION ALL SELECT 'fact_inventory_movement', 'rows', count(), (SELECT count() FROM stg_inventory_movement)
              FROM fact_inventory_movement
    UNION ALL SELECT 'fact_inventory_movement', 'quantity', sum(quantity_signed),
                     (SELECT sum(quantity_signed) FROM stg_inventory_movement) FROM fact_inventory_movement
    UNION ALL SELECT 'fact_inventory_snapshot', 'rows', count(), (SELECT count() FROM inventory_balance)
              FROM fact_inventory_snapshot
    UNION ALL SELECT 'fact_inventory_snapshot', 'on_hand_quantity', sum(on_hand_quantity),
                     (SELECT sum(on_hand_quantity) FROM inventory_balance) FROM fact_inventory_snapshot
    UNION ALL SELECT 'fact_inventory_snapshot', 'value_formula', count(), 0 FROM fact_inventory_snapshot
              WHERE abs(on_hand_quantity::DECIMAL(38, 4) * unit_cost_at_snapshot - inventory_value_standard_cost)
                  > 0.0001
)
SELECT table_name, measure, coalesce(found, 0) AS actual, coalesce(wanted, 0) AS expected,
       actual = expected OR measure IN ('net_sales', 'cogs') AND abs(actual - expected) <= 0.02 AS passed
FROM checks
