-- uses: stock_totals
SELECT * EXCLUDE (grain, warehouse_id, warehouse_code, warehouse_name, warehouse_region) FROM stock_totals
WHERE grain = 1
