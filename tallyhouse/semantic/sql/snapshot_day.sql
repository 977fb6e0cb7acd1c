-- uses: fact_inventory_snapshot
SELECT strptime(max(date_key)::VARCHAR, '%Y%m%d')::DATE AS day FROM fact_inventory_snapshot
