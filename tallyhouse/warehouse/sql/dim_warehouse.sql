SELECT row_number() OVER (ORDER BY master_id) AS warehouse_key, master_id AS warehouse_id,
       master_code AS warehouse_code, master_name AS warehouse_name, region_code AS region, active_flag
FROM master_record WHERE entity = 'warehouse'
