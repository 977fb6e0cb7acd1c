SELECT row_number() OVER (ORDER BY master_id) AS salesperson_key, master_id AS salesperson_id,
       master_code AS salesperson_code, master_name AS display_name, region_code AS sales_region, active_flag
FROM master_record WHERE entity = 'salesperson'
