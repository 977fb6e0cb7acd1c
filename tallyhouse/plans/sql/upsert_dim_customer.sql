-- uses: loaded_records, dim_customer
WITH merged AS (
    FROM dim_customer ANTI JOIN loaded_records ON entity = 'customer' AND record_key = customer_id
    UNION ALL
    SELECT coalesce(customer_key,
                    (SELECT count() FROM dim_customer) + row_number() OVER (PARTITION BY customer_key ORDER BY f[1])),
           f[1], f[2], f[3], f[4], f[5], f[6], f[8], f[9]::BOOLEAN, f[10]::DATE
    FROM loaded_records LEFT JOIN dim_customer ON record_key = customer_id WHERE entity = 'customer'
)
SELECT *, 'unchanged' AS change_type FROM (FROM merged INTERSECT FROM dim_customer)
UNION ALL
SELECT *, if(customer_id IN (SELECT customer_id FROM dim_customer), 'updated', 'inserted')
FROM (FROM merged EXCEPT FROM dim_customer)
