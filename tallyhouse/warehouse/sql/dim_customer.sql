SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, * EXCLUDE (salesperson_id) FROM erp_customer
