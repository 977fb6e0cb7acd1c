-- uses: stg_product
SELECT row_number() OVER (ORDER BY product_id) AS product_key, * FROM stg_product
