-- uses: category_walks, labelled_sales
SELECT master_id AS category_id, master_name AS category_name, count(DISTINCT start_id) AS subtree_size,
       coalesce(sum(net) FILTER (start_id = master_id), 0) AS own_net_sales, coalesce(sum(net), 0) AS net_sales,
       coalesce(sum(net - cost), 0) AS gross_profit, count(DISTINCT customer_id) FILTER (net != 0) AS active_customers
FROM master_record JOIN category_walks ON reached_id = master_id
LEFT JOIN labelled_sales ON product_category_id = start_id
GROUP BY master_id, master_name
