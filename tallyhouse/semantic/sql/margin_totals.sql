-- uses: labelled_sales
-- The margin measures over all history for each customer, product, category and month, and in total.
SELECT CASE WHEN grouping(customer_id) = 0 THEN 'customer' WHEN grouping(product_id) = 0 THEN 'product'
            WHEN grouping(category_code) = 0 THEN 'category' WHEN grouping(month_start) = 0 THEN 'month'
            ELSE 'all' END AS entity_type,
       coalesce(customer_id, product_id, category_code) AS entity_key,
       coalesce(customer_name, product_name, min(category_name)) AS entity_label,
       if(grouping(customer_id) = 0, customer_group, min(category_name)) AS entity_group, month_start,
       coalesce(sum(net), 0) AS net_sales, coalesce(sum(net - cost), 0) AS gross_profit,
       100 * sum(net - cost) / nullif(sum(net), 0) AS gross_margin_pct, coalesce(sum(units), 0) AS units_sold,
       coalesce(sum(discount), 0) AS discount_value,
       (1000000 * sum(discount))::HUGEINT / nullif(10000 * sum(gross), 0)::HUGEINT AS discount_rate_pct,
       coalesce(sum(credited), 0) AS return_value,
       (1000000 * sum(credited))::HUGEINT / nullif(10000 * sum(billed), 0)::HUGEINT AS return_rate_pct
FROM (SELECT *, date_trunc('month', posting_date)::DATE AS month_start FROM labelled_sales)
GROUP BY GROUPING SETS (
    (customer_id, customer_name, customer_group), (product_id, product_name, category_name),
    (category_code), (month_start), ()
)
