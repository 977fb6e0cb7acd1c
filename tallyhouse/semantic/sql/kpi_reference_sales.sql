-- uses: margin_totals, labelled_orders
WITH aged AS (
    SELECT net, (posting_date <= max(posting_date) OVER () - INTERVAL 1 YEAR)::INTEGER
              + (posting_date <= max(posting_date) OVER () - INTERVAL 2 YEAR)::INTEGER AS age
    FROM labelled_sales
), figures AS (
    SELECT * EXCLUDE (entity_type, entity_key, entity_label, entity_group, month_start),
           (SELECT 100 * sum(net * [1, -1, 0][age + 1]) / nullif(abs(sum(net) FILTER (age = 1)), 0)
               FROM aged) AS sales_growth_pct,
           (SELECT count(DISTINCT customer_id) FROM labelled_sales) AS active_customers,
           (SELECT count(DISTINCT sales_order_id) FROM labelled_orders) AS order_count,
           (SELECT sum(net_line_amount) / count(DISTINCT sales_order_id) FROM labelled_orders) AS average_order_value
    FROM margin_totals WHERE entity_type = 'all'
)
SELECT *, CASE WHEN kpi_id LIKE '%order%' THEN 'all_loaded_orders'
               WHEN kpi_id LIKE '%growth%' THEN 'latest_12_months_vs_previous_12_months'
               ELSE 'all_loaded_sales' END AS reference_scope
FROM (SELECT COLUMNS(*)::DOUBLE FROM figures) UNPIVOT INCLUDE NULLS (numeric_value FOR kpi_id IN (COLUMNS(*)))
