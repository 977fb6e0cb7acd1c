-- uses: labelled_sales, labelled_orders, snapshot_day
WITH demand AS (
    SELECT product_key, warehouse_key, max(posting_date) AS last_sold,
           sum(units) FILTER ((SELECT day FROM snapshot_day) - posting_date < 90) AS recent
    FROM labelled_sales
    WHERE document_type = 'invoice' AND units > 0 AND posting_date <= (SELECT day FROM snapshot_day)
    GROUP BY product_key, warehouse_key
), backlog AS (
    SELECT product_key, warehouse_key, sum(greatest(outstanding_quantity, 0)) AS waiting FROM labelled_orders
    GROUP BY ALL
), stock AS (
    SELECT *, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS snapshot_date, coalesce(recent, 0) AS sold,
           coalesce(waiting, 0) AS due, greatest(3 * on_hand_quantity - 2 * coalesce(recent, 0), 0) AS excess_thirds
    FROM fact_inventory_snapshot
    LEFT JOIN demand USING (product_key, warehouse_key) LEFT JOIN backlog USING (product_key, warehouse_key)
), priced AS (
    SELECT *, (excess_thirds * 10000)::HUGEINT * (unit_cost_at_snapshot::DECIMAL(38, 4) * 10000)::HUGEINT
               AS excess_units
    FROM stock
)
SELECT snapshot_date, product_key, warehouse_key, COLUMNS('_quantity$'), unit_cost_at_snapshot,
       if(on_hand_quantity > 0, inventory_value_standard_cost, 0) AS positive_inventory_value,
       sold AS trailing_90d_invoice_units, sold / 90 AS average_daily_units_90d,
       last_sold AS last_positive_sale_date, snapshot_date - last_sold AS days_since_last_positive_sale,
       due AS open_order_quantity, 90 * (on_hand_quantity / nullif(sold, 0)) AS stock_coverage_days,
       (snapshot_date - last_sold < 90) IS NOT TRUE AS slow_moving_flag,
       sold / 1.5 AS target_stock_quantity_60d, excess_thirds / 3 AS excess_quantity_60d,
       (sign(excess_units) * ((abs(excess_units) + 15000) // 30000))::DECIMAL(28, 0) * 0.0001
           AS excess_inventory_value_60d,
       due > 0 AND due > available_quantity AS stockout_risk_flag
FROM priced
