-- uses: stock_totals
SELECT * EXCLUDE (grain, category_code, category_name, product_count, slow_moving_position_count, excess_position_count)
FROM stock_totals WHERE grain = 2
