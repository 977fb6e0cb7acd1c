-- uses: labelled_sales
WITH spans AS (
    SELECT DISTINCT warehouse_id, min(posting_date) OVER () AS opens, max(posting_date) OVER () AS closes
    FROM labelled_sales
), days AS (
    SELECT d::DATE AS full_date, warehouse_id AS w, (d - INTERVAL 1 YEAR)::DATE AS prior_date
    FROM (SELECT warehouse_id, unnest(generate_series(opens, closes, INTERVAL 1 DAY)) AS d FROM spans)
), compared AS (
    SELECT full_date, w AS warehouse_id,
           (SELECT coalesce(sum(net), 0) FROM labelled_sales s
            WHERE s.warehouse_id = w AND posting_date = full_date) AS net_sales,
           prior_date,
           (SELECT sum(net) FROM labelled_sales s
            WHERE s.warehouse_id = w AND posting_date = prior_date) AS net_sales_py
    FROM days
)
SELECT *, (net_sales - net_sales_py) / nullif(abs(net_sales_py), 0) AS sales_growth FROM compared
