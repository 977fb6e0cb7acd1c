-- uses: default_period
WITH months AS (
    SELECT date_trunc('month', posting_date) AS m, sum(net) AS net, sum(net - cost) AS profit FROM labelled_sales
    GROUP BY m
), axis AS (
    SELECT first_day_after - to_months(unnest(range(1, 13))::INTEGER) AS m FROM default_period
    WHERE first_day_after IS NOT NULL
)
SELECT strftime(axis.m, '%Y-%m') AS year_month, coalesce(this.net, 0) AS net_sales,
       coalesce(this.profit, 0) AS gross_profit,
       (coalesce(this.net, 0) - earlier.net) / nullif(abs(earlier.net), 0) AS sales_growth
FROM axis LEFT JOIN months this ON this.m = axis.m LEFT JOIN months earlier ON earlier.m + INTERVAL 1 YEAR = axis.m
