-- uses: default_period
FROM labelled_sales WHERE datediff('month', posting_date, (FROM default_period)) BETWEEN 1 AND 12
