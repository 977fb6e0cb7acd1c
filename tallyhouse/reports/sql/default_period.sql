-- uses: labelled_sales
SELECT date_trunc('month', max(posting_date) + 1)::DATE AS first_day_after FROM labelled_sales
