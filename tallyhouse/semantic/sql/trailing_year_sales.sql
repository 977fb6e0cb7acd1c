-- uses: labelled_sales, snapshot_day
SELECT * FROM labelled_sales WHERE (SELECT day FROM snapshot_day) - posting_date BETWEEN 0 AND 364
