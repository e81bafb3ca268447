-- uses: clean_sales
SELECT invoice_no, country, sum(line_revenue) AS revenue FROM clean_sales WHERE country IS NOT NULL GROUP BY ALL
