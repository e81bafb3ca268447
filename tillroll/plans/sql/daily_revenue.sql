-- uses: clean_sales
SELECT invoice_date::DATE AS sale_date, sum(line_revenue) AS revenue FROM clean_sales GROUP BY ALL
