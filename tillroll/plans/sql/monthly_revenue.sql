-- uses: clean_sales
SELECT *, avg(revenue) OVER (ORDER BY month_start ROWS 2 PRECEDING) AS rolling_mean
FROM (SELECT date_trunc('month', invoice_date)::DATE AS month_start, sum(line_revenue) AS revenue
      FROM clean_sales GROUP BY ALL)
