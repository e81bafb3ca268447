-- uses: feed_sales
SELECT invoice_date::DATE AS sale_date, country, sum(line_revenue) AS revenue, count(*) AS line_count
FROM feed_sales
WHERE on_time AND country IS NOT NULL
GROUP BY ALL
