-- uses: monthly_revenue, return_lines
SELECT month_start, revenue, return_value, 100 * return_value / revenue AS return_rate_pct
FROM monthly_revenue
JOIN (SELECT date_trunc('month', invoice_date)::DATE AS month_start, coalesce(sum(return_value), 0) AS return_value
      FROM return_lines GROUP BY ALL) USING (month_start)
