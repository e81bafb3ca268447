-- uses: clean_sales, return_lines
WITH movements(stock_code, sold, earned, returned, refunded) AS (
    SELECT stock_code, quantity, line_revenue, 0, 0 FROM clean_sales
    UNION ALL SELECT stock_code, 0, 0, abs(quantity), coalesce(return_value, 0) FROM return_lines
)
SELECT stock_code, sum(sold)::BIGINT AS units_sold, sum(earned) AS revenue,
       sum(returned)::BIGINT AS units_returned, sum(refunded) AS return_value,
       100 * sum(refunded) / nullif(sum(earned), 0) AS return_rate_pct
FROM movements
GROUP BY ALL
