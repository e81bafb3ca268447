-- uses: product_months
WITH changes AS (
    SELECT stock_code, avg(revenue - year_ago) AS drift, 1.96 * stddev_samp(revenue - year_ago) AS margin
    FROM product_months
    GROUP BY ALL
), unrounded AS (
    SELECT stock_code, (month_start + INTERVAL 12 MONTH)::DATE AS month_start, revenue + drift AS forecast,
           revenue + drift - margin AS lower_bound, revenue + drift + margin AS upper_bound
    FROM product_months JOIN changes USING (stock_code)
    WHERE length >= 14 AND place + 12 BETWEEN length + 1 AND length + 3
)
SELECT stock_code, month_start, if(abs(forecast) < 1e-6, 0, forecast) AS forecast,
       if(abs(lower_bound) < 1e-6, 0, lower_bound) AS lower_bound,
       if(abs(upper_bound) < 1e-6, 0, upper_bound) AS upper_bound
FROM unrounded
