-- uses: product_months
WITH marked AS (
    SELECT *, place > length - least(3, length - 12) AS held_out FROM product_months WHERE length >= 13
), drifts AS (
    SELECT stock_code, coalesce(avg(revenue - year_ago), 0) AS drift FROM marked WHERE NOT held_out GROUP BY ALL
), errors AS (
    SELECT stock_code, revenue, abs(revenue - year_ago - drift) AS miss, if(miss < 1e-6, 0, miss) AS error
    FROM marked JOIN drifts USING (stock_code)
    WHERE held_out
)
SELECT stock_code, count(*)::INT AS test_months, sqrt(avg(error * error)) AS rmse, avg(error) AS mae,
       100 * avg(error / (revenue + 1e-9)) AS mape
FROM errors
GROUP BY ALL
