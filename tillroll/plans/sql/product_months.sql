-- Every month from a product's first sale to the last of all sales; sold is null and revenue 0 in the gaps.
-- uses: clean_sales
WITH monthly AS (
    SELECT stock_code, date_trunc('month', invoice_date)::DATE AS month_start, sum(line_revenue) AS sold
    FROM clean_sales
    GROUP BY ALL
), calendar AS (
    SELECT stock_code, last_sold,
           unnest(generate_series(first_sold, last_of_all, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT stock_code, min(month_start) AS first_sold, max(month_start) AS last_sold,
                 max(max(month_start)) OVER () AS last_of_all
          FROM monthly GROUP BY stock_code)
)
SELECT *, coalesce(sold, 0) AS revenue,
       lag(coalesce(sold, 0), 12) OVER (PARTITION BY stock_code ORDER BY month_start) AS year_ago,
       row_number() OVER (PARTITION BY stock_code ORDER BY month_start) AS place,
       count(*) OVER (PARTITION BY stock_code) AS length
FROM calendar LEFT JOIN monthly USING (stock_code, month_start)
