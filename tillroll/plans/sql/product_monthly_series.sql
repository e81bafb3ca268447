-- uses: product_months
SELECT stock_code, month_start, sold AS revenue,
       CASE WHEN n > 12 THEN if(place > n - least(3, n - 12), 'test', 'train') END AS data_split
FROM (SELECT *, count(*) OVER (PARTITION BY stock_code) AS n FROM product_months WHERE month_start <= last_sold)
