-- uses: market_baskets
WITH marked AS (
    SELECT if(country = 'United Kingdom', country, 'International') AS market, revenue FROM market_baskets
), clipped AS (
    SELECT market, quantile_cont(revenue, 0.99) OVER (PARTITION BY market) AS p99, least(revenue, p99) AS value
    FROM marked
)
SELECT market, count(*) AS baskets, p99, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       median(value) AS median_value, quantile_cont(value, 0.75) AS q3, avg(value) AS mean_value
FROM clipped
GROUP BY ALL
