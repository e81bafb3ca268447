-- uses: clean_sales
SELECT row_number() OVER (ORDER BY round(revenue, 4) DESC, country)::INT AS revenue_rank,
       country, revenue, country = 'United Kingdom' AS is_home
FROM (SELECT country, sum(line_revenue) AS revenue FROM clean_sales WHERE country IS NOT NULL GROUP BY ALL)
QUALIFY revenue_rank <= 10
