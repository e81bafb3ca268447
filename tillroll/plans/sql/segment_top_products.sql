-- uses: clean_sales, segmented_customers
WITH cells AS (
    SELECT segment, stock_code, sum(line_revenue) AS revenue, count(DISTINCT customer_id) AS buyers
    FROM clean_sales JOIN segmented_customers USING (customer_id)
    GROUP BY ALL
)
SELECT segment,
       row_number() OVER (PARTITION BY segment ORDER BY round(revenue, 4) DESC, stock_code)::INT AS revenue_rank,
       stock_code, revenue, buyers,
       100 * revenue / sum(revenue) OVER (PARTITION BY segment) AS share_pct,
       share_pct / (100 * sum(revenue) OVER (PARTITION BY stock_code) / sum(revenue) OVER ()) AS lift
FROM cells
QUALIFY revenue_rank <= 15
