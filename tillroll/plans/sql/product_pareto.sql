-- uses: clean_sales
WITH ranked AS (
    SELECT description, row_number() OVER best AS revenue_rank, revenue,
           100 * sum(revenue) OVER best / (SELECT sum(line_revenue) FROM clean_sales) AS cum_pct
    FROM (SELECT description, sum(line_revenue) AS revenue FROM clean_sales
          WHERE description IS NOT NULL GROUP BY ALL)
    WINDOW best AS (ORDER BY round(revenue, 4) DESC, description)
)
SELECT *, revenue_rank <= 1 + (SELECT count(*) FROM ranked WHERE round(cum_pct, 9) <= 80) AS in_core FROM ranked
