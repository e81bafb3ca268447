-- uses: sale_lines
WITH quartiles AS (
    SELECT count(*) AS line_count, quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3
    FROM sale_lines
), limits AS (
    SELECT *, round(q3 + 5 * (q3 - q1), 6) AS fence FROM quartiles
)
SELECT line_count, q1, q3, fence,
       count(unit_price) AS lines_capped,
       coalesce(sum(quantity * (unit_price - fence)), 0) AS revenue_removed
FROM limits LEFT JOIN sale_lines ON unit_price > fence
GROUP BY ALL
