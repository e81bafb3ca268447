-- The weekly decomposition and residual quartiles of every country's and every stock code's daily revenue.
-- uses: clean_sales
WITH daily AS (
    SELECT kind, series, invoice_date::DATE AS sale_date, sum(line_revenue) AS sold, count(*) AS lines
    FROM (UNPIVOT clean_sales ON country, stock_code INTO NAME kind VALUE series)
    GROUP BY ALL
), calendar AS (
    SELECT kind, series, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM daily
    GROUP BY kind, series
), trended AS (
    SELECT kind, series, sale_date, isodow(sale_date) AS weekday_no,
           coalesce(sold, 0) AS revenue, coalesce(lines, 0) AS line_count,
           CASE WHEN count(*) OVER week = 7 THEN avg(coalesce(sold, 0)) OVER week END AS trend
    FROM calendar LEFT JOIN daily USING (kind, series, sale_date)
    WINDOW week AS (PARTITION BY kind, series ORDER BY sale_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
), pattern AS (
    SELECT kind, series, weekday_no,
           median(revenue - trend) - avg(median(revenue - trend)) OVER (PARTITION BY kind, series) AS usual
    FROM trended
    GROUP BY kind, series, weekday_no
), parts AS (
    SELECT * EXCLUDE (usual), if(abs(usual) < 1e-6, 0, usual) AS seasonal,
           if(abs(revenue - trend - usual) < 1e-6, 0, revenue - trend - usual) AS residual
    FROM trended JOIN pattern USING (kind, series, weekday_no)
), quartiles AS (
    SELECT kind, series, quantile_cont(residual, 0.25) AS q1, quantile_cont(residual, 0.75) AS q3
    FROM parts
    GROUP BY ALL
)
SELECT *, q1 - 2.5 * (q3 - q1) AS lowest, q3 + 2.5 * (q3 - q1) AS highest,
       CASE WHEN residual < lowest - 1e-6 OR residual > highest + 1e-6
            THEN if(residual > 0, 'High Spike', 'Low Drop') END AS anomaly_type
FROM parts JOIN quartiles USING (kind, series)
