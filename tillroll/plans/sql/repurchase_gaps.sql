-- uses: clean_sales
WITH purchases AS (
    SELECT customer_id, min(invoice_date) AS bought_at FROM clean_sales GROUP BY customer_id, invoice_no
), silences AS (
    SELECT next_at IS NOT NULL AS ended,
           date_sub('day', bought_at,
                    coalesce(next_at, (SELECT max(invoice_date) FROM clean_sales) + INTERVAL 1 DAY)) AS length
    FROM (SELECT *, lead(bought_at) OVER (PARTITION BY customer_id ORDER BY bought_at) AS next_at FROM purchases)
), outcomes AS (
    SELECT threshold_days,
           (SELECT count(*) FROM silences WHERE ended) AS all_gaps,
           (SELECT count(*) FROM silences WHERE ended AND length > threshold_days) AS came_back,
           (SELECT count(*) FROM silences WHERE NOT ended AND length > threshold_days) AS still_away
    FROM (SELECT unnest([45, 75, 90]) AS threshold_days)
)
SELECT *, 100 * came_back / nullif(came_back + still_away, 0) AS comeback_pct FROM outcomes
