-- uses: clean_sales, customer_features, churn_training_set
WITH recent AS (
    SELECT customer_id, sum(line_revenue) AS spent
    FROM clean_sales
    WHERE invoice_date > (SELECT max(invoice_date) FROM clean_sales) - INTERVAL 90 DAY
    GROUP BY ALL
), moves AS (
    SELECT coalesce(past.rfm_score, 0) AS score_before, today.rfm_score AS score_now,
           count(*) AS customers, coalesce(sum(spent), 0) AS recent_revenue
    FROM customer_features AS today
    LEFT JOIN churn_training_set AS past USING (customer_id)
    LEFT JOIN recent USING (customer_id)
    GROUP BY ALL
)
SELECT score_before, score_now, customers,
       100 * customers / sum(customers) OVER (PARTITION BY score_before) AS share_pct, recent_revenue
FROM moves
