-- uses: segmented_customers
SELECT segment, count(*) AS customers, sum(monetary) AS revenue,
       100 * count(*) / sum(count(*)) OVER () AS customer_pct,
       100 * sum(monetary) / sum(sum(monetary)) OVER () AS revenue_pct,
       avg((recency > 90)::INT) AS churn_rate
FROM segmented_customers
GROUP BY segment
