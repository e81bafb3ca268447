-- uses: scored_customers
SELECT customer_id, last_purchase, recency,
       CASE WHEN recency <= 74 THEN 'first_reminder' WHEN recency <= 90 THEN 'second_reminder'
            ELSE 'churned' END AS stage,
       monetary
FROM scored_customers
WHERE days_back = 0 AND recency >= 45
