-- uses: scored_customers
SELECT customer_id, past.recency, past.frequency, past.monetary, past.rfm_score, past.tenure_days,
       (past.last_purchase = today.last_purchase)::INT AS churned
FROM scored_customers AS past JOIN scored_customers AS today USING (customer_id)
WHERE past.days_back = 90 AND today.days_back = 0
