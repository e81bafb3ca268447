-- uses: scored_customers
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score,
       concat(r_score, f_score, m_score) AS rfm_code,
       ln(1 + recency) AS log_recency, ln(1 + frequency) AS log_frequency, ln(1 + monetary) AS log_monetary,
       first_purchase, tenure_days
FROM scored_customers
WHERE days_back = 0
