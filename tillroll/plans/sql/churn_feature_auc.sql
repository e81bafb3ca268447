-- The area follows from the churners' sum of average ranks.
-- uses: churn_training_set
WITH ranked AS (
    SELECT feature, churned,
           rank() OVER (PARTITION BY feature ORDER BY value)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS place
    FROM (UNPIVOT churn_training_set ON recency, frequency, monetary, rfm_score, tenure_days
          INTO NAME feature VALUE value)
)
SELECT feature, count(*) FILTER (churned = 1) AS churners, count(*) FILTER (churned = 0) AS stayers,
       (sum(place * churned) - churners * (churners + 1) / 2) / nullif(churners * stayers, 0) AS auc
FROM (SELECT unnest(['recency', 'frequency', 'monetary', 'rfm_score', 'tenure_days']) AS feature)
LEFT JOIN ranked USING (feature)
GROUP BY feature
