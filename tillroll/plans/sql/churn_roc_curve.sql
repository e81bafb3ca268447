-- uses: churn_training_set
SELECT threshold, sum(churned)::BIGINT AS true_positives, sum(1 - churned)::BIGINT AS false_positives,
       sum(churned) / (SELECT nullif(sum(churned), 0) FROM churn_training_set) AS tpr,
       sum(1 - churned) / (SELECT nullif(sum(1 - churned), 0) FROM churn_training_set) AS fpr
FROM (SELECT DISTINCT recency AS threshold FROM churn_training_set)
JOIN churn_training_set ON recency >= threshold
GROUP BY threshold
