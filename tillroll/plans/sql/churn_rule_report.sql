-- uses: churn_training_set
WITH counts(class_name, support, predicted, correct) AS (
    SELECT 'churned', count(*) FILTER (churned = 1), count(*) FILTER (recency > 90),
           count(*) FILTER (churned = 1 AND recency > 90)
    FROM churn_training_set
    UNION ALL
    SELECT 'stayed', count(*) FILTER (churned = 0), count(*) FILTER (recency <= 90),
           count(*) FILTER (churned = 0 AND recency <= 90)
    FROM churn_training_set
), classes AS (
    SELECT *, if(predicted = 0, 0, correct / predicted) AS p, if(support = 0, 0, correct / support) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM counts
), report AS (
    SELECT * FROM classes
    UNION ALL SELECT 'macro', sum(support), sum(predicted), sum(correct), avg(p), avg(r), avg(f) FROM classes
    UNION ALL SELECT 'weighted', sum(support), sum(predicted), sum(correct),
                     sum(COLUMNS(['p', 'r', 'f']) * support) / greatest(sum(support), 1) FROM classes
)
SELECT class_name, support::BIGINT AS support, predicted::BIGINT AS predicted, correct::BIGINT AS correct,
       p AS precision_score, r AS recall_score, f AS f1_score,
       (SELECT sum(correct) / greatest(sum(support), 1) FROM counts) AS accuracy
FROM report
