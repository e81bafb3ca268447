-- uses: customer_features
WITH split AS (
    SELECT customer_id, recency, (recency > 90)::INT AS churned,
           if(row_number() OVER (ORDER BY customer_id) <= 4 * count(*) OVER () // 5, 'train', 'test') AS data_split
    FROM customer_features
)
SELECT *,
       CASE WHEN data_split = 'train'
            THEN 5 * (row_number() OVER (PARTITION BY data_split, churned ORDER BY customer_id) - 1)
                 // count(*) OVER (PARTITION BY data_split, churned) END::INT AS fold
FROM split
