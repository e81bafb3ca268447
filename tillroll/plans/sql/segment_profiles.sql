-- uses: segmented_customers
WITH scaled AS (
    SELECT segment, measure,
           (value - min(value) OVER same) / nullif(max(value) OVER same - min(value) OVER same, 0) AS level
    FROM (UNPIVOT segmented_customers ON recency, frequency, monetary INTO NAME measure VALUE value)
    WINDOW same AS (PARTITION BY measure)
)
SELECT segment,
       1 - avg(level) FILTER (measure = 'recency') AS recency_level,
       avg(level) FILTER (measure = 'frequency') AS frequency_level,
       avg(level) FILTER (measure = 'monetary') AS monetary_level
FROM scaled
GROUP BY segment
