-- uses: customer_points
SELECT customer_id,
       max(z) FILTER (measure = 'recency') AS z_recency,
       max(z) FILTER (measure = 'frequency') AS z_frequency,
       max(z) FILTER (measure = 'monetary') AS z_monetary
FROM customer_points
GROUP BY customer_id
