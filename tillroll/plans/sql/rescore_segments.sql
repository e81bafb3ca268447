-- uses: stream_customer_rfm, rfm_scale, prototype_points, label_clusters, segmented_customers
WITH placed AS (
    SELECT customer_id, cluster_id, sum(pow((ln(1 + value) - centre) * factor - centre_z, 2)) AS distance
    FROM (UNPIVOT stream_customer_rfm ON recency, frequency, monetary INTO NAME measure VALUE value)
    JOIN rfm_scale USING (measure)
    JOIN prototype_points USING (measure)
    GROUP BY customer_id, cluster_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY round(distance, 12), cluster_id) = 1
)
SELECT customer_id, cluster_id, kept.segment, earlier.segment AS previous_segment,
       coalesce(kept.segment <> earlier.segment, false) AS moved
FROM placed
LEFT JOIN label_clusters AS kept USING (cluster_id)
LEFT JOIN segmented_customers AS earlier USING (customer_id)
