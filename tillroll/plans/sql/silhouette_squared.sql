-- Computed from all pairs of customers, so only fit for small tables.
-- uses: customer_points, assign_clusters
WITH points AS (
    SELECT * FROM customer_points JOIN assign_clusters USING (customer_id)
), distances AS (
    SELECT own.customer_id, own.cluster_id, other.cluster_id AS other_id,
           3 * avg(pow(own.z - other.z, 2)) AS distance
    FROM points AS own JOIN points AS other USING (measure)
    WHERE own.customer_id <> other.customer_id
    GROUP BY ALL
), nearest AS (
    SELECT customer_id,
           min(distance) FILTER (other_id = cluster_id) AS a,
           min(distance) FILTER (other_id <> cluster_id) AS b,
           first(other_id ORDER BY distance, other_id) FILTER (other_id <> cluster_id) AS neighbour_id
    FROM distances
    GROUP BY customer_id
)
SELECT customer_id, cluster_id, neighbour_id,
       CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS silhouette
FROM assign_clusters LEFT JOIN nearest USING (customer_id)
