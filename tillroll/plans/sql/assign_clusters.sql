-- uses: customer_points, prototype_points
SELECT customer_id, cluster_id, sum(pow(z - centre_z, 2) ORDER BY measure) AS squared_distance
FROM customer_points JOIN prototype_points USING (measure)
GROUP BY customer_id, cluster_id
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY round(squared_distance, 12), cluster_id) = 1
