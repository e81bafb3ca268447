-- uses: customer_features, assign_clusters, label_clusters
SELECT customer_id, segment, recency, frequency, monetary
FROM customer_features JOIN assign_clusters USING (customer_id) JOIN label_clusters USING (cluster_id)
