-- uses: segmented_customers
SELECT customer_id, segment, recency, monetary, 8 * frequency AS bubble_size FROM segmented_customers
