-- uses: segmented_customers
SELECT * FROM segmented_customers LEFT JOIN segment_playbook USING (segment)
