-- One z-score per customer and measure.
-- uses: customer_features, rfm_scale
SELECT customer_id, measure, (ln(1 + value) - centre) * factor AS z
FROM (UNPIVOT customer_features ON recency, frequency, monetary INTO NAME measure VALUE value)
JOIN rfm_scale USING (measure)
