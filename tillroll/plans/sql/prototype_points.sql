-- One z-score per usable typical customer and measure.
-- uses: rfm_scale
WITH usable AS (
    SELECT * FROM rfm_prototypes
    WHERE least(recency, frequency, monetary) >= 0 AND isfinite(recency + frequency + monetary)
)
SELECT cluster_id, measure, (ln(1 + value) - centre) * factor AS centre_z
FROM (UNPIVOT usable ON recency, frequency, monetary INTO NAME measure VALUE value)
JOIN rfm_scale USING (measure)
