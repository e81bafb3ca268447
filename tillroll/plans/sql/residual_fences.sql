-- uses: decomposed_days
SELECT series AS country, count(*) AS residual_days, q1, q3,
       if(abs(lowest) < 1e-6, 0, lowest) AS lower_fence, if(abs(highest) < 1e-6, 0, highest) AS upper_fence,
       count(*) FILTER (anomaly_type = 'High Spike') AS high_spikes,
       count(*) FILTER (anomaly_type = 'Low Drop') AS low_drops
FROM decomposed_days
WHERE kind = 'country' AND residual IS NOT NULL
GROUP BY ALL
