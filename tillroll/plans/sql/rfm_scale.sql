-- Per measure, the mean of the logarithms and the factor that turns distances from it into z-scores.
-- uses: customer_features
SELECT measure, avg(ln(1 + value)) AS centre,
       if(min(value) = max(value), 0, 1 / stddev_pop(ln(1 + value))) AS factor
FROM (UNPIVOT customer_features ON recency, frequency, monetary INTO NAME measure VALUE value)
GROUP BY ALL
