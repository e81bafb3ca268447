-- uses: customer_features, assign_clusters
WITH means AS (
    SELECT cluster_id, count(*) AS customers,
           avg(recency) AS mean_recency, avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary
    FROM customer_features JOIN assign_clusters USING (customer_id)
    GROUP BY ALL
), composed AS (
    SELECT *,
           (SELECT 0.5 + sum(1 + sign(round(own.mean_frequency, 9) - round(other.mean_frequency, 9))
                               + sign(round(own.mean_monetary, 9) - round(other.mean_monetary, 9))
                               - sign(round(own.mean_recency, 9) - round(other.mean_recency, 9))) / 2
            FROM means AS other) AS composite
    FROM means AS own
), ranked AS (
    SELECT *,
           floor(rank() OVER (ORDER BY composite DESC)
                 + (count(*) OVER (PARTITION BY composite) - 1) / 2)::INT AS segment_rank
    FROM composed
)
SELECT *,
       coalesce(['Champions', 'Loyal Customers', 'Potential Loyalists', 'At Risk', 'Hibernating'][segment_rank],
                if(segment_rank < 20, 'Micro-Segment ', 'Segment ') || segment_rank) AS segment
FROM ranked
