-- Every Mann-Whitney comparison in its rank-sum form; the normal tail is integrated by the midpoint rule.
-- uses: market_baskets, campaign_spend
WITH baskets AS (
    SELECT country, country = 'United Kingdom' AS at_home, round(revenue, 4) AS value FROM market_baskets
), samples(comparison, is_first, value) AS (
    SELECT ['abroad'], at_home, value FROM baskets
    UNION ALL
    SELECT ['country', tested], at_home, value
    FROM baskets JOIN (SELECT DISTINCT country AS tested FROM baskets WHERE NOT at_home)
                   ON at_home OR country = tested
    UNION ALL
    SELECT ['offer', campaign, tested], offer = tested, spend
    FROM campaign_spend JOIN (SELECT DISTINCT campaign, offer AS tested FROM campaign_spend) USING (campaign)
    WHERE tested <> 'control' AND offer IN (tested, 'control')
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY comparison, value) AS ties,
           rank() OVER (PARTITION BY comparison ORDER BY value) AS place
    FROM samples
), sums AS (
    SELECT comparison, count(*) AS n, count(*) FILTER (is_first) AS n_first, n - n_first AS n_second,
           median(value) FILTER (is_first) AS first_median, median(value) FILTER (NOT is_first) AS second_median,
           sum(place + (ties - 1) / 2) FILTER (is_first) AS rank_sum, sum(ties * ties - 1) AS tie_term
    FROM ranked
    GROUP BY comparison
), scores AS (
    SELECT *, nullif(n_first * n_second, 0) AS pairs,
           CASE WHEN pairs > 0 THEN rank_sum - n_first * (n_first + 1) / 2 END AS u_statistic,
           nullif(pairs / 12 * (n + 1 - tie_term / (n * (n - 1))), 0) AS variance,
           CASE WHEN variance > 0
                THEN least(greatest(abs(u_statistic - pairs / 2) - 0.5, 0) / sqrt(variance), 9) END AS z
    FROM sums
), tails AS (
    SELECT *,
           1 - sqrt(2 / pi()) * z
               * list_avg(list_transform(range(50000), lambda i: exp(-pow(z * (i + 0.5) / 50000, 2) / 2))) AS p
    FROM scores
)
SELECT *, u_statistic / pairs AS effect_size, abs(round(p, 6)) AS p_value, p < 0.05 AS significant FROM tails
