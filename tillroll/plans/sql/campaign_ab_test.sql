-- uses: campaign_spend, rank_sum_tests
SELECT arms.*, u_statistic, effect_size, p_value
FROM (SELECT campaign, offer, count(*) AS customers, count(*) FILTER (spend > 0) AS buyers,
             avg(spend) AS mean_spend
      FROM campaign_spend GROUP BY ALL) AS arms
LEFT JOIN rank_sum_tests ON comparison = ['offer', campaign, offer]
