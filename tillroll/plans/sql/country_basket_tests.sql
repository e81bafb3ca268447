-- uses: rank_sum_tests
SELECT comparison[2] AS country, n_first AS n_home, n_second AS n_country, second_median AS country_median,
       u_statistic, effect_size, p_value, significant
FROM rank_sum_tests
WHERE comparison[1] = 'country'
