-- uses: rank_sum_tests
SELECT coalesce(n_first, 0) AS n_home, coalesce(n_second, 0) AS n_other, u_statistic, p_value, significant,
       effect_size, first_median AS home_median, second_median AS other_median
FROM (SELECT ['abroad'] AS comparison) LEFT JOIN rank_sum_tests USING (comparison)
