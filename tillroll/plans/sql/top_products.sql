-- uses: product_pareto
SELECT revenue_rank::INT AS revenue_rank, description, revenue, cum_pct,
       (1 + sum((cum_pct <= 80)::INT) OVER ())::INT AS pareto_cutoff
FROM product_pareto
WHERE revenue_rank <= 15
