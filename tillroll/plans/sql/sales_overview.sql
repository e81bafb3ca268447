-- uses: monthly_revenue, yearly_growth, invoice_totals, monthly_return_rate
SELECT coalesce(sum(revenue), 0) AS total_revenue, avg(revenue) AS avg_monthly_revenue,
       first(month_start ORDER BY round(revenue, 4) DESC, month_start) AS peak_month,
       first(revenue ORDER BY round(revenue, 4) DESC, month_start) AS peak_revenue,
       (SELECT growth_pct FROM yearly_growth ORDER BY sale_year DESC LIMIT 1) AS yoy_growth_pct,
       (SELECT median(revenue) FROM invoice_totals) AS median_basket_value,
       (SELECT avg(revenue) FROM invoice_totals) AS mean_basket_value,
       (SELECT median(total_quantity) FROM invoice_totals) AS median_basket_qty,
       (SELECT median(unique_skus) FROM invoice_totals) AS median_unique_skus,
       (SELECT round_even(avg(return_rate_pct), 2) FROM monthly_return_rate) AS avg_return_rate,
       (SELECT round_even(max(return_rate_pct), 2) FROM monthly_return_rate) AS max_return_rate
FROM monthly_revenue
