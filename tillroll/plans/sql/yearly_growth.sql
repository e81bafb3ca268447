-- uses: clean_sales
SELECT sale_year, revenue, selling_months,
       round_even(100 * (revenue / lag(revenue) OVER (ORDER BY sale_year) - 1), 1) AS growth_pct,
       100 * q4_revenue / revenue AS q4_pct
FROM (SELECT year(invoice_date)::INT AS sale_year, sum(line_revenue) AS revenue,
             count(DISTINCT month(invoice_date))::INT AS selling_months,
             sum(if(month(invoice_date) >= 10, line_revenue, 0)) AS q4_revenue
      FROM clean_sales GROUP BY ALL)
