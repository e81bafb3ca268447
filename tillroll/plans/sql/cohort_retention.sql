-- uses: clean_sales
WITH aged AS (
    SELECT customer_id, line_revenue,
           date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
           date_diff('month', cohort_month, invoice_date) AS months_since
    FROM clean_sales
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers,
           unnest(generate_series(0, date_diff('month', cohort_month,
                                               (SELECT max(invoice_date) FROM clean_sales)))) AS months_since
    FROM aged
    GROUP BY cohort_month
)
SELECT cohort_month, months_since::INT AS months_since, cohort_customers,
       count(DISTINCT customer_id) AS active_customers,
       100 * count(DISTINCT customer_id) / cohort_customers AS retention_pct,
       coalesce(sum(line_revenue), 0) AS revenue
FROM grid LEFT JOIN aged USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_customers
