-- uses: ledger_and_feed_sales
SELECT date_trunc('month', invoice_date)::DATE AS month_start, sum(line_revenue) AS revenue,
       count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS active_customers,
       avg(line_revenue) AS avg_line_revenue,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM ledger_and_feed_sales
GROUP BY ALL
