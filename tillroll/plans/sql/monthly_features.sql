-- uses: clean_sales
SELECT date_trunc('month', invoice_date)::DATE AS month_start, sum(line_revenue) AS revenue,
       count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS active_customers,
       avg(line_revenue) AS avg_line_revenue, sum(line_revenue) / count(DISTINCT invoice_no) AS avg_order_value,
       month(invoice_date)::INT AS month_num, (month(invoice_date) = 12)::INT AS is_december,
       (month(invoice_date) >= 10)::INT AS is_q4
FROM clean_sales
GROUP BY ALL
