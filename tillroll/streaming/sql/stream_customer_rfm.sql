-- uses: ledger_and_feed_sales
SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       (date_sub('day', max(invoice_date), max(max(invoice_date)) OVER ()) + 1)::INT AS recency,
       count(DISTINCT invoice_no) AS frequency, round(sum(line_revenue), 4) AS monetary
FROM ledger_and_feed_sales
GROUP BY customer_id
