SELECT 'invoice_lines' AS source_name, count(*) AS row_count,
       min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date,
       count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS invoices
FROM invoice_lines
UNION ALL
SELECT 'invoice_feed', count(*), min(invoice_date), max(invoice_date),
       count(DISTINCT customer_id), count(DISTINCT invoice_no)
FROM invoice_feed
