-- uses: stream_clean_sales
SELECT invoice_no, sum(line_revenue) AS revenue, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT stock_code) AS unique_skus, min(invoice_date) AS first_line_at
FROM stream_clean_sales
GROUP BY ALL
