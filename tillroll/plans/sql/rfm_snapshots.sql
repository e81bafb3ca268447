-- uses: clean_sales
WITH snapshots AS (
    SELECT unnest(generate_series(date_trunc('quarter', min(invoice_date)) + INTERVAL 3 MONTH,
                                  date_trunc('quarter', max(invoice_date)) + INTERVAL 3 MONTH,
                                  INTERVAL 3 MONTH)) AS taken_at
    FROM clean_sales
)
SELECT taken_at::DATE AS snapshot_date, customer_id,
       date_sub('day', max(invoice_date), taken_at)::INT AS recency,
       count(DISTINCT invoice_no) AS frequency, round(sum(line_revenue), 4) AS monetary
FROM snapshots JOIN clean_sales ON invoice_date < taken_at
GROUP BY taken_at, customer_id
