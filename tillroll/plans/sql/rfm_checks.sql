-- uses: clean_sales
WITH lines(basis, customer_id, invoice_no, invoice_date, amount) AS (
    SELECT 'clean', customer_id, invoice_no, invoice_date, line_revenue FROM clean_sales
    UNION ALL
    SELECT 'raw', customer_id, invoice_no, invoice_date, quantity * unit_price FROM invoice_lines
    WHERE customer_id IS NOT NULL AND isfinite(unit_price)
), totals AS (
    SELECT basis,
           date_sub('day', max(invoice_date), max(max(invoice_date)) OVER (PARTITION BY basis)) + 1 AS recency,
           count(DISTINCT invoice_no) AS frequency, round(sum(amount), 4) AS monetary
    FROM lines
    GROUP BY basis, customer_id
), grid AS (
    SELECT basis, unnest(['recency', 'frequency', 'monetary']) AS measure
    FROM (SELECT unnest(['clean', 'raw']) AS basis)
)
SELECT basis, measure, count(value) AS customers, min(value) AS min_value, max(value) AS max_value,
       count(*) FILTER (CASE measure WHEN 'recency' THEN value < 0 WHEN 'frequency' THEN value < 1
                                     ELSE value <= 0 END) AS violations
FROM grid
LEFT JOIN (UNPIVOT totals ON recency, frequency, monetary INTO NAME measure VALUE value) USING (basis, measure)
GROUP BY basis, measure
