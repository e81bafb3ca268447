WITH offered AS (
    SELECT * EXCLUDE (message_id, received_at)
    FROM invoice_feed
    WHERE COLUMNS(['invoice_no', 'stock_code', 'quantity', 'invoice_date', 'unit_price']) IS NOT NULL
), parts(invoice_date, part) AS (
    SELECT invoice_date, 'before' FROM (SELECT DISTINCT * FROM invoice_lines)
    UNION ALL SELECT invoice_date, 'inserted' FROM (FROM offered EXCEPT FROM invoice_lines)
    UNION ALL SELECT invoice_date, 'matched' FROM (FROM offered INTERSECT FROM invoice_lines)
    UNION ALL SELECT invoice_date, 'after' FROM (FROM offered UNION FROM invoice_lines)
)
SELECT date_trunc('month', invoice_date)::DATE AS month_start,
       count(*) FILTER (part = 'before') AS lines_before, count(*) FILTER (part = 'inserted') AS lines_inserted,
       count(*) FILTER (part = 'matched') AS lines_matched, count(*) FILTER (part = 'after') AS lines_after
FROM parts
GROUP BY ALL
