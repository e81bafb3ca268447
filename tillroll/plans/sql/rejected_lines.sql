WITH counted AS (
    SELECT *, count(*) AS copies FROM invoice_lines GROUP BY ALL
), explained AS (
    SELECT * EXCLUDE (copies),
           CASE WHEN starts_with(invoice_no, 'C') THEN 'credit_note'
                WHEN quantity <= 0 THEN 'quantity'
                WHEN NOT isfinite(unit_price) OR unit_price < 0.01 THEN 'price'
                WHEN customer_id IS NULL THEN 'guest' END AS reason
    FROM counted
)
SELECT * EXCLUDE (copies), 'duplicate' AS reason, copies - 1 AS lines_dropped FROM counted WHERE copies > 1
UNION ALL
SELECT *, 1 FROM explained WHERE reason IS NOT NULL
