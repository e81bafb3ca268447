-- uses: load_invoice_csv
WITH lines AS (
    SELECT DISTINCT * FROM load_invoice_csv WHERE invoice_no NOT LIKE 'C%' AND quantity > 0 AND unit_price >= 0.01
), limits AS (
    SELECT round(q[2] + 5 * (q[2] - q[1]), 6) FROM (SELECT quantile_cont(unit_price, [0.25, 0.75]) AS q FROM lines)
), usual AS (
    SELECT stock_code, description AS usual_name
    FROM lines
    WHERE description IS NOT NULL
    GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1
)
SELECT invoice_no, stock_code, coalesce(description, usual_name) AS description, quantity, invoice_date,
       least(lines.unit_price, (FROM limits)) AS unit_price, customer_id, country,
       quantity * least(lines.unit_price, (FROM limits)) AS line_revenue
FROM lines LEFT JOIN usual USING (stock_code)
WHERE customer_id IS NOT NULL
