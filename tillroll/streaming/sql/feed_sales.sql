-- The feed's new sales, each with whether any delivery of it came within 48 hours.
-- uses: price_fence, description_lookup
WITH delivered AS (
    SELECT * EXCLUDE (message_id, received_at), min(received_at) AS first_received
    FROM invoice_feed
    WHERE COLUMNS(['stock_code', 'invoice_date', 'customer_id']) IS NOT NULL
      AND NOT starts_with(invoice_no, 'C') AND quantity > 0 AND isfinite(unit_price) AND unit_price >= 0.01
    GROUP BY ALL
), fresh AS (
    SELECT * FROM delivered AS line
    WHERE NOT EXISTS (
        SELECT 1 FROM invoice_lines AS booked
        WHERE booked.invoice_no = line.invoice_no AND booked.stock_code = line.stock_code
          AND booked.quantity = line.quantity AND booked.invoice_date = line.invoice_date
          AND booked.unit_price = line.unit_price AND booked.customer_id = line.customer_id
          AND booked.description IS NOT DISTINCT FROM line.description
          AND booked.country IS NOT DISTINCT FROM line.country
    )
)
SELECT invoice_no, stock_code, coalesce(fresh.description, usual.description) AS description, quantity,
       invoice_date, least(fresh.unit_price, (SELECT fence FROM price_fence)) AS unit_price, customer_id, country,
       quantity * least(fresh.unit_price, (SELECT fence FROM price_fence)) AS line_revenue,
       first_received <= invoice_date + INTERVAL 48 HOUR AS on_time
FROM fresh LEFT JOIN description_lookup AS usual USING (stock_code)
