-- uses: sale_lines, price_fence, description_lookup
SELECT invoice_no, stock_code, coalesce(line.description, usual.description) AS description, quantity,
       invoice_date, least(line.unit_price, (SELECT fence FROM price_fence)) AS unit_price, customer_id, country,
       quantity * least(line.unit_price, (SELECT fence FROM price_fence)) AS line_revenue,
       (customer_id IS NULL)::INT AS is_guest
FROM sale_lines AS line JOIN description_lookup AS usual USING (stock_code)
