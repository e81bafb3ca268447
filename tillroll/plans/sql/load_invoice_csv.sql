-- uses: csv_lines
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
FROM csv_lines
WHERE NOT skipped AND reason IS NULL
