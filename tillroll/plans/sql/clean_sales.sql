-- uses: sales_with_guests
SELECT * EXCLUDE (is_guest) FROM sales_with_guests WHERE customer_id IS NOT NULL
