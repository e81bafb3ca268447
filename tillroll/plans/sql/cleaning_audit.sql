-- uses: sale_lines, price_fence, sales_with_guests, clean_sales
WITH kept AS (
    SELECT DISTINCT * FROM invoice_lines
), steps(step_no, step_name, rows_out, named) AS (
    SELECT 1, 'duplicates', count(*), count(description) FROM kept
    UNION ALL SELECT 2, 'credit_notes', count(*), count(description) FROM kept WHERE invoice_no NOT LIKE 'C%'
    UNION ALL SELECT 3, 'quantity', count(*), count(description) FROM kept
              WHERE invoice_no NOT LIKE 'C%' AND quantity > 0
    UNION ALL SELECT 4, 'price_floor', count(*), count(description) FROM sale_lines
    UNION ALL SELECT 5, 'price_cap', count(*), count(description) FROM sale_lines
    UNION ALL SELECT 6, 'descriptions', count(*), count(description) FROM sales_with_guests
    UNION ALL SELECT 7, 'guests', count(*), count(description) FROM clean_sales
)
SELECT step_no, step_name,
       coalesce(lag(rows_out) OVER (ORDER BY step_no), (SELECT count(*) FROM invoice_lines)) AS rows_in,
       rows_out,
       CASE step_no WHEN 5 THEN (SELECT lines_capped FROM price_fence)
                    WHEN 6 THEN named - lag(named) OVER (ORDER BY step_no)
                    ELSE 0 END AS rows_changed,
       rows_out - named AS null_descriptions
FROM steps
