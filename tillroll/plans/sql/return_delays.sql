-- uses: clean_sales, return_lines
WITH returned AS (
    SELECT customer_id, stock_code, invoice_date::DATE AS return_date,
           sum(abs(quantity))::BIGINT AS units_returned, coalesce(sum(return_value), 0) AS return_value
    FROM return_lines
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), matched AS (
    SELECT *,
           (SELECT max(invoice_date::DATE) FROM clean_sales AS sale
            WHERE sale.customer_id = returned.customer_id AND sale.stock_code = returned.stock_code
              AND invoice_date::DATE <= return_date) AS last_bought
    FROM returned
)
SELECT *, (return_date - last_bought)::INT AS days_since_purchase FROM matched
