-- Sets grow one code at a time; each carries the list of the baskets that contain it.
-- uses: clean_sales
WITH RECURSIVE size AS (
    SELECT count(DISTINCT invoice_no) AS all_baskets, greatest(all_baskets / 200, 5) AS needed FROM clean_sales
), codes AS (
    SELECT stock_code, list(DISTINCT invoice_no) AS invoices
    FROM clean_sales
    GROUP BY stock_code
    HAVING count(DISTINCT invoice_no) >= (SELECT needed FROM size)
), grown(stock_codes, shared) AS (
    SELECT [stock_code], invoices FROM codes
    UNION ALL
    SELECT list_append(stock_codes, stock_code), list_intersect(shared, invoices)
    FROM grown JOIN codes ON stock_code > stock_codes[-1]
    WHERE len(list_intersect(shared, invoices)) >= (SELECT needed FROM size)
)
SELECT stock_codes, len(stock_codes)::INT AS set_size, len(shared) AS baskets,
       len(shared) / (SELECT all_baskets FROM size) AS support
FROM grown
