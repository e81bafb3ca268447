-- uses: sale_lines
SELECT stock_code, description,
       CASE WHEN description IS NULL THEN 0 ELSE lines END AS name_lines,
       count(description) OVER code AS distinct_names,
       sum(CASE WHEN description IS NULL THEN lines ELSE 0 END) OVER code::BIGINT AS null_lines
FROM (SELECT stock_code, description, count(*) AS lines FROM sale_lines GROUP BY ALL)
WINDOW code AS (PARTITION BY stock_code)
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY description IS NULL, lines DESC, description) = 1
