WITH types(column_name, data_type) AS (
    VALUES ('invoice_no', 'string'), ('stock_code', 'string'), ('description', 'string'), ('quantity', 'bigint'),
           ('invoice_date', 'timestamp_ntz'), ('unit_price', 'double'), ('customer_id', 'bigint'),
           ('country', 'string')
), as_text AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (CASE WHEN NOT isnan(unit_price) THEN unit_price + 0.0 END AS unit_price)
          FROM invoice_lines)
), cells AS (
    SELECT column_name, data_type, cell,
           CASE WHEN data_type IN ('bigint', 'double') THEN cell::DOUBLE END AS number,
           CASE data_type WHEN 'string' THEN cell WHEN 'timestamp_ntz' THEN cell[:19] END AS text
    FROM types LEFT JOIN (UNPIVOT as_text ON COLUMNS(*) INTO NAME column_name VALUE cell) USING (column_name)
)
SELECT column_name, data_type,
       (SELECT count(*) FROM invoice_lines) - count(cell) AS null_count,
       round_even(100 - 100 * count(cell) / (SELECT nullif(count(*), 0) FROM invoice_lines), 2) AS null_pct,
       count(DISTINCT cell) AS distinct_count,
       min(number) AS min_number, max(number) AS max_number, min(text) AS min_text, max(text) AS max_text
FROM cells
GROUP BY column_name, data_type
