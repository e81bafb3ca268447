-- Every archived line with its typed fields, whether it is skipped, and the first check that it fails.
WITH split AS (
    SELECT *,
           line_text = '' OR starts_with(line_text, 'InvoiceNo,') AS skipped,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){8}') AS well_formed,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
           ) AS f
    FROM invoice_csv
), typed AS (
    SELECT *, f[1] AS invoice_no, f[2] AS stock_code, f[3] AS description,
           CASE WHEN regexp_full_match(f[4], '-?\d+') THEN try_cast(f[4] AS BIGINT) END AS quantity,
           CASE WHEN regexp_full_match(f[5], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND f[5] NOT LIKE '0000%'
                THEN try_strptime(f[5], '%Y-%m-%d %H:%M:%S') END AS invoice_date,
           CASE WHEN regexp_full_match(f[6], '-?\d+(\.\d+)?') THEN try_cast(f[6] AS DOUBLE) END AS unit_price,
           CASE WHEN regexp_full_match(f[7], '\d+(\.0)?')
                THEN try_cast(split_part(f[7], '.', 1) AS BIGINT) END AS customer_id,
           f[8] AS country
    FROM split
)
SELECT *,
       CASE WHEN NOT well_formed THEN 'field_count'
            WHEN invoice_no IS NULL THEN 'invoice_no'
            WHEN stock_code IS NULL THEN 'stock_code'
            WHEN quantity IS NULL THEN 'quantity'
            WHEN invoice_date IS NULL THEN 'invoice_date'
            WHEN unit_price IS NULL THEN 'unit_price'
            WHEN customer_id IS NULL AND f[7] <> 'NaN' THEN 'customer_id' END AS reason
FROM typed
