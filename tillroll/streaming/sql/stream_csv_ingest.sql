-- uses: csv_lines
SELECT file_name,
       count(*) FILTER (loaded) AS loaded_records,
       count(*) FILTER (NOT skipped AND NOT loaded) AS invalid_records,
       count(*) FILTER (skipped) AS skipped_lines,
       min(invoice_date) FILTER (loaded) AS first_invoice_date,
       max(invoice_date) FILTER (loaded) AS last_invoice_date
FROM (SELECT *, NOT skipped AND reason IS NULL AS loaded FROM csv_lines)
GROUP BY file_name
