SELECT *, CASE WHEN isfinite(unit_price) THEN abs(quantity) * unit_price END AS return_value
FROM (SELECT DISTINCT * FROM invoice_lines WHERE starts_with(invoice_no, 'C'))
