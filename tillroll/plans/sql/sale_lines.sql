-- Distinct ledger lines that are sales, guests included.
SELECT DISTINCT *
FROM invoice_lines
WHERE NOT starts_with(invoice_no, 'C') AND quantity > 0 AND isfinite(unit_price) AND unit_price >= 0.01
