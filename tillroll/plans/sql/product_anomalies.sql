-- uses: decomposed_days
SELECT series AS stock_code, sale_date, revenue, residual, anomaly_type
FROM decomposed_days
WHERE kind = 'stock_code' AND q3 - q1 >= 1e-6 AND anomaly_type IS NOT NULL
